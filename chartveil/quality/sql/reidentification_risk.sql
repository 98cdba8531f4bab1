WITH alike AS (
    SELECT count(*) AS k
    FROM patient
    GROUP BY year(birth_date), sex_c, ethnic_group_c, death_date IS NULL,
        list_sort(list_distinct(coalesce(patient_race_c, [])))
)
SELECT k, count(*) AS n_groups, k * count(*) AS n_patients,
    sum(n_patients) OVER (ORDER BY k) / sum(n_patients) OVER () AS cumulative_share
FROM alike
GROUP BY k
