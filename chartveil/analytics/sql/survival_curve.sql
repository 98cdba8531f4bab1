WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
followed AS (
    SELECT coalesce(MAP {'Female': 'F', 'Male': 'M'}[s.code_name], 'UN') AS sex, death_date,
        coalesce(death_date::DATE, max(contact_day)) - min(contact_day) AS day_no
    FROM kept
    JOIN patient USING (pat_id)
    LEFT JOIN zc_category s ON s.category = 'sex' AND s.code_c = sex_c
    GROUP BY pat_id, s.code_name, death_date
),
at_risk AS (
    SELECT *, count(*) OVER (PARTITION BY sex ORDER BY day_no DESC) AS n_at_risk
    FROM followed
    WHERE day_no >= 0
),
deaths AS (
    SELECT sex, day_no::INTEGER AS day_no, n_at_risk, count(*) AS n_deaths
    FROM at_risk
    WHERE death_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, product(1 - n_deaths / n_at_risk) OVER (PARTITION BY sex ORDER BY day_no) AS survival
FROM deaths
