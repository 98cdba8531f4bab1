WITH codes AS (
    SELECT pat_id, 'sex' AS category, sex_c AS code_c FROM patient
    UNION ALL SELECT pat_id, 'ethnic_group', ethnic_group_c FROM patient
    UNION ALL SELECT pat_id, 'patient_race', unnest(patient_race_c) FROM patient
    UNION ALL SELECT pat_id, 'patient_race', NULL FROM patient
),
problems AS (
    SELECT pat_id, c.category,
        CASE WHEN count(c.code_c) = 0 THEN 'missing' WHEN count(z.code_c) = 0 THEN 'unknown' END
            AS problem
    FROM codes c
    LEFT JOIN zc_category z ON z.category = c.category AND z.code_c = c.code_c
    GROUP BY ALL
)
SELECT pat_id,
    max(problem) FILTER (category = 'sex') AS sex_problem,
    max(problem) FILTER (category = 'ethnic_group') AS ethnic_problem,
    max(problem) FILTER (category = 'patient_race') AS race_problem
FROM problems
WHERE problem IS NOT NULL
GROUP BY pat_id
