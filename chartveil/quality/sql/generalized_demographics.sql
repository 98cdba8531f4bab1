WITH described AS (
    SELECT pat_id, year(birth_date)::INTEGER AS born,
        coalesce(MAP {'Female': 'F', 'Male': 'M'}[s.code_name], 'UN') AS sex,
        CASE
            WHEN g.code_c IS NULL THEN 'NI'
            WHEN g.code_name = 'Hispanic or Latino' THEN 'Y'
            WHEN g.code_name = 'I choose not to provide this information' THEN 'R'
            WHEN g.code_name IN ('Unknown', 'Unknown/Other') THEN 'UN'
            ELSE 'N'
        END AS hispanic
    FROM patient
    LEFT JOIN zc_category s ON s.category = 'sex' AND s.code_c = sex_c
    LEFT JOIN zc_category g ON g.category = 'ethnic_group' AND g.code_c = ethnic_group_c
),
left_by_0 AS (FROM described QUALIFY count(*) OVER (PARTITION BY born, sex, hispanic) < 11),
left_by_1 AS (FROM left_by_0 QUALIFY count(*) OVER (PARTITION BY born // 5, sex, hispanic) < 11),
left_by_2 AS (FROM left_by_1 QUALIFY count(*) OVER (PARTITION BY born // 20, sex, hispanic) < 11),
left_by_3 AS (FROM left_by_2 QUALIFY count(*) OVER (PARTITION BY born // 20, sex) < 11),
leveled AS (
    SELECT pat_id, born, sex, hispanic, (count(*) - 1)::INTEGER AS level
    FROM (
        FROM described UNION ALL FROM left_by_0 UNION ALL FROM left_by_1
        UNION ALL FROM left_by_2 UNION ALL FROM left_by_3
    )
    GROUP BY ALL
),
banded AS (SELECT *, [1, 5, 20, 20][level + 1] AS years FROM leveled)
SELECT pat_id, level, born // years * years AS born_from, born_from + years - 1 AS born_to,
    if(level <= 3, sex, NULL) AS sex, if(level <= 2, hispanic, NULL) AS hispanic
FROM banded
