WITH RECURSIVE kept AS (
    SELECT e.*, contact_date::DATE AS contact_day,
        coalesce(nullif(z.target_code, ''), 'NI') AS enc_type
    FROM pat_enc e
    LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
contacts AS (
    SELECT pat_id, year(contact_day)::VARCHAR AS contact_year, enc_type,
        coalesce(MAP {'Female': 'F', 'Male': 'M'}[s.code_name], 'UN') AS sex
    FROM kept
    JOIN patient USING (pat_id)
    LEFT JOIN zc_category s ON s.category = 'sex' AND s.code_c = sex_c
    WHERE contact_day IS NOT NULL
),
cells AS (
    SELECT contact_year, enc_type, sex, count(DISTINCT pat_id) AS patients, count(*) AS encounters
    FROM contacts
    GROUP BY CUBE (contact_year, enc_type, sex)
    HAVING encounters > 0
),
steps AS (
    SELECT 0 AS step, coalesce(contact_year, 'ALL') AS y, coalesce(enc_type, 'ALL') AS t,
        coalesce(sex, 'ALL') AS s, patients, encounters, patients < 11 AS hidden
    FROM cells
    UNION ALL
    SELECT step + 1, y, t, s, patients, encounters, hidden OR chosen
    FROM (
        SELECT *,
            count_if(hidden) OVER (PARTITION BY y, t) = 1
                AND row_number() OVER (PARTITION BY y, t ORDER BY hidden, patients, s = 'ALL', s) = 1
            OR count_if(hidden) OVER (PARTITION BY y, s) = 1
                AND row_number() OVER (PARTITION BY y, s ORDER BY hidden, patients, t = 'ALL', t) = 1
            OR count_if(hidden) OVER (PARTITION BY t, s) = 1
                AND row_number() OVER (PARTITION BY t, s ORDER BY hidden, patients, y = 'ALL', y) = 1
            AS chosen
        FROM steps
    )
    QUALIFY bool_or(chosen AND NOT hidden) OVER ()
)
SELECT y AS contact_year, t AS enc_type, s AS sex,
    CASE WHEN NOT hidden THEN patients END AS n_patients,
    CASE WHEN NOT hidden THEN encounters END AS n_encounters,
    hidden AS suppressed
FROM steps
QUALIFY step = max(step) OVER ()
