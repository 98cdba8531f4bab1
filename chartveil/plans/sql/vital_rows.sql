-- The vital table under source ids and with true dates.
WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
-- The source's tobacco status labels with their two research codes.
status_codes (label, smoking, tobacco) AS (
    VALUES ('Quit', '03', '03'), ('Passive', 'OT', '04'), ('Never', '04', '02'),
        ('Not Asked', 'NI', 'NI'), ('Yes', '05', '01')
),
histories AS (
    SELECT pat_enc_csn_id,
        coalesce('Y' IN (cigarettes_yn, pipes_yn, cigars_yn), false) AS smokes,
        if(smokes, s.smoking, '04') AS smoking,
        coalesce(s.tobacco, 'NI') AS tobacco,
        if(smokes, '01', if('Y' IN (snuff_yn, chew_yn), '02', '04')) AS tobacco_type
    FROM social_hx
    LEFT JOIN zc_category z ON z.category = 'tobacco_user' AND z.code_c = tobacco_user_c
    LEFT JOIN status_codes s ON s.label = z.code_name
)
SELECT pat_enc_csn_id, pat_id, contact_day AS measure_date,
    coalesce(strftime(checkin_time, '%H:%M'), '00:00') AS measure_time,
    CASE WHEN regexp_full_match(height, '[0-9]+'' [0-9]+([.][0-9]+)?"?')
        THEN 12 * split_part(height, '''', 1)::DOUBLE
            + rtrim(split_part(height, ' ', 2), '"')::DOUBLE
    END AS ht,
    weight / 16 AS wt, bp_diastolic AS diastolic, bp_systolic AS systolic, bmi AS original_bmi,
    if(smokes IS NULL, '04', smoking) AS smoking,
    coalesce(tobacco, 'NI') AS tobacco,
    coalesce(tobacco_type, '04') AS tobacco_type,
    'HC' AS vital_source, 'NI' AS bp_position
FROM kept
LEFT JOIN histories USING (pat_enc_csn_id)
