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
SELECT pat_id, pat_enc_csn_id, smoking, tobacco, tobacco_type,
    bool_or(smokes) OVER (PARTITION BY pat_id) AS ever_smoker,
    count(*) OVER (PARTITION BY pat_id) AS n_entries
FROM histories
JOIN kept USING (pat_enc_csn_id)
WHERE contact_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pat_id
    ORDER BY contact_date DESC, pat_enc_csn_id DESC, tobacco, tobacco_type, smoking NULLS LAST
) = 1
