WITH kept AS (
    SELECT e.*, contact_date::DATE AS contact_day,
        coalesce(nullif(z.target_code, ''), 'NI') AS enc_type
    FROM pat_enc e
    LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
seen AS (SELECT enc_type, count(DISTINCT pat_id) AS n_seen FROM kept GROUP BY ALL),
counts AS (
    SELECT enc_type, icd9_code AS dx, count(DISTINCT pat_id) AS n_patients,
        count(DISTINCT pat_enc_csn_id) AS n_encounters
    FROM pat_enc_dx
    JOIN kept USING (pat_enc_csn_id)
    WHERE icd9_code <> ''
    GROUP BY ALL
)
SELECT enc_type,
    (row_number() OVER (PARTITION BY enc_type ORDER BY n_patients DESC, dx))::INTEGER AS dx_rank,
    dx, n_patients, n_encounters, n_patients / n_seen AS patient_share
FROM counts
JOIN seen USING (enc_type)
QUALIFY dx_rank <= 10
