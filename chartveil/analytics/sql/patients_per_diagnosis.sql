-- The exact counts that approx_patients_per_diagnosis estimates.
WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
diagnosed AS (
    SELECT pat_id, left(icd9_code, 3) AS dx_family,
        unnest([year(contact_day)::VARCHAR, 'ALL']) AS contact_year
    FROM pat_enc_dx
    JOIN kept USING (pat_enc_csn_id)
    WHERE icd9_code <> '' AND contact_day IS NOT NULL
)
SELECT dx_family, contact_year, count(*) AS n_rows, count(DISTINCT pat_id) AS n_patients
FROM diagnosed
GROUP BY ALL
