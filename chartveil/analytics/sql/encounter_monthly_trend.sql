WITH kept AS (
    SELECT e.*, contact_date::DATE AS contact_day,
        coalesce(nullif(z.target_code, ''), 'NI') AS enc_type
    FROM pat_enc e
    LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
contacts AS (
    SELECT *, date_trunc('month', contact_day)::DATE AS month_start FROM kept
),
months AS (
    SELECT enc_type,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM contacts
    GROUP BY enc_type
)
SELECT enc_type, month_start, count(pat_id) AS n_encounters, count(DISTINCT pat_id) AS n_patients,
    count(*) FILTER (loaded_at::DATE - contact_day > 30) AS n_late,
    n_encounters - lag(n_encounters) OVER (PARTITION BY enc_type ORDER BY month_start)
        AS month_change
FROM months
LEFT JOIN contacts USING (enc_type, month_start)
GROUP BY enc_type, month_start
