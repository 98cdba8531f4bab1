WITH kept AS (
    SELECT e.*, contact_date::DATE AS contact_day,
        nullif(z.target_code, '') AS enc_type
    FROM pat_enc e
    LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
)
SELECT pat_enc_csn_id, pat_id, contact_day AS admit_day,
    (min(contact_day) OVER later - contact_day)::INTEGER AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted,
    count(*) OVER year_before AS n_prior_year
FROM kept
WHERE enc_type IN ('IP', 'EI') AND contact_day IS NOT NULL
WINDOW
    later AS (
        PARTITION BY pat_id ORDER BY contact_day
        RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING
    ),
    year_before AS (
        PARTITION BY pat_id ORDER BY contact_day
        RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
