WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
measured AS (
    SELECT *,
        row_number() OVER (PARTITION BY pat_id ORDER BY contact_date, pat_enc_csn_id) AS visit_no,
        CASE WHEN regexp_full_match(height, '[0-9]+'' [0-9]+([.][0-9]+)?"?')
            THEN 12 * split_part(height, '''', 1)::DOUBLE
                + rtrim(split_part(height, ' ', 2), '"')::DOUBLE
        END AS ht,
        isfinite(weight) AND weight > 0 AS weighed,
        bp_systolic IS NOT NULL AND bp_diastolic IS NOT NULL AS has_pressure
    FROM kept
    WHERE contact_date IS NOT NULL
)
SELECT pat_id,
    arg_max(ht, visit_no) FILTER (ht IS NOT NULL) AS ht,
    max(contact_day) FILTER (ht IS NOT NULL) AS ht_day,
    arg_max(weight / 16, visit_no) FILTER (weighed) AS wt,
    max(contact_day) FILTER (weighed) AS wt_day,
    arg_max(bp_systolic, visit_no) FILTER (has_pressure) AS systolic,
    arg_max(bp_diastolic, visit_no) FILTER (has_pressure) AS diastolic,
    max(contact_day) FILTER (has_pressure) AS bp_day
FROM measured
GROUP BY pat_id
