WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
facts AS (
    SELECT pat_enc_csn_id, true AS is_encounter FROM kept
    UNION ALL BY NAME
    SELECT pat_enc_csn_id, nullif(icd9_code, '') AS dx FROM pat_enc_dx
    UNION ALL BY NAME
    SELECT pat_enc_csn_id, medication_id FROM order_med
    UNION ALL BY NAME
    SELECT pat_enc_csn_id, [order_proc_id, line_no] AS lab_result
    FROM order_proc
    JOIN order_results USING (order_proc_id)
    WHERE order_type_c IN (7, 61) AND result_status_c = 3
)
SELECT pat_id, count(is_encounter) AS n_encounters,
    count(DISTINCT visit_provider_id) AS n_providers,
    min(contact_day) AS first_day, max(contact_day) AS last_day,
    count(DISTINCT dx) AS n_diagnosis_codes,
    count(DISTINCT medication_id) AS n_medications,
    count(DISTINCT lab_result) AS n_lab_results
FROM patient
LEFT JOIN kept USING (pat_id)
LEFT JOIN facts USING (pat_enc_csn_id)
GROUP BY pat_id
