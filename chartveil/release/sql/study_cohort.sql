-- The diabetes cohort, without study ids.
WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
evidence AS (
    SELECT pat_enc_csn_id, 'dx' AS kind FROM pat_enc_dx WHERE icd9_code LIKE '250%'
    UNION ALL
    SELECT pat_enc_csn_id, 'lab'
    FROM order_proc
    JOIN order_results USING (order_proc_id)
    WHERE order_type_c IN (7, 61) AND component_id = 1001 AND result_status_c = 3
        AND ord_num_value >= 140 AND ord_num_value <> 9999999
)
SELECT pat_id, min(contact_day) AS index_day,
    count(DISTINCT contact_day) FILTER (kind = 'dx') AS n_dx_days,
    count(DISTINCT contact_day) FILTER (kind = 'lab') AS n_lab_days
FROM evidence
JOIN kept USING (pat_enc_csn_id)
GROUP BY pat_id
HAVING n_dx_days >= 2 OR least(n_dx_days, n_lab_days) >= 1
