WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
lab_values AS (
    SELECT pat_id, result_date AS lab_at, ord_num_value AS lab_value
    FROM order_results
    JOIN order_proc USING (order_proc_id)
    JOIN kept USING (pat_enc_csn_id)
    WHERE component_id = 1001 AND result_status_c = 3 AND ord_num_value <> 9999999
        AND order_type_c IN (7, 61)
)
SELECT order_med_id, kept.pat_id, lab_at, lab_value
FROM order_med
JOIN kept USING (pat_enc_csn_id)
LEFT JOIN lab_values v ON v.pat_id = kept.pat_id
    AND lab_at BETWEEN ordering_date - INTERVAL 365 DAYS AND ordering_date
QUALIFY row_number() OVER (PARTITION BY order_med_id ORDER BY lab_at DESC, lab_value DESC) = 1
