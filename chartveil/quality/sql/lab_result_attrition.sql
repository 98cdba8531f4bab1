WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
mapped AS (SELECT DISTINCT source_code FROM code_mapping WHERE code_set = 'loinc')
SELECT component_id,
    CASE
        WHEN result_status_c IS DISTINCT FROM 3 THEN 'not_final'
        WHEN o.order_proc_id IS NULL THEN 'no_order'
        WHEN order_type_c IS NULL OR order_type_c NOT IN (7, 61) THEN 'not_lab'
        WHEN k.pat_enc_csn_id IS NULL THEN 'no_encounter'
        WHEN source_code IS NULL THEN 'unmapped'
        WHEN ord_num_value IS NULL THEN 'no_value'
        WHEN ord_num_value <> 9999999 THEN 'loaded'
        WHEN upper(ord_value) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED')
            THEN 'loaded'
        ELSE 'uninterpretable'
    END AS outcome,
    count(*) AS n_rows
FROM order_results r
LEFT JOIN order_proc o ON o.order_proc_id = r.order_proc_id
LEFT JOIN kept k ON k.pat_enc_csn_id = o.pat_enc_csn_id
LEFT JOIN mapped ON source_code = component_id::VARCHAR
GROUP BY ALL
