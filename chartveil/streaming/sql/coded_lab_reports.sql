-- The rows that the lab result stream releases, under source ids and with true dates.
WITH kept AS (
    SELECT *
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
)
SELECT order_proc_id, line_no, pat_id, nullif(target_code, '') AS lab_loinc,
    result_date::DATE AS result_date,
    if(ord_num_value = 9999999, upper(ord_value), 'NI') AS result_qual,
    nullif(ord_num_value, 9999999) AS result_value,
    coalesce(MAP {2: 'AB', 3: 'CR', 4: 'AL', 5: 'AH', 6: 'CL', 7: 'CH'}[result_flag_c], 'NI')
        AS abn_ind
FROM order_results
JOIN order_proc USING (order_proc_id)
JOIN kept USING (pat_enc_csn_id)
JOIN code_mapping ON code_set = 'loinc' AND source_code = component_id::VARCHAR
WHERE result_status_c = 3 AND order_type_c IN (7, 61) AND ord_num_value IS NOT NULL
    AND (ord_num_value <> 9999999
        OR upper(ord_value) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED'))
