SELECT order_proc_id, line_no, loaded_at,
    CASE
        WHEN ord_num_value IS DISTINCT FROM 9999999 THEN 'NI'
        WHEN upper(ord_value) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED')
            THEN upper(ord_value)
        ELSE 'UN'
    END AS result_qual,
    regexp_replace(nullif(ord_num_value, 9999999)::VARCHAR, '[.]?0*$', '') AS result_num,
    coalesce(MAP {2: 'AB', 3: 'CR', 4: 'AL', 5: 'AH', 6: 'CL', 7: 'CH'}[result_flag_c], 'NI')
        AS abn_ind
FROM order_results
