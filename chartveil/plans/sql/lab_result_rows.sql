-- The lab result table under source ids and with true dates. Units and ranges are left as typed;
-- lab_unit_standardization.sql and lab_reference_ranges.sql state what becomes of them.
WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
)
SELECT pat_enc_csn_id, pat_id,
    nullif(source_name, '') AS lab_name, nullif(target_code, '') AS lab_loinc,
    ordering_date AS lab_order_date,
    coalesce(comp_obs_inst_tm, r.result_date)::DATE AS specimen_date,
    strftime(coalesce(comp_obs_inst_tm, r.result_date), '%H:%M') AS specimen_time,
    r.result_date::DATE AS result_date, strftime(r.result_date, '%H:%M') AS result_time,
    if(ord_num_value = 9999999, upper(ord_value), 'NI') AS result_qual,
    regexp_replace(nullif(ord_num_value, 9999999)::VARCHAR, '[.]?0*$', '') AS result_num,
    coalesce(MAP {2: 'AB', 3: 'CR', 4: 'AL', 5: 'AH', 6: 'CL', 7: 'CH'}[result_flag_c], 'NI')
        AS abn_ind,
    'LC' AS lab_px_type, 'NI' AS specimen_source, 'NI' AS priority, 'NI' AS result_loc,
    'NI' AS result_modifier,
    component_id, nullif(reference_unit, '') AS reference_unit,
    nullif(reference_low, '') AS reference_low, nullif(reference_high, '') AS reference_high
FROM order_results r
JOIN order_proc USING (order_proc_id)
JOIN kept USING (pat_enc_csn_id)
JOIN code_mapping ON code_set = 'loinc' AND source_code = component_id::VARCHAR
WHERE result_status_c = 3 AND order_type_c IN (7, 61) AND ord_num_value IS NOT NULL
    AND (ord_num_value <> 9999999
        OR upper(ord_value) IN ('BORDERLINE', 'POSITIVE', 'NEGATIVE', 'UNDETERMINED'))
