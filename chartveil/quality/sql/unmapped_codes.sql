WITH uses AS (
    SELECT 'enc_type' AS code_set, enc_type_c::VARCHAR AS code FROM pat_enc
    UNION ALL SELECT 'frequency', hv_discr_freq_id FROM order_med
    UNION ALL SELECT 'rxnorm', medication_id::VARCHAR FROM order_med
    UNION ALL SELECT 'loinc', component_id::VARCHAR FROM order_results
),
map_rows AS (
    SELECT code_set, source_code AS code, target_code FROM code_mapping WHERE code_set <> 'enc_type'
    UNION ALL
    SELECT category, code_c::VARCHAR, target_code FROM zc_category WHERE category = 'enc_type'
),
mapped AS (
    SELECT code_set, code, count(nullif(target_code, '')) AS n_targets FROM map_rows GROUP BY ALL
)
SELECT code_set, code, if(n_targets IS NULL, 'no_row', 'no_target') AS reason, count(*) AS n_rows
FROM uses
LEFT JOIN mapped USING (code_set, code)
WHERE code <> '' AND coalesce(n_targets, 0) = 0
GROUP BY ALL
