WITH uses AS (
    SELECT 'frequency' AS code_set, hv_discr_freq_id AS source_code FROM order_med
    UNION ALL SELECT 'rxnorm', medication_id::VARCHAR FROM order_med
    UNION ALL SELECT 'loinc', component_id::VARCHAR FROM order_results
),
repeated AS (
    SELECT code_set, source_code, count(*) AS n_mappings,
        count(DISTINCT nullif(target_code, '')) AS n_targets
    FROM code_mapping
    WHERE code_set IN ('loinc', 'rxnorm', 'frequency') AND source_code <> ''
    GROUP BY ALL
    HAVING n_mappings > 1
)
SELECT r.*, count(u.source_code) AS n_uses, n_uses * (n_mappings - 1) AS n_extra_rows
FROM repeated r
LEFT JOIN uses u ON u.code_set = r.code_set AND u.source_code = r.source_code
GROUP BY r.code_set, r.source_code, n_mappings, n_targets
