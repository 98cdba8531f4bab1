-- The lab components with enough values for a suggestion, with their median and their own code.
SELECT component_id, count(*) AS n_values, median(ord_num_value::DOUBLE) AS median,
    (
        SELECT min(nullif(target_code, ''))
        FROM code_mapping
        WHERE code_set = 'loinc' AND source_code = component_id::VARCHAR
    ) AS known_target
FROM order_results
WHERE result_status_c = 3 AND component_id IS NOT NULL AND ord_num_value <> 9999999
GROUP BY component_id
HAVING n_values >= 30
