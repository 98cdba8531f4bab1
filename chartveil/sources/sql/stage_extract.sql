WITH source_rows (table_name, cells) AS (
    SELECT 'patient', [UNPACK(COLUMNS(*)::VARCHAR)] FROM patient
    UNION ALL SELECT 'pat_enc', [UNPACK(COLUMNS(*)::VARCHAR)] FROM pat_enc
    UNION ALL SELECT 'pat_enc_dx', [UNPACK(COLUMNS(*)::VARCHAR)] FROM pat_enc_dx
    UNION ALL SELECT 'social_hx', [UNPACK(COLUMNS(*)::VARCHAR)] FROM social_hx
    UNION ALL SELECT 'tdl_tran', [UNPACK(COLUMNS(*)::VARCHAR)] FROM tdl_tran
    UNION ALL SELECT 'arpb_transactions', [UNPACK(COLUMNS(*)::VARCHAR)] FROM arpb_transactions
    UNION ALL SELECT 'order_med', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_med
    UNION ALL SELECT 'order_proc', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_proc
    UNION ALL SELECT 'order_results', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_results
    UNION ALL SELECT 'problem_list', [UNPACK(COLUMNS(*)::VARCHAR)] FROM problem_list
    UNION ALL SELECT 'zc_category', [UNPACK(COLUMNS(*)::VARCHAR)] FROM zc_category
    UNION ALL SELECT 'code_mapping', [UNPACK(COLUMNS(*)::VARCHAR)] FROM code_mapping
),
staged (table_name) AS (
    SELECT unnest([
        'patient', 'pat_enc', 'pat_enc_dx', 'social_hx', 'tdl_tran', 'arpb_transactions',
        'order_med', 'order_proc', 'order_results', 'problem_list', 'zc_category', 'code_mapping'
    ])
)
SELECT table_name, count(cells) AS n_rows,
    count(DISTINCT [nullif(cell, '') FOR cell IN cells]) AS n_distinct_rows,
    coalesce(sum(len([cell FOR cell IN cells IF cell = ''])), 0)::BIGINT AS n_empty_texts
FROM staged
LEFT JOIN source_rows USING (table_name)
GROUP BY table_name
