WITH mentions (table_name, column_name, id) AS (
    SELECT 'pat_enc', 'pat_id', pat_id FROM pat_enc
    UNION ALL SELECT 'pat_enc', 'visit_provider_id', visit_provider_id FROM pat_enc
    UNION ALL SELECT 'pat_enc_dx', 'pat_enc_csn_id', pat_enc_csn_id::VARCHAR FROM pat_enc_dx
    UNION ALL SELECT 'social_hx', 'pat_enc_csn_id', pat_enc_csn_id::VARCHAR FROM social_hx
    UNION ALL SELECT 'tdl_tran', 'charge_slip_number', charge_slip_number FROM tdl_tran
    UNION ALL SELECT 'tdl_tran', 'int_pat_id', int_pat_id FROM tdl_tran
    UNION ALL SELECT 'tdl_tran', 'pat_enc_csn_id', pat_enc_csn_id::VARCHAR FROM tdl_tran
    UNION ALL
    SELECT 'arpb_transactions', 'pat_enc_csn_id', pat_enc_csn_id::VARCHAR FROM arpb_transactions
    UNION ALL SELECT 'order_med', 'pat_enc_csn_id', pat_enc_csn_id::VARCHAR FROM order_med
    UNION ALL SELECT 'order_proc', 'pat_enc_csn_id', pat_enc_csn_id::VARCHAR FROM order_proc
    UNION ALL SELECT 'order_results', 'order_proc_id', order_proc_id::VARCHAR FROM order_results
    UNION ALL SELECT 'problem_list', 'problem_ept_csn', problem_ept_csn::VARCHAR FROM problem_list
    UNION ALL SELECT 'problem_list', 'pat_id', pat_id FROM problem_list
),
counted AS (
    SELECT table_name, column_name, id, count(*) AS n_rows FROM mentions WHERE id <> '' GROUP BY ALL
),
slips AS (
    SELECT 'charge_slip_number' AS column_name, charge_slip_number AS id,
        count(DISTINCT nullif(int_pat_id, '')) AS n_patients
    FROM tdl_tran
    GROUP BY ALL
),
sized AS (
    SELECT table_name, column_name, id, n_rows, coalesce(n_patients, n_rows) AS size
    FROM counted LEFT JOIN slips USING (column_name, id)
),
breaks AS (
    SELECT table_name, column_name, lead(size) OVER largest_first AS next_size
    FROM sized
    WINDOW in_column AS (PARTITION BY table_name, column_name),
        largest_first AS (PARTITION BY table_name, column_name ORDER BY size DESC, id)
    QUALIFY size >= greatest(2.5 * next_size, 10)
        AND 2 * row_number() OVER largest_first < count(*) OVER in_column
)
SELECT sized.*, min(next_size) AS largest_real
FROM sized JOIN breaks USING (table_name, column_name)
WHERE size > next_size
GROUP BY ALL
