WITH as_text AS (
    SELECT 'patient' AS table_name, COLUMNS(*)::VARCHAR FROM patient
    UNION ALL BY NAME
    SELECT 'pat_enc' AS table_name, COLUMNS(*)::VARCHAR FROM pat_enc
    UNION ALL BY NAME
    SELECT 'pat_enc_dx' AS table_name, COLUMNS(*)::VARCHAR FROM pat_enc_dx
    UNION ALL BY NAME
    SELECT 'social_hx' AS table_name, COLUMNS(*)::VARCHAR FROM social_hx
    UNION ALL BY NAME
    SELECT 'tdl_tran' AS table_name, COLUMNS(*)::VARCHAR FROM tdl_tran
    UNION ALL BY NAME
    SELECT 'arpb_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM arpb_transactions
    UNION ALL BY NAME
    SELECT 'order_med' AS table_name, COLUMNS(*)::VARCHAR FROM order_med
    UNION ALL BY NAME
    SELECT 'order_proc' AS table_name, COLUMNS(*)::VARCHAR FROM order_proc
    UNION ALL BY NAME
    SELECT 'order_results' AS table_name, COLUMNS(*)::VARCHAR FROM order_results
    UNION ALL BY NAME
    SELECT 'problem_list' AS table_name, COLUMNS(*)::VARCHAR FROM problem_list
),
sizes AS (SELECT table_name, count(*) AS n FROM as_text GROUP BY ALL),
cells AS (
    FROM as_text UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name))) WHERE cell <> ''
),
profiled AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE data_type NOT LIKE '%[]' AND table_name IN (
        'patient', 'pat_enc', 'pat_enc_dx', 'social_hx', 'tdl_tran', 'arpb_transactions',
        'order_med', 'order_proc', 'order_results', 'problem_list'
    )
),
tallies AS (
    SELECT table_name, column_name,
        if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS value, count(*) AS copies
    FROM cells
    JOIN profiled USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(any_value(n), 0) AS n_rows,
    (n_rows - coalesce(sum(copies), 0))::BIGINT AS n_missing,
    count(value) AS n_distinct,
    coalesce(max(copies), 0) AS top_count,
    (max(length(value)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM profiled
LEFT JOIN sizes USING (table_name)
LEFT JOIN tallies USING (table_name, column_name)
GROUP BY table_name, column_name
