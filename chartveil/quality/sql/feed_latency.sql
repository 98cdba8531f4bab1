WITH arrivals (table_name, happened_at, loaded_at) AS (
    SELECT 'pat_enc', contact_date, loaded_at FROM pat_enc
    UNION ALL SELECT 'tdl_tran', orig_service_date, loaded_at FROM tdl_tran
    UNION ALL SELECT 'order_proc', ordering_date, loaded_at FROM order_proc
    UNION ALL SELECT 'order_results', result_date, loaded_at FROM order_results
),
delays AS (
    SELECT table_name, year(happened_at)::INTEGER AS event_year, count(*) AS n_rows,
        list_sort(list((loaded_at::DATE - happened_at::DATE)::INTEGER)) AS days
    FROM arrivals
    WHERE happened_at IS NOT NULL
    GROUP BY table_name, event_year
)
SELECT table_name, event_year, n_rows, days[(50 * n_rows + 99) // 100] AS p50_days,
    days[(95 * n_rows + 99) // 100] AS p95_days, days[(99 * n_rows + 99) // 100] AS p99_days,
    days[n_rows] AS max_days
FROM delays
