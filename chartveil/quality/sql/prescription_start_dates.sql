SELECT order_med_id,
    coalesce(order_start_time, start_date, order_inst, ordering_date) AS start_at,
    CASE start_at
        WHEN order_start_time THEN 'order_start_time'
        WHEN start_date THEN 'start_date'
        WHEN order_inst THEN 'order_inst'
        WHEN ordering_date THEN 'ordering_date'
    END AS start_source,
    (order_end_time::DATE - start_at::DATE)::INTEGER AS duration_days
FROM order_med
