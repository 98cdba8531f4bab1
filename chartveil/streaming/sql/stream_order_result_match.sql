SELECT o.order_proc_id, count(DISTINCT line_no) AS n_results, min(result_date) AS first_result_at,
    (floor(epoch_us(first_result_at) / 1e6) - floor(epoch_us(ordering_date) / 1e6))::BIGINT
        AS turnaround_seconds
FROM order_proc o
LEFT JOIN order_results r ON r.order_proc_id = o.order_proc_id AND result_status_c = 3
    AND r.loaded_at BETWEEN o.loaded_at - INTERVAL 168 HOURS AND o.loaded_at + INTERVAL 168 HOURS
WHERE order_type_c IN (7, 61)
GROUP BY o.order_proc_id, ordering_date
