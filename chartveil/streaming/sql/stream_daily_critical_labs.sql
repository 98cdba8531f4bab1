SELECT component_id, result_date::DATE AS result_day, count(*) AS n_reports,
    count(*) FILTER (result_flag_c IN (3, 6, 7)) AS n_critical,
    count(*) FILTER (loaded_at::DATE - result_date::DATE > 7) AS n_late
FROM order_results
WHERE result_status_c = 3 AND component_id IS NOT NULL AND result_date IS NOT NULL
GROUP BY ALL
