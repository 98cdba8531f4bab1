WITH bounded AS (
    SELECT component_id, ord_num_value,
        try_cast(reference_low AS DECIMAL(18, 4)) AS low,
        try_cast(reference_high AS DECIMAL(18, 4)) AS high,
        coalesce(result_flag_c, 0) AS flag
    FROM order_results
    WHERE result_status_c = 3 AND component_id IS NOT NULL AND ord_num_value <> 9999999
        AND regexp_full_match(reference_low, '-?[0-9]{1,14}([.][0-9]{1,4})?')
        AND regexp_full_match(reference_high, '-?[0-9]{1,14}([.][0-9]{1,4})?')
)
SELECT component_id, count(*) AS n_values,
    count(*) FILTER (ord_num_value NOT BETWEEN low AND high) AS n_out_of_range,
    count(*) FILTER (ord_num_value NOT BETWEEN low AND high AND flag NOT BETWEEN 2 AND 7)
        AS n_unflagged,
    count(*) FILTER (ord_num_value BETWEEN low AND high AND flag BETWEEN 2 AND 7)
        AS n_flagged_in_range,
    count(*) FILTER (
        ord_num_value < low AND flag IN (5, 7) OR ord_num_value > high AND flag IN (4, 6)
    ) AS n_wrong_side
FROM bounded
WHERE low <= high
GROUP BY component_id
