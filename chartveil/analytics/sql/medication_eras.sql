WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
courses AS (
    SELECT pat_id, medication_id, order_med_id,
        coalesce(order_start_time, start_date, order_inst, ordering_date)::DATE AS first_day,
        greatest(first_day, order_end_time::DATE) AS last_day
    FROM order_med
    JOIN kept USING (pat_enc_csn_id)
    WHERE medication_id IS NOT NULL AND first_day IS NOT NULL
),
gaps AS (
    SELECT *, first_day - max(last_day) OVER (
        PARTITION BY pat_id, medication_id ORDER BY first_day, order_med_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap
    FROM courses
),
eras AS (
    SELECT *, count(*) FILTER (gap > 30)
        OVER (PARTITION BY pat_id, medication_id ORDER BY first_day) AS era_no
    FROM gaps
)
SELECT pat_id, medication_id, min(first_day) AS era_start, max(last_day) AS era_end,
    count(*) AS n_orders
FROM eras
GROUP BY pat_id, medication_id, era_no
