WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
happenings (pat_enc_csn_id, event_kind, event_id, moment) AS (
    SELECT pat_enc_csn_id, 'encounter', pat_enc_csn_id, contact_date FROM pat_enc
    UNION ALL
    SELECT pat_enc_csn_id, 'lab_order', order_proc_id, ordering_date
    FROM order_proc
    WHERE order_type_c IN (7, 61)
    UNION ALL
    SELECT pat_enc_csn_id, 'prescription', order_med_id, ordering_date FROM order_med
)
SELECT pat_id, event_kind, event_id, row_number() OVER in_order AS event_no,
    (moment::DATE - first(moment::DATE) OVER in_order)::INTEGER AS day_no,
    (moment::DATE - lag(moment::DATE) OVER in_order)::INTEGER AS days_since_previous
FROM happenings
JOIN kept USING (pat_enc_csn_id)
WHERE moment IS NOT NULL
WINDOW in_order AS (PARTITION BY pat_id ORDER BY moment, event_kind, event_id)
