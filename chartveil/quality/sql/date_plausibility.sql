WITH contacts AS (SELECT * FROM pat_enc JOIN patient USING (pat_id) WHERE pat_id <> ''),
gaps (rule, row_id, days_off) AS (
    SELECT 'encounter_before_birth', pat_enc_csn_id, birth_date::DATE - contact_date::DATE
    FROM contacts
    UNION ALL
    SELECT 'encounter_after_death', pat_enc_csn_id, contact_date::DATE - death_date::DATE
    FROM contacts
    UNION ALL
    SELECT 'medication_ends_before_start', order_med_id,
        coalesce(order_start_time, start_date, order_inst, ordering_date)::DATE
            - order_end_time::DATE
    FROM order_med
    UNION ALL
    SELECT 'problem_resolved_before_noted', problem_list_id, noted_date::DATE - resolved_date::DATE
    FROM problem_list
    UNION ALL
    SELECT 'result_before_order', order_proc_id, max(ordering_date::DATE - result_date::DATE)
    FROM order_proc
    JOIN order_results USING (order_proc_id)
    GROUP BY order_proc_id
)
SELECT rule, row_id, days_off::INTEGER AS days_off FROM gaps WHERE days_off > 0
