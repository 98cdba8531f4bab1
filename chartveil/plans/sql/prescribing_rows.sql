-- The prescribing table under source ids and with true dates.
WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
)
SELECT pat_enc_csn_id, pat_id, visit_provider_id,
    ordering_date::DATE AS order_date, strftime(ordering_date, '%H:%M') AS order_time,
    coalesce(order_start_time, start_date, order_inst, ordering_date) AS start_date,
    order_end_time AS end_date, med_dis_disp_qty AS rx_quantity, refills AS rx_refills,
    coalesce(nullif(f.target_code, ''), 'NI') AS rx_frequency,
    nullif(d.target_code, '') AS rxnorm_cui, 'NI' AS rx_basis
FROM (SELECT *, unnest(med_link_lines) FROM order_med)
JOIN kept USING (pat_enc_csn_id)
LEFT JOIN code_mapping f
    ON f.code_set = 'frequency' AND f.source_code = nullif(hv_discr_freq_id, '')
LEFT JOIN code_mapping d ON d.code_set = 'rxnorm' AND d.source_code = medication_id::VARCHAR
