SELECT pat_enc_csn_id, cpt_code, orig_service_date, count(*) AS n_charges,
    count(DISTINCT nullif(charge_slip_number, '')) AS n_slips,
    first(tdl_id ORDER BY loaded_at, tdl_id) AS first_tdl_id
FROM tdl_tran
WHERE pat_enc_csn_id IS NOT NULL AND cpt_code <> ''
GROUP BY ALL
HAVING n_charges > 1
