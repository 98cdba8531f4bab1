SELECT charge_slip_number,
    count(DISTINCT coalesce(pat_enc_csn_id::VARCHAR, '')) AS n_encounters,
    count(DISTINCT coalesce(int_pat_id, '')) AS n_patients,
    count(*) AS n_charges
FROM tdl_tran
WHERE charge_slip_number <> ''
GROUP BY ALL
HAVING n_encounters > 1
