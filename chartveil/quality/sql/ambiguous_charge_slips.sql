SELECT charge_slip_number, count(DISTINCT coalesce(int_pat_id, '')) AS n_patients
FROM tdl_tran
WHERE charge_slip_number <> ''
GROUP BY ALL
HAVING n_patients > 1
