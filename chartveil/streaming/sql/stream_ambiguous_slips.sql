WITH so_far AS (
    SELECT charge_slip_number, loaded_at,
        count(DISTINCT coalesce(int_pat_id, ''))
            OVER (PARTITION BY charge_slip_number ORDER BY loaded_at) AS patients
    FROM tdl_tran
    WHERE charge_slip_number <> ''
)
SELECT charge_slip_number, max(patients) AS n_patients, count(*) AS n_charges,
    min(loaded_at) FILTER (patients > 1) AS flagged_at
FROM so_far
GROUP BY charge_slip_number
HAVING n_patients > 1
