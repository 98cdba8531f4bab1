-- The procedures table under source ids and with true dates.
WITH kept AS (
    SELECT e.*, contact_date::DATE AS contact_day,
        nullif(z.target_code, '') AS enc_type
    FROM pat_enc e
    LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
trusted_slips AS (
    SELECT charge_slip_number
    FROM tdl_tran
    WHERE charge_slip_number <> ''
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(int_pat_id, '')) = 1
),
charges AS (
    SELECT pat_enc_csn_id, cpt_code
    FROM tdl_tran
    JOIN trusted_slips USING (charge_slip_number)
    GROUP BY pat_enc_csn_id, cpt_code, orig_service_date
    UNION ALL
    SELECT pat_enc_csn_id, cpt_code FROM arpb_transactions WHERE tx_type_c = 1
)
SELECT pat_enc_csn_id, pat_id, visit_provider_id, enc_type,
    contact_day AS admit_date, contact_day AS px_date, cpt_code AS px,
    CASE
        WHEN regexp_full_match(cpt_code, '[0-9]{5}') THEN 'C1'
        WHEN regexp_full_match(cpt_code, '[+]?[0-9]{4}[A-Z]') THEN 'C2'
        WHEN regexp_full_match(cpt_code, '[A-V][0-9]{4}') THEN 'HC'
        ELSE 'ERROR'
    END AS px_type,
    'BI' AS px_source
FROM charges
JOIN kept USING (pat_enc_csn_id)
WHERE px_type <> 'ERROR'
