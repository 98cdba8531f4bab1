SELECT DISTINCT pat_enc_csn_id, cpt_code AS px, orig_service_date,
    CASE
        WHEN regexp_full_match(cpt_code, '[0-9]{5}') THEN 'C1'
        WHEN regexp_full_match(cpt_code, '[+]?[0-9]{4}[A-Z]') THEN 'C2'
        WHEN regexp_full_match(cpt_code, '[A-V][0-9]{4}') THEN 'HC'
        ELSE 'ERROR'
    END AS px_type
FROM tdl_tran
WHERE pat_enc_csn_id IS NOT NULL AND charge_slip_number <> '' AND px_type <> 'ERROR'
