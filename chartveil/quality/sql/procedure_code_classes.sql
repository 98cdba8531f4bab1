WITH charges AS (
    SELECT cpt_code, 'facility' AS feed FROM tdl_tran
    UNION ALL
    SELECT cpt_code, 'professional' FROM arpb_transactions WHERE tx_type_c = 1
)
SELECT cpt_code,
    CASE
        WHEN regexp_full_match(cpt_code, '[0-9]{5}') THEN 'C1'
        WHEN regexp_full_match(cpt_code, '[+]?[0-9]{4}[A-Z]') THEN 'C2'
        WHEN regexp_full_match(cpt_code, '[A-V][0-9]{4}') THEN 'HC'
        ELSE 'ERROR'
    END AS px_type,
    count(*) FILTER (feed = 'facility') AS n_facility,
    count(*) FILTER (feed = 'professional') AS n_professional
FROM charges
WHERE cpt_code <> ''
GROUP BY cpt_code
