WITH facility AS (
    SELECT DISTINCT pat_enc_csn_id, cpt_code, true AS in_facility FROM tdl_tran
),
professional AS (
    SELECT DISTINCT pat_enc_csn_id, cpt_code, true AS in_professional
    FROM arpb_transactions
    WHERE tx_type_c = 1
)
SELECT cpt_code,
    count(*) FILTER (in_facility AND in_professional) AS n_both,
    count(*) FILTER (in_professional IS NULL) AS n_facility_only,
    count(*) FILTER (in_facility IS NULL) AS n_professional_only
FROM facility
FULL JOIN professional USING (pat_enc_csn_id, cpt_code)
WHERE pat_enc_csn_id IS NOT NULL AND cpt_code <> ''
GROUP BY cpt_code
