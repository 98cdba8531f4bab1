WITH source_rows AS (
    SELECT 'pat_enc' AS table_name, pat_enc_csn_id FROM pat_enc
    UNION ALL SELECT 'pat_enc_dx', pat_enc_csn_id FROM pat_enc_dx
    UNION ALL SELECT 'social_hx', pat_enc_csn_id FROM social_hx
    UNION ALL SELECT 'tdl_tran', pat_enc_csn_id FROM tdl_tran
    UNION ALL SELECT 'arpb_transactions', pat_enc_csn_id FROM arpb_transactions
    UNION ALL SELECT 'order_med', pat_enc_csn_id FROM order_med
    UNION ALL SELECT 'order_proc', pat_enc_csn_id FROM order_proc
)
SELECT table_name,
    CASE
        WHEN r.pat_enc_csn_id IS NULL THEN 'no_encounter_id'
        WHEN e.pat_enc_csn_id IS NULL THEN 'unknown_encounter'
        WHEN p.pat_id IS NULL THEN 'unknown_patient'
        WHEN nullif(visit_provider_id, '') IS NULL THEN 'no_provider'
        ELSE 'linked'
    END AS outcome,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM source_rows r
LEFT JOIN pat_enc e ON e.pat_enc_csn_id = r.pat_enc_csn_id
LEFT JOIN patient p ON p.pat_id = nullif(e.pat_id, '')
GROUP BY table_name, outcome
