-- What merging the charges loaded from 2022 on does to each facility procedure, without its id.
WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
charges AS (
    SELECT 1 AS load_no, * FROM tdl_tran WHERE loaded_at < '2022-01-01'
    UNION ALL
    SELECT 2, * FROM tdl_tran
),
trusted AS (
    SELECT *
    FROM charges
    WHERE charge_slip_number <> ''
    QUALIFY count(DISTINCT coalesce(int_pat_id, ''))
        OVER (PARTITION BY load_no, charge_slip_number) = 1
)
SELECT pat_enc_csn_id, cpt_code AS px, orig_service_date,
    CASE WHEN max(load_no) = 1 THEN 'deleted' WHEN min(load_no) = 2 THEN 'inserted' ELSE 'kept' END
        AS action
FROM trusted
JOIN kept USING (pat_enc_csn_id)
WHERE regexp_full_match(cpt_code, '[0-9]{5}|[+]?[0-9]{4}[A-Z]|[A-V][0-9]{4}')
GROUP BY ALL
