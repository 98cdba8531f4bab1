WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
trusted_slips AS (
    SELECT charge_slip_number
    FROM tdl_tran
    WHERE charge_slip_number <> ''
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(int_pat_id, '')) = 1
),
screened AS (
    SELECT t.*,
        CASE
            WHEN nullif(cpt_code, '') IS NULL THEN 'no_code'
            WHEN nullif(t.charge_slip_number, '') IS NULL THEN 'no_slip'
            WHEN s.charge_slip_number IS NULL THEN 'ambiguous_slip'
            WHEN k.pat_enc_csn_id IS NULL THEN 'no_encounter'
            WHEN NOT regexp_full_match(cpt_code, '[0-9]{5}|[+]?[0-9]{4}[A-Z]|[A-V][0-9]{4}')
                THEN 'bad_code'
        END AS reason
    FROM tdl_tran t
    LEFT JOIN trusted_slips s ON s.charge_slip_number = t.charge_slip_number
    LEFT JOIN kept k ON k.pat_enc_csn_id = t.pat_enc_csn_id
)
SELECT tdl_id,
    coalesce(reason, if(tdl_id = min(tdl_id) OVER postings, 'loaded', 'duplicate')) AS outcome
FROM screened
WINDOW postings AS (PARTITION BY reason, pat_enc_csn_id, cpt_code, orig_service_date)
