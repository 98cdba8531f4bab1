-- The load, before 2022 or after, that numbers each released encounter and the one that inserts it.
SELECT pat_enc_csn_id, pat_id,
    if(e.loaded_at < '2022-01-01', 1, 2) AS numbered_in,
    if(greatest(e.loaded_at, p.loaded_at) < '2022-01-01', 1, 2) AS inserted_in,
    contact_date::DATE AS admit_date
FROM pat_enc e
JOIN patient p USING (pat_id)
WHERE visit_provider_id <> '' AND pat_id <> ''
