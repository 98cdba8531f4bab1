-- The condition table under source ids and with true dates.
SELECT problem_ept_csn AS pat_enc_csn_id, pat_id,
    noted_date AS report_date, resolved_date AS resolve_date,
    coalesce(MAP {1: 'AC', 2: 'RS'}[problem_status_c], 'NI') AS condition_status,
    nullif(icd9_code, '') AS condition, '09' AS condition_type, 'HC' AS condition_source
FROM problem_list
WHERE problem_status_c <> 3
    AND problem_ept_csn IN (SELECT pat_enc_csn_id FROM pat_enc)
    AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
