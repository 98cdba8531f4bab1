WITH claims (table_name, row_id, pat_enc_csn_id, row_pat_id) AS (
    SELECT 'tdl_tran', tdl_id, pat_enc_csn_id, int_pat_id FROM tdl_tran
    UNION ALL
    SELECT 'problem_list', problem_list_id, problem_ept_csn, pat_id FROM problem_list
)
SELECT claims.*, pat_id AS enc_pat_id
FROM claims
JOIN pat_enc USING (pat_enc_csn_id)
WHERE nullif(row_pat_id, '') <> nullif(pat_id, '')
