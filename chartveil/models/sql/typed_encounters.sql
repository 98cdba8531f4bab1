-- Every encounter with its mapped type, whether it is trained on, and the two signs, check-in and
-- weight, that a simple guess of its type goes by.
SELECT pat_enc_csn_id, nullif(z.target_code, '') AS known_type,
    coalesce(known_type IS NOT NULL AND contact_date < '2023-01-01', false) AS is_training,
    concat(checkin_time IS NULL, weight IS NULL) AS signs
FROM pat_enc
LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
