WITH measured AS (
    SELECT *,
        CASE WHEN regexp_full_match(height, '[0-9]+'' [0-9]+([.][0-9]+)?"?')
            THEN 12 * split_part(height, '''', 1)::DOUBLE
                + rtrim(split_part(height, ' ', 2), '"')::DOUBLE
        END AS ht,
        CASE WHEN isfinite(weight) THEN weight / 16 END AS wt,
        CASE WHEN ht > 0 AND wt > 0 THEN 703 * wt / (ht * ht) END AS computed_bmi
    FROM pat_enc
)
SELECT pat_enc_csn_id, ht, wt, computed_bmi,
    coalesce(height <> '' AND ht IS NULL, false) AS bad_height,
    coalesce(isfinite(bmi) AND abs(computed_bmi - bmi) > computed_bmi / 10, false) AS bad_bmi,
    coalesce(bp_diastolic >= bp_systolic, false) AS bad_pressure
FROM measured
WHERE bad_height OR bad_bmi OR bad_pressure
