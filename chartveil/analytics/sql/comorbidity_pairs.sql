WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
diagnosed AS (
    SELECT pat_id, left(icd9_code, 3) AS family, count(*) OVER (PARTITION BY family) AS n
    FROM pat_enc_dx
    JOIN kept USING (pat_enc_csn_id)
    WHERE icd9_code <> ''
    GROUP BY pat_id, family
)
SELECT a.family AS family_a, b.family AS family_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    n_both * (SELECT count(DISTINCT pat_id) FROM diagnosed) / (n_a * n_b) AS lift
FROM diagnosed a
JOIN diagnosed b ON a.pat_id = b.pat_id AND a.family < b.family
GROUP BY family_a, family_b, n_a, n_b
HAVING n_both >= 11
