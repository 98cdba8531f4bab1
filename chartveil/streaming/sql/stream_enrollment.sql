WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
)
SELECT pat_id, min(contact_day) AS first_day, max(contact_day) AS last_day,
    count(contact_day) AS n_encounters
FROM kept
GROUP BY pat_id
HAVING last_day - first_day > 30
