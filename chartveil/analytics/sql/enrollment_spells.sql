WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
),
gaps AS (
    SELECT pat_id, contact_day,
        contact_day - lag(contact_day) OVER (PARTITION BY pat_id ORDER BY contact_day) AS gap
    FROM kept
    WHERE contact_day IS NOT NULL
),
spells AS (
    SELECT *,
        1 + count(*) FILTER (gap > 365) OVER (PARTITION BY pat_id ORDER BY contact_day) AS spell_no
    FROM gaps
)
SELECT pat_id, spell_no::INTEGER AS spell_no, min(contact_day) AS first_day,
    max(contact_day) AS last_day, count(*) AS n_encounters
FROM spells
GROUP BY ALL
