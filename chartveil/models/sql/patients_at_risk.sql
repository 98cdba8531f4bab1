-- The patients who get a risk for 2022 and 2023, with their age and what came of it.
SELECT pat_id, DATE '2022-01-01' - birth_date::DATE AS age_in_days,
    coalesce(death_date < '2024-01-01', false) AS died
FROM patient
WHERE birth_date IS NOT NULL AND coalesce(death_date >= '2022-01-01', true) AND pat_id IN (
    SELECT pat_id
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND contact_date < '2022-01-01'
)
