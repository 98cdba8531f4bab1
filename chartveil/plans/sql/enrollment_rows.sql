-- The enrollment table under source ids and with true dates.
WITH kept AS (
    SELECT *, contact_date::DATE AS contact_day
    FROM pat_enc
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
)
SELECT pat_id, min(contact_day) AS enr_start_date, max(contact_day) AS enr_end_date,
    (enr_end_date - enr_start_date)::INTEGER AS span_days, 'Y' AS chart, 'A' AS enr_basis
FROM kept
GROUP BY pat_id
HAVING span_days > 30
