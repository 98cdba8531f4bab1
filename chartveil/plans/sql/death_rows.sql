-- The death table under source ids and with true dates.
SELECT pat_id, death_date, 'N' AS death_date_impute, 'L' AS death_source,
    'E' AS death_match_confidence
FROM patient
WHERE death_date IS NOT NULL
