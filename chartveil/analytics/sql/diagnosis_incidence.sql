WITH visits AS (
    SELECT pat_enc_csn_id, pat_id, contact_date::DATE AS day, year(birth_date) AS birth_year
    FROM pat_enc JOIN patient USING (pat_id)
    WHERE visit_provider_id <> '' AND pat_id <> '' AND contact_date IS NOT NULL
),
periods AS (
    SELECT pat_id, birth_year, min(day) + 365 AS first_day, max(day) AS last_day
    FROM visits
    GROUP BY ALL
    HAVING first_day <= last_day
),
person_years AS (
    SELECT pat_id, y::INTEGER AS calendar_year,
        CASE WHEN y >= birth_year THEN least((y - birth_year) // 10 * 10, 90)::INTEGER END AS age_band,
        greatest(first_day, make_date(y, 1, 1)) AS from_day,
        least(last_day, make_date(y, 12, 31)) AS to_day
    FROM periods, generate_series(year(first_day), year(last_day)) AS years(y)
),
onsets AS (
    SELECT pat_id, left(icd9_code, 3) AS dx_family, min(day) AS onset
    FROM pat_enc_dx JOIN visits USING (pat_enc_csn_id)
    WHERE icd9_code <> ''
    GROUP BY ALL
)
SELECT dx_family, calendar_year, age_band,
    count(*) FILTER (onset BETWEEN from_day AND to_day) AS n_cases,
    sum(greatest(least(to_day, onset) - from_day + 1, 0))::BIGINT AS days_at_risk,
    365250 * n_cases / nullif(days_at_risk, 0) AS rate
FROM person_years
CROSS JOIN (SELECT DISTINCT dx_family FROM onsets)
LEFT JOIN onsets USING (pat_id, dx_family)
GROUP BY dx_family, calendar_year, age_band
