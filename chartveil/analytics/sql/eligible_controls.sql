WITH histories AS (
    SELECT pat_id, sex_c, year(birth_date) AS birth_year, min(contact_date::DATE) AS first_day,
        max(contact_date::DATE) AS last_day,
        min(contact_date::DATE) FILTER (icd9_code LIKE '250%') AS index_day
    FROM patient
    JOIN pat_enc USING (pat_id)
    LEFT JOIN pat_enc_dx USING (pat_enc_csn_id)
    WHERE visit_provider_id <> '' AND pat_id <> '' AND birth_date IS NOT NULL AND sex_c IS NOT NULL
    GROUP BY ALL
)
SELECT cases.pat_id AS case_pat_id, cases.index_day,
    coalesce(list(controls.pat_id) FILTER (controls.pat_id IS NOT NULL), []) AS eligible
FROM histories cases
LEFT JOIN histories controls
    ON (cases.sex_c, cases.birth_year) = (controls.sex_c, controls.birth_year)
    AND cases.index_day BETWEEN controls.first_day AND controls.last_day
    AND cases.index_day < coalesce(controls.index_day, 'infinity')
WHERE cases.index_day IS NOT NULL
GROUP BY ALL
