WITH
-- The groups of the Charlson index with their weights and the starts of their ICD-9-CM codes.
condition_groups (name, weight, codes) AS (
    VALUES ('myocardial_infarction', 1, '41[02]'), ('heart_failure', 1, '428'),
        ('peripheral_vascular', 1, '441|443[.]9|785[.]4|V43[.]4'),
        ('cerebrovascular', 1, '43[0-8]'), ('dementia', 1, '290'),
        ('chronic_pulmonary', 1, '49[0-6]|50[0-5]|506[.]4'),
        ('rheumatic', 1, '710[.][014]|714[.]([0-2]|81)|725'), ('peptic_ulcer', 1, '53[1-4]'),
        ('mild_liver', 1, '571[.][2456]'), ('diabetes', 1, '250[.][01237]'),
        ('complicated_diabetes', 2, '250[.][4-6]'), ('paralysis', 2, '342|344[.]1'),
        ('renal', 2, '58[2568]|583[.][0-7]'),
        ('cancer', 2, '1[4568][0-9]|17[0-24-9]|19[0-5]|20[0-8]'),
        ('severe_liver', 3, '456[.][0-2]|572[.][2-8]'), ('metastatic_cancer', 6, '19[6-9]'),
        ('aids', 6, '04[2-4]')
),
typed AS (
    SELECT pat_enc_csn_id,
        upper(trim(unnest(string_split(replace(icd9_code, ';', ','), ',')), ' ')) AS part
    FROM pat_enc_dx
),
tidied AS (
    SELECT pat_enc_csn_id, left(part, 3) || '.' || ltrim(substr(part, 4), '.') AS code
    FROM typed
    WHERE regexp_full_match(part, '[0-9V][0-9]{2}[.]?[0-9]{0,2}')
),
found AS (
    SELECT DISTINCT pat_id, name, condition_groups.weight
    FROM tidied
    JOIN pat_enc USING (pat_enc_csn_id)
    JOIN condition_groups ON regexp_matches(code, '^(' || codes || ')')
    WHERE visit_provider_id <> '' AND pat_id <> ''
),
counted AS (
    SELECT *
    FROM found
    QUALIFY weight = max(weight) OVER (
        PARTITION BY pat_id, regexp_replace(name, '^(mild|severe|complicated|metastatic)_', '')
    )
)
SELECT pat_id, coalesce(sum(weight), 0)::INTEGER AS score, count(name)::INTEGER AS n_conditions,
    string_agg(name, ', ' ORDER BY name) AS conditions
FROM patient
LEFT JOIN counted USING (pat_id)
GROUP BY pat_id
