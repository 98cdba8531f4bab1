-- The demographics table under source ids and with true dates.
WITH
-- The source's race labels with their research codes.
race_codes (label, code) AS (
    VALUES ('American Indian or Alaska Native', '01'), ('Asian', '02'),
        ('Black or African-American', '03'), ('Native Hawaiian and Other Pacific Islander', '04'),
        ('White or Caucasian', '05'), ('More Than One Race', '06'), ('Patient Refused', '07'),
        ('I choose not to provide this information', '07'), ('Unknown', 'UN'),
        ('Unknown/Other', 'UN'), ('Other', 'OT')
),
-- The source's ethnic group labels with their research codes.
hispanic_codes (label, code) AS (
    VALUES ('Hispanic or Latino', 'Y'), ('I choose not to provide this information', 'R'),
        ('Unknown', 'UN'), ('Unknown/Other', 'UN')
)
SELECT pat_id, birth_date::DATE AS birth_date, strftime(birth_date, '%H:%M') AS birth_time,
    coalesce(MAP {'Female': 'F', 'Male': 'M'}[s.code_name], 'UN') AS sex,
    coalesce(hispanic_codes.code, 'N') AS hispanic,
    coalesce(race_codes.code, 'NI') AS race,
    'N' AS biobank_flag
FROM (SELECT *, unnest(patient_race_c) AS race_c FROM patient)
JOIN zc_category s ON s.category = 'sex' AND s.code_c = sex_c
JOIN zc_category g ON g.category = 'ethnic_group' AND g.code_c = ethnic_group_c
JOIN zc_category r ON r.category = 'patient_race' AND r.code_c = race_c
LEFT JOIN hispanic_codes ON hispanic_codes.label = g.code_name
LEFT JOIN race_codes ON race_codes.label = r.code_name
