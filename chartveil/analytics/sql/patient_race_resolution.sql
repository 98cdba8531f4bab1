WITH
-- The source's race labels with their research codes.
race_codes (label, code) AS (
    VALUES ('American Indian or Alaska Native', '01'), ('Asian', '02'),
        ('Black or African-American', '03'), ('Native Hawaiian and Other Pacific Islander', '04'),
        ('White or Caucasian', '05'), ('More Than One Race', '06'), ('Patient Refused', '07'),
        ('I choose not to provide this information', '07'), ('Unknown', 'UN'),
        ('Unknown/Other', 'UN'), ('Other', 'OT')
),
coded AS (
    SELECT DISTINCT pat_id, coalesce(code, 'NI') AS code
    FROM (SELECT pat_id, unnest(patient_race_c) AS race_c FROM patient)
    JOIN zc_category ON category = 'patient_race' AND code_c = race_c
    LEFT JOIN race_codes ON label = code_name
)
SELECT pat_id,
    CASE WHEN count(*) FILTER (code BETWEEN '01' AND '05') > 1 THEN '06'
        ELSE coalesce(arg_min(code, strpos('06 01 02 03 04 05 OT 07 UN NI', code)), 'NI')
    END AS race,
    count(code)::INTEGER AS n_race_codes
FROM patient
LEFT JOIN coded USING (pat_id)
GROUP BY pat_id
