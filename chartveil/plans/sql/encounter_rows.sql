-- The encounter table under source ids and with true dates.
WITH kept AS (
    SELECT e.*, contact_date::DATE AS contact_day,
        nullif(z.target_code, '') AS enc_type
    FROM pat_enc e
    LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
)
SELECT pat_enc_csn_id, pat_id, visit_provider_id, enc_type,
    contact_day AS admit_date, coalesce(strftime(checkin_time, '%H:%M'), '00:00') AS admit_time,
    contact_day AS discharge_date, strftime(contact_date, '%H:%M') AS discharge_time,
    'SITE' AS facilityid, 'NI' AS discharge_disposition, 'NI' AS discharge_status,
    'NI' AS drg_type, 'NI' AS admitting_source
FROM kept
