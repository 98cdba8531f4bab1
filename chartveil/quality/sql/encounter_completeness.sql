WITH kept AS (
    SELECT pat_enc_csn_id AS id, year(contact_date)::INTEGER AS contact_year,
        coalesce(nullif(z.target_code, ''), 'NI') AS enc_type
    FROM pat_enc
    LEFT JOIN zc_category z ON z.category = 'enc_type' AND z.code_c IS NOT DISTINCT FROM enc_type_c
    WHERE visit_provider_id <> '' AND pat_id <> '' AND pat_id IN (SELECT pat_id FROM patient)
        AND contact_date IS NOT NULL
),
marked AS (
    SELECT enc_type, contact_year,
        EXISTS (FROM pat_enc_dx WHERE pat_enc_csn_id = id AND icd9_code <> '') AS diagnosis,
        EXISTS (FROM social_hx WHERE pat_enc_csn_id = id) AS tobacco_history,
        EXISTS (FROM tdl_tran WHERE pat_enc_csn_id = id) AS facility_charge,
        EXISTS (FROM arpb_transactions WHERE pat_enc_csn_id = id AND tx_type_c = 1) AS charge,
        EXISTS (FROM order_med WHERE pat_enc_csn_id = id) AS prescription,
        EXISTS (FROM order_proc WHERE pat_enc_csn_id = id AND order_type_c IN (7, 61)) AS lab_order
    FROM kept
)
SELECT enc_type, contact_year, count(*) AS n_encounters,
    avg(diagnosis::INTEGER) AS diagnosis_share,
    avg(tobacco_history::INTEGER) AS tobacco_history_share,
    avg(facility_charge::INTEGER) AS facility_charge_share,
    avg(charge::INTEGER) AS professional_charge_share,
    avg(prescription::INTEGER) AS prescription_share,
    avg(lab_order::INTEGER) AS lab_order_share
FROM marked
GROUP BY enc_type, contact_year
