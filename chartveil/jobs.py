"""Registry of jobs by name, used by the CLI and schedulers.

A job is a function that takes a SparkSession and a source and returns a DataFrame. Its docstring
is its description, and any additional parameters are its options.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartveil.analytics import (
    comorbidity,
    controls,
    diagnoses,
    encounters,
    incidence,
    labs,
    medications,
    patients,
)
from chartveil.models import encounter_types, lab_mappings, mortality, segments
from chartveil.quality import (
    attrition,
    billing,
    coding,
    comparison,
    conformance,
    date_audit,
    feeds,
    mappings,
    offset_recovery,
    plausibility,
    privacy,
    profiles,
)
from chartveil.release import (
    backfills,
    catalog,
    crosswalks,
    incremental,
    loads,
    pipeline,
    refresh,
    studies,
    withdrawals,
)
from chartveil.sources import staging
from chartveil.streaming import charges as charge_streams
from chartveil.streaming import encounters as encounter_streams
from chartveil.streaming import labs as lab_streams
from chartveil.streaming.feeds import StreamJob

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Building a release": [
        staging.stage_extract,
        pipeline.full_release,
        pipeline.resume_release,
        catalog.catalog_release,
        crosswalks.patient_crosswalk,
        crosswalks.encounter_crosswalk,
        crosswalks.provider_crosswalk,
        crosswalks.pseudonym_pool,
        loads.load_demographics,
        loads.load_encounter,
        loads.load_enrollment,
        loads.load_diagnosis,
        loads.load_vital,
        loads.load_death,
        loads.load_procedures,
        loads.load_procedures_facility,
        loads.load_procedures_professional,
        loads.load_prescribing,
        loads.load_lab_result,
        loads.load_condition,
        studies.study_cohort_release,
        withdrawals.patient_withdrawal,
    ],
    "Checking a release": [
        conformance.release_conformance_check,
        date_audit.release_date_audit,
        offset_recovery.offset_recovery_audit,
        comparison.release_comparison,
        privacy.reidentification_risk,
        privacy.generalized_demographics,
        privacy.population_counts_suppressed,
        encounters.chart_review_sample,
        attrition.encounter_link_attrition,
        attrition.demographics_exclusions,
        attrition.facility_charge_attrition,
        attrition.lab_result_attrition,
    ],
    "Checking an extract": [
        profiles.extract_column_profile,
        feeds.placeholder_ids,
        feeds.feed_latency,
        feeds.encounter_completeness,
        encounters.encounter_monthly_trend,
        plausibility.date_plausibility,
        plausibility.vital_plausibility,
        plausibility.lab_flag_agreement,
        plausibility.patient_mismatches,
        billing.ambiguous_charge_slips,
        billing.multi_encounter_charge_slips,
        billing.slip_linked_patients,
        billing.duplicate_charges,
        billing.cross_feed_procedures,
    ],
    "Keeping up codes and maps": [
        mappings.unmapped_codes,
        mappings.mapping_fanout,
        billing.procedure_code_classes,
        coding.diagnosis_code_repairs,
        coding.lab_value_coding,
        coding.lab_unit_standardization,
        coding.lab_reference_ranges,
        coding.prescription_start_dates,
        labs.approx_lab_quantiles,
        labs.lab_trimmed_ranges,
        lab_mappings.lab_mapping_suggestions,
        encounter_types.encounter_type_imputation,
    ],
    "Backfilling tables that are kept current": [
        refresh.release_refresh,
        backfills.patient_crosswalk_refresh,
        backfills.encounter_refresh,
        backfills.enrollment_merge,
        backfills.lab_result_upsert,
        backfills.procedures_facility_refresh,
        encounter_streams.stream_encounter_load,
        encounter_streams.stream_enrollment,
        charge_streams.stream_charge_dedupe,
        charge_streams.stream_ambiguous_slips,
        lab_streams.stream_lab_results,
        lab_streams.stream_daily_critical_labs,
        lab_streams.stream_order_result_match,
    ],
    "Preparing studies": [
        patients.patient_summary,
        patients.patient_race_resolution,
        patients.tobacco_status,
        patients.latest_vitals,
        encounters.patient_timeline,
        encounters.enrollment_spells,
        encounters.readmissions_30_day,
        encounters.survival_curve,
        diagnoses.top_diagnoses,
        diagnoses.comorbidity_pairs,
        diagnoses.approx_patients_per_diagnosis,
        incidence.diagnosis_incidence,
        controls.matched_controls,
        comorbidity.comorbidity_index,
        medications.medication_eras,
        medications.lab_before_prescription,
        mortality.mortality_risk,
        segments.patient_segments,
    ],
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}

INCREMENTAL_TABLES: dict[str, type[incremental.IncrementalTable]] = {
    "release": refresh.CurrentRelease,
    "encounter": incremental.EncounterTable,
    "enrollment": incremental.ContactPeriods,
    "lab_results": incremental.CurrentLabResults,
    "facility_procedures": incremental.FacilityProcedures,
}

STREAMS: dict[str, type[StreamJob]] = {
    "encounter_load": encounter_streams.EncounterLoad,
    "enrollment": encounter_streams.Enrollment,
    "charge_dedupe": charge_streams.ChargeDedupe,
    "ambiguous_slips": charge_streams.AmbiguousSlips,
    "lab_results": lab_streams.LabResults,
    "daily_critical_labs": lab_streams.DailyCriticalLabs,
    "order_result_match": lab_streams.OrderResultMatch,
}
