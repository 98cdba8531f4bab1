"""Patient-level summaries: race, tobacco use, latest vitals and utilization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.demographics import race_code
from chartveil.functions.values import finite, first_match
from chartveil.functions.vitals import (
    height_inches,
    smokes,
    tobacco_codes,
    weight_pounds,
)
from chartveil.operators.distinct import partial_count_distinct
from chartveil.plans.lookups import get_category_lookup, with_label
from chartveil.plans.selections import (
    get_attended_encounters,
    get_coded_diagnoses,
    get_final_reports,
    get_lab_orders,
    of_registered_patients,
)
from chartveil.sources.extract import Source, open_extract

# Single-race codes, the multiracial code, and nonspecific codes from most to least informative.
SINGLE_RACES = ("01", "02", "03", "04", "05")
MULTIPLE_RACES = "06"
NONSPECIFIC_RACES = ("OT", "07", "UN")


def patient_race_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each patient's race entries to a single code to avoid double counting.

    Patients with two or more single-race codes are classified as multiracial. Otherwise the most
    informative code takes precedence. Entries missing from the category lookup are ignored.
    """
    extract = open_extract(spark, source)
    race_lookup = get_category_lookup(extract, "patient_race").select(
        "patient_race_c", race_code("code_name").alias("code")
    )
    codes = F.col("codes")
    is_multiracial = F.size(F.array_intersect(codes, F.lit(list(SINGLE_RACES)))) > 1
    precedence = (MULTIPLE_RACES, *SINGLE_RACES, *NONSPECIFIC_RACES)
    rules = [
        (is_multiracial, MULTIPLE_RACES),
        *((F.array_contains(codes, c), c) for c in precedence),
    ]
    return (
        extract.table("patient")
        .select("pat_id", F.explode_outer("patient_race_c").alias("patient_race_c"))
        .join(
            extract.broadcast_if_small("zc_category", race_lookup),
            "patient_race_c",
            "left",
        )
        .groupBy("pat_id")
        .agg(F.collect_set("code").alias("codes"))
        .withColumns({"race": first_match(rules, "NI"), "n_race_codes": F.size(codes)})
        .drop("codes")
    )


def tobacco_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's latest tobacco codes and an ever-smoker flag.

    If the latest encounter has multiple social history records, the lowest codes break the tie.
    """
    extract = open_extract(spark, source)
    codes = F.struct(
        "tobacco", "tobacco_type", F.isnull("smoking").alias("uncoded"), "smoking"
    )
    encounter_status = (
        with_label(extract.table("social_hx"), extract, "tobacco_user")
        .select(
            "pat_enc_csn_id",
            smokes().alias("smokes"),
            *tobacco_codes("tobacco_user_label"),
        )
        .groupBy("pat_enc_csn_id")
        .agg(
            F.min(codes).alias("codes"),
            F.bool_or("smokes").alias("smokes"),
            F.count("*").alias("n"),
        )
    )
    return (
        encounter_status.join(
            get_attended_encounters(extract, having=["contact_date"]), "pat_enc_csn_id"
        )
        .groupBy("pat_id")
        .agg(
            F.max(F.struct("contact_date", "pat_enc_csn_id", "codes")).alias("latest"),
            F.bool_or("smokes").alias("ever_smoker"),
            F.sum("n").alias("n_entries"),
        )
        .transform(of_registered_patients, extract)
        .select(
            "pat_id",
            "latest.pat_enc_csn_id",
            "latest.codes.smoking",
            "latest.codes.tobacco",
            "latest.codes.tobacco_type",
            "ever_smoker",
            "n_entries",
        )
    )


def latest_vitals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's latest height, weight and blood pressure, each with its own date."""
    extract = open_extract(spark, source)

    def get_latest_measurement(is_measured: Column, *value_cols: str) -> Column:
        measurement = F.struct(
            "contact_date", "pat_enc_csn_id", "contact_day", *value_cols
        )
        return F.max(F.when(is_measured, measurement))

    has_complete_bp = F.isnotnull("bp_systolic") & F.isnotnull("bp_diastolic")
    return (
        get_attended_encounters(extract, having=["contact_date"])
        .withColumns({"ht": height_inches("height"), "wt": weight_pounds("weight")})
        .groupBy("pat_id")
        .agg(
            get_latest_measurement(F.isnotnull("ht"), "ht").alias("height"),
            get_latest_measurement(finite("weight") > 0, "wt").alias("weight"),
            get_latest_measurement(
                has_complete_bp, "bp_systolic", "bp_diastolic"
            ).alias("pressure"),
        )
        .transform(of_registered_patients, extract)
        .selectExpr(
            "pat_id",
            "height.ht",
            "height.contact_day AS ht_day",
            "weight.wt",
            "weight.contact_day AS wt_day",
            "pressure.bp_systolic AS systolic",
            "pressure.bp_diastolic AS diastolic",
            "pressure.contact_day AS bp_day",
        )
    )


def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row of utilization metrics per registered patient, for cohort searches.

    Counts each patient's attended encounters and the distinct providers, diagnosis codes,
    medications and final lab results associated with those encounters.
    """
    extract = open_extract(spark, source)
    encounters = get_attended_encounters(extract)
    patient_lookup = encounters.select("pat_enc_csn_id", "pat_id")
    result_counts = partial_count_distinct(
        get_final_reports(extract), ["order_proc_id"], "line_no"
    )
    metrics = {
        "n_diagnosis_codes": (
            get_coded_diagnoses(extract),
            F.count_distinct("icd9_code"),
        ),
        "n_medications": (
            extract.table("order_med"),
            F.count_distinct("medication_id"),
        ),
        "n_lab_results": (
            result_counts.join(get_lab_orders(extract), "order_proc_id"),
            F.sum("n_distinct"),
        ),
    }
    encounter_stats = encounters.groupBy("pat_id").agg(
        F.count("*").alias("n_encounters"),
        F.count_distinct("visit_provider_id").alias("n_providers"),
        F.min("contact_day").alias("first_day"),
        F.max("contact_day").alias("last_day"),
    )
    summary = (
        extract.table("patient")
        .select("pat_id")
        .join(encounter_stats, "pat_id", "left")
    )
    for name, (df, agg_expr) in metrics.items():
        patient_metric = (
            df.join(patient_lookup, "pat_enc_csn_id")
            .groupBy("pat_id")
            .agg(agg_expr.alias(name))
        )
        summary = summary.join(patient_metric, "pat_id", "left")
    return summary.fillna(0, ["n_encounters", "n_providers", *metrics])
