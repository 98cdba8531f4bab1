"""Plausibility and consistency checks for source records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions import labs
from chartveil.functions.clinical import medication_start
from chartveil.functions.dates import days_between
from chartveil.functions.values import ColumnOrName, finite, is_true
from chartveil.functions.vitals import height_inches, weight_pounds
from chartveil.operators.joins import union_all
from chartveil.plans.selections import get_final_numeric_reports
from chartveil.sources.extract import Source, open_extract

# BMI = BMI_FACTOR * weight (lb) / height (in) ** 2.
BMI_FACTOR = 703

# (row id, encounter id, patient id) columns of tables that reference both an encounter and a patient.
PATIENT_REFERENCES = {
    "tdl_tran": ("tdl_id", "pat_enc_csn_id", "int_pat_id"),
    "problem_list": ("problem_list_id", "problem_ept_csn", "pat_id"),
}


def date_plausibility(spark: SparkSession, source: Source) -> DataFrame:
    """List records with dates in an impossible order, with the discrepancy in days.

    Flags encounters before birth or after death, medication orders and problems that end before
    they start, and orders with a result dated before the order.
    """
    extract = open_extract(spark, source)
    encounters = extract.table("pat_enc", having=["pat_id", "contact_date"])
    first_results = (
        extract.table("order_results", having=["result_date"])
        .groupBy("order_proc_id")
        .agg(F.min("result_date").alias("result_date"))
    )
    return union_all(
        [
            _check_date_order(
                encounters.join(extract.table("patient"), "pat_id"),
                "pat_enc_csn_id",
                encounter_before_birth=("birth_date", "contact_date"),
                encounter_after_death=("contact_date", "death_date"),
            ),
            _check_date_order(
                extract.table("order_med", having=["order_end_time"]),
                "order_med_id",
                medication_ends_before_start=(medication_start(), "order_end_time"),
            ),
            _check_date_order(
                extract.table("problem_list", having=["noted_date", "resolved_date"]),
                "problem_list_id",
                problem_resolved_before_noted=("noted_date", "resolved_date"),
            ),
            _check_date_order(
                extract.table("order_proc").join(first_results, "order_proc_id"),
                "order_proc_id",
                result_before_order=("ordering_date", "result_date"),
            ),
        ]
    )


def _check_date_order(
    df: DataFrame, id_col: str, **rules: tuple[ColumnOrName, ColumnOrName]
) -> DataFrame:
    """Return violations of ``(start, end)`` rules, where start falls on a later day than end."""
    rule_results = (
        F.struct(F.lit(rule).alias("rule"), days_between(end, start).alias("days_off"))
        for rule, (start, end) in rules.items()
    )
    return (
        df.select(F.col(id_col).alias("row_id"), F.inline(F.array(*rule_results)))
        .filter(F.col("days_off") > 0)
        .select("rule", "row_id", "days_off")
    )


def vital_plausibility(spark: SparkSession, source: Source) -> DataFrame:
    """List encounters with unparseable or inconsistent vital signs.

    Flags a height that can't be parsed, a BMI more than 10% away from the value computed from
    height and weight, and a diastolic blood pressure at or above the systolic.
    """
    height = F.col("ht")
    weight = F.col("wt")
    computed_bmi = F.col("computed_bmi")
    failure_conditions = {
        "bad_height": F.isnotnull("height") & height.isNull(),
        "bad_bmi": F.abs(computed_bmi - finite("bmi")) > computed_bmi / 10,
        "bad_pressure": F.col("bp_diastolic") >= F.col("bp_systolic"),
    }
    bmi_expr = F.when(
        (height > 0) & (weight > 0), F.try_divide(BMI_FACTOR * weight, height * height)
    )
    return (
        open_extract(spark, source)
        .table("pat_enc")
        .withColumns(
            {"ht": height_inches("height"), "wt": weight_pounds(finite("weight"))}
        )
        .withColumn("computed_bmi", bmi_expr)
        .withColumns(
            {name: is_true(condition) for name, condition in failure_conditions.items()}
        )
        .filter(" OR ".join(failure_conditions))
        .select("pat_enc_csn_id", height, weight, computed_bmi, *failure_conditions)
    )


def lab_flag_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count final results whose flag disagrees with their reference range, per lab component.

    A release derives its abnormal indicator from the flag alone, so this measures its reliability.
    Only results with plain numeric reference bounds and low <= high are checked.
    """
    value = F.col("ord_num_value")
    low = F.col("low")
    high = F.col("high")
    flag = F.col("result_flag_c")
    is_in_range = value.between(low, high)
    is_flagged = is_true(flag.isin(*labs.ABNORMAL_CODES))
    is_flag_reversed = ((value < low) & flag.isin(*labs.HIGH_FLAGS)) | (
        (value > high) & flag.isin(*labs.LOW_FLAGS)
    )
    return (
        get_final_numeric_reports(open_extract(spark, source))
        .withColumns(
            {
                bound: labs.parse_numeric_bound(f"reference_{bound}")
                for bound in ("low", "high")
            }
        )
        .filter(low <= high)
        .groupBy("component_id")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(~is_in_range).alias("n_out_of_range"),
            F.count_if(~is_in_range & ~is_flagged).alias("n_unflagged"),
            F.count_if(is_in_range & is_flagged).alias("n_flagged_in_range"),
            F.count_if(is_flag_reversed).alias("n_wrong_side"),
        )
    )


def patient_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find charges and problem list entries whose patient id differs from their encounter's."""
    extract = open_extract(spark, source)
    patient_references = union_all(
        extract.table(name, having=[encounter_col, patient_col]).select(
            F.lit(name).alias("table_name"),
            F.col(id_col).alias("row_id"),
            F.col(encounter_col).alias("pat_enc_csn_id"),
            F.col(patient_col).alias("row_pat_id"),
        )
        for name, (id_col, encounter_col, patient_col) in PATIENT_REFERENCES.items()
    )
    encounter_patients = extract.table("pat_enc", having=["pat_id"]).select(
        "pat_enc_csn_id", F.col("pat_id").alias("enc_pat_id")
    )
    return (
        patient_references.join(encounter_patients, "pat_enc_csn_id")
        .filter(F.col("row_pat_id") != F.col("enc_pat_id"))
        .select(*patient_references.columns, "enc_pat_id")
    )
