"""Reports showing source values alongside the output of the coding rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions import labs
from chartveil.functions.clinical import (
    DIAGNOSIS_CODE_PATTERN,
    split_diagnosis_codes,
    medication_start,
    medication_start_source,
    repaired_diagnosis,
)
from chartveil.functions.dates import days_between
from chartveil.functions.values import decimal_text, is_full_match
from chartveil.operators.joins import union_all
from chartveil.sources.extract import Source, open_extract


def lab_value_coding(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each lab report into a qualitative or numeric result and map its abnormal flag."""
    reports = open_extract(spark, source).table("order_results")
    return reports.select(
        "order_proc_id",
        "line_no",
        "loaded_at",
        labs.qualitative_result().alias("result_qual"),
        decimal_text(labs.numeric_result()).alias("result_num"),
        labs.abnormal_code("result_flag_c").alias("abn_ind"),
    )


def lab_unit_standardization(spark: SparkSession, source: Source) -> DataFrame:
    """List each lab component's reported units with their standardized spelling."""
    reports = open_extract(spark, source).table("order_results")
    return reports.groupBy("component_id", "reference_unit").agg(
        labs.standard_unit("reference_unit").alias("result_unit"),
        F.count("*").alias("n_results"),
    )


def lab_reference_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each lab component's free-text normal ranges into low and high bounds and modifiers."""
    reports = open_extract(spark, source).table("order_results")
    group_keys = ("component_id", "reference_low", "reference_high")
    return (
        reports.groupBy(*group_keys)
        .agg(F.count("*").alias("n_results"))
        .select(
            *group_keys,
            *labs.parse_normal_range("reference_low", "reference_high"),
            "n_results",
        )
    )


def prescription_start_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each medication order's start from its four date columns and report which was used."""
    orders = open_extract(spark, source).table("order_med")
    return orders.select(
        "order_med_id",
        medication_start().alias("start_at"),
        medication_start_source().alias("start_source"),
        days_between(medication_start(), "order_end_time").alias("duration_days"),
    )


def diagnosis_code_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Propose corrections for malformed diagnosis codes, which a release passes through unchanged.

    A value containing multiple codes yields one row per code, numbered by ``part_no``.
    ``proposed_code`` is null if cleaning does not produce a valid code. ``n_rows`` counts the
    diagnoses and problem list entries with that value.
    """
    extract = open_extract(spark, source)
    codes = union_all(
        extract.table(name, having=["icd9_code"]).select("icd9_code")
        for name in ("pat_enc_dx", "problem_list")
    )
    return (
        codes.filter(~is_full_match("icd9_code", DIAGNOSIS_CODE_PATTERN))
        .groupBy("icd9_code")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "*", F.posexplode(split_diagnosis_codes("icd9_code")).alias("place", "part")
        )
        .select(
            "icd9_code",
            (F.col("place") + 1).alias("part_no"),
            repaired_diagnosis("part").alias("proposed_code"),
            "n_rows",
        )
    )
