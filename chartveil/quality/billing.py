"""Data quality checks for the facility and professional billing feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.clinical import procedure_type
from chartveil.functions.values import count_distinct_with_null
from chartveil.operators.components import connected_components
from chartveil.operators.joins import join_derived, union_all
from chartveil.plans.billing import PROCEDURE_KEY, ambiguous_slips
from chartveil.plans.selections import get_professional_charges
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import ScratchSpace


def ambiguous_charge_slips(spark: SparkSession, source: Source) -> DataFrame:
    """Find charge slips billed to multiple patients. A release excludes their charges.

    A null patient ID counts as a distinct patient.
    """
    return ambiguous_slips(open_extract(spark, source))


def multi_encounter_charge_slips(spark: SparkSession, source: Source) -> DataFrame:
    """Find charge slips that span multiple encounters.

    A release accepts them except in strict mode, since a course of treatment may be billed on one
    slip. A null encounter or patient ID counts as a distinct value.
    """
    return (
        open_extract(spark, source)
        .table("tdl_tran", having=["charge_slip_number"])
        .groupBy("charge_slip_number")
        .agg(
            count_distinct_with_null("pat_enc_csn_id").alias("n_encounters"),
            count_distinct_with_null("int_pat_id").alias("n_patients"),
            F.count("*").alias("n_charges"),
        )
        .filter(F.col("n_encounters") > 1)
    )


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """List facility charges posted more than once for the same encounter, code and service date.

    ``first_tdl_id`` identifies the earliest loaded charge.
    """
    return (
        open_extract(spark, source)
        .table("tdl_tran", having=["pat_enc_csn_id", "cpt_code"])
        .groupBy(*PROCEDURE_KEY)
        .agg(
            F.count("*").alias("n_charges"),
            F.count_distinct("charge_slip_number").alias("n_slips"),
            F.min(F.struct("loaded_at", "tdl_id"))["tdl_id"].alias("first_tdl_id"),
        )
        .filter(F.col("n_charges") > 1)
    )


def procedure_code_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each billed procedure code by format and count its occurrences in each feed.

    A release rejects codes of type ERROR.
    """
    return (
        _union_billing_feeds(open_extract(spark, source), ["cpt_code"])
        .groupBy("cpt_code")
        .agg(
            F.coalesce(procedure_type("cpt_code"), F.lit("ERROR")).alias("px_type"),
            F.count_if("is_facility").alias("n_facility"),
            F.count_if(~F.col("is_facility")).alias("n_professional"),
        )
    )


def cross_feed_procedures(spark: SparkSession, source: Source) -> DataFrame:
    """For each procedure code, count the encounters billed in both feeds or in only one.

    A release loads both feeds, so the procedures counted in ``n_both`` appear in it twice.
    """
    in_facility = F.col("in_facility")
    in_professional = F.col("in_professional")
    return (
        _union_billing_feeds(
            open_extract(spark, source), ["pat_enc_csn_id", "cpt_code"]
        )
        .groupBy("pat_enc_csn_id", "cpt_code")
        .agg(
            F.bool_or("is_facility").alias("in_facility"),
            F.bool_or(~F.col("is_facility")).alias("in_professional"),
        )
        .groupBy("cpt_code")
        .agg(
            F.count_if(in_facility & in_professional).alias("n_both"),
            F.count_if(~in_professional).alias("n_facility_only"),
            F.count_if(~in_facility).alias("n_professional_only"),
        )
    )


def slip_linked_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Group patient IDs that are linked, directly or transitively, by shared charge slips.

    These groups suggest patient mix-ups or duplicate records. ``group_id`` is the smallest ID.
    """
    slip_patients = (
        open_extract(spark, source)
        .table("tdl_tran", having=["charge_slip_number", "int_pat_id"])
        .select("charge_slip_number", "int_pat_id")
        .distinct()
    )
    # Linking a slip's patients to one anchor patient gives the same components as all-pairs edges.
    anchors = (
        slip_patients.groupBy("charge_slip_number")
        .agg(F.min("int_pat_id").alias("anchor"), F.count("*").alias("n_patients"))
        .filter(F.col("n_patients") > 1)
    )
    edges = join_derived(slip_patients, anchors, "charge_slip_number")
    components = connected_components(
        edges, "int_pat_id", "anchor", ScratchSpace(spark).keep
    )
    return join_derived(components, components.groupBy("root").count(), "root").select(
        F.col("node").alias("pat_id"),
        F.col("root").alias("group_id"),
        F.col("count").alias("group_size"),
    )


def _union_billing_feeds(extract: Extract, columns: Sequence[str]) -> DataFrame:
    facility = extract.table("tdl_tran", columns).withColumn("is_facility", F.lit(True))
    professional = get_professional_charges(extract, columns).withColumn(
        "is_facility", F.lit(False)
    )
    return union_all([facility, professional]).select(*columns, "is_facility")
