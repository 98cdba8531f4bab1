"""Medication eras and lab monitoring of prescriptions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.clinical import medication_start
from chartveil.functions.dates import day_of
from chartveil.operators.asof import asof_join
from chartveil.operators.intervals import merge_intervals
from chartveil.operators.joins import union_all
from chartveil.plans.selections import (
    get_final_numeric_reports,
    get_releasable_encounters,
    get_lab_orders,
)
from chartveil.sources.extract import Source, open_extract
from chartveil.sources.locations import ScratchSpace


def medication_eras(
    spark: SparkSession, source: Source, max_gap_days: int = 30
) -> DataFrame:
    """Merge orders that overlap or are within ``max_gap_days`` into eras per patient and drug.

    An order whose end date is null or precedes its start date is treated as lasting one day.
    """
    extract = open_extract(spark, source)
    start = day_of(medication_start())
    orders = (
        extract.table("order_med", having=["medication_id"])
        .withColumns(
            {"start": start, "end": F.greatest(start, day_of("order_end_time"))}
        )
        .filter(F.isnotnull("start"))
        .join(get_releasable_encounters(extract), "pat_enc_csn_id")
    )
    group_keys = ["pat_id", "medication_id"]
    return merge_intervals(
        orders, group_keys, F.col("start"), F.col("end"), max_gap_days
    ).select(
        *group_keys,
        F.col("first_day").alias("era_start"),
        F.col("last_day").alias("era_end"),
        F.col("n_rows").alias("n_orders"),
    )


def lab_before_prescription(
    spark: SparkSession,
    source: Source,
    component_id: int = 1001,
    max_age_days: int = 365,
) -> DataFrame:
    """As-of join each medication order to the patient's latest result for a monitoring lab test.

    The result may come from any of the patient's encounters. Timestamp ties are broken by taking
    the highest value. Orders with no result within ``max_age_days`` are kept with null lab columns.
    """
    extract = open_extract(spark, source)
    orders = extract.table("order_med").select(
        "pat_enc_csn_id", "order_med_id", "ordering_date"
    )
    lab_results = (
        get_final_numeric_reports(extract)
        .filter(F.col("component_id") == component_id)
        .groupBy("order_proc_id", F.col("result_date").alias("lab_at"))
        .agg(F.max("ord_num_value").alias("lab_value"))
        .join(get_lab_orders(extract), "order_proc_id")
        .select("pat_enc_csn_id", "lab_at", "lab_value")
    )
    materialize = ScratchSpace(spark).keep
    is_order = F.isnotnull("order_med_id")
    patient_lookup = get_releasable_encounters(extract).select(
        "pat_enc_csn_id", "pat_id"
    )
    events = materialize(
        union_all([orders, lab_results])
        .join(patient_lookup, "pat_enc_csn_id")
        .drop("pat_enc_csn_id")
    )
    orders_with_labs = asof_join(
        probes=events.filter(is_order).select(
            "pat_id", "order_med_id", "ordering_date"
        ),
        readings=events.filter(~is_order).select("pat_id", "lab_at", "lab_value"),
        key="pat_id",
        probed_at="ordering_date",
        read_at="lab_at",
        within=timedelta(days=max_age_days),
        keep=materialize,
    )
    return orders_with_labs.select("order_med_id", "pat_id", "lab_at", "lab_value")
