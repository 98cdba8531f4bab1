"""Data feed quality checks: load latency, completeness and placeholder ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.dates import days_between
from chartveil.operators.joins import union_all
from chartveil.plans.lookups import with_encounter_type
from chartveil.plans.selections import (
    get_coded_diagnoses,
    get_releasable_encounters,
    get_lab_orders,
    get_professional_charges,
)
from chartveil.sources.extract import Source, open_extract

# Event time column for each table that records a load timestamp.
EVENT_TIME_COLUMNS = {
    "pat_enc": "contact_date",
    "tdl_tran": "orig_service_date",
    "order_proc": "ordering_date",
    "order_results": "result_date",
}
DELAY_PERCENTILES = (50, 95, 99)

# Join and grouping keys that the jobs use for each table.
FOREIGN_KEYS = {
    "pat_enc": ("pat_id", "visit_provider_id"),
    "pat_enc_dx": ("pat_enc_csn_id",),
    "social_hx": ("pat_enc_csn_id",),
    "tdl_tran": ("charge_slip_number", "int_pat_id", "pat_enc_csn_id"),
    "arpb_transactions": ("pat_enc_csn_id",),
    "order_med": ("pat_enc_csn_id",),
    "order_proc": ("pat_enc_csn_id",),
    "order_results": ("order_proc_id",),
    "problem_list": ("problem_ept_csn", "pat_id"),
}

# Key size defaults to the row count. A valid charge slip can have many rows, so its size is
# measured in distinct patients instead.
KEY_SIZE_COLUMNS = {"charge_slip_number": "int_pat_id"}


def feed_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute event-to-load latency in days, which limits how fresh a release can be.

    Returns one row per table and event year. ``p95_days`` is the minimum number of days within
    which 95% of the rows were loaded, and likewise for the other percentiles. All values are exact.
    """
    extract = open_extract(spark, source)
    delays = union_all(
        extract.table(name, having=[event_time_col]).select(
            F.lit(name).alias("table_name"),
            F.year(event_time_col).alias("event_year"),
            days_between(event_time_col, "loaded_at").alias("days"),
        )
        for name, event_time_col in EVENT_TIME_COLUMNS.items()
    )
    feed_window = Window.partitionBy("table_name", "event_year")
    days = F.col("days")
    percentiles = (
        F.min(F.when(100 * F.col("so_far") >= p * F.col("in_all"), days)).alias(
            f"p{p}_days"
        )
        for p in DELAY_PERCENTILES
    )
    return (
        delays.groupBy("table_name", "event_year", "days")
        .count()
        .withColumn("so_far", F.sum("count").over(feed_window.orderBy("days")))
        .withColumn("in_all", F.sum("count").over(feed_window))
        .groupBy("table_name", "event_year")
        .agg(
            F.sum("count").alias("n_rows"), *percentiles, F.max(days).alias("max_days")
        )
    )


def encounter_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of encounters covered by each feed, by encounter type and year.

    A year-over-year drop suggests a broken feed rather than a change in care. Only releasable
    encounters with a contact date are counted.
    """
    extract = open_extract(spark, source)
    feeds = {
        "diagnosis_share": get_coded_diagnoses(extract),
        "tobacco_history_share": extract.table("social_hx"),
        "facility_charge_share": extract.table("tdl_tran"),
        "professional_charge_share": get_professional_charges(extract),
        "prescription_share": extract.table("order_med"),
        "lab_order_share": get_lab_orders(extract),
    }
    feed_bitmasks = (
        union_all(
            df.select("pat_enc_csn_id", F.lit(2**bit).alias("feeds"))
            for bit, df in enumerate(feeds.values())
        )
        .groupBy("pat_enc_csn_id")
        .agg(F.bit_or("feeds").alias("feeds"))
    )
    coverage_exprs = (
        (F.count_if(F.bit_get("feeds", F.lit(bit)) == 1) / F.count("*")).alias(name)
        for bit, name in enumerate(feeds)
    )
    return (
        get_releasable_encounters(extract, having=["contact_date"])
        .join(feed_bitmasks, "pat_enc_csn_id", "left")
        .transform(with_encounter_type, extract, "NI")
        .groupBy("enc_type", F.year("contact_day").alias("contact_year"))
        .agg(F.count("*").alias("n_encounters"), *coverage_exprs)
    )


def placeholder_ids(
    spark: SparkSession, source: Source, min_ratio: float = 2.5, min_size: int = 10
) -> DataFrame:
    """Detect placeholder ids shared by unrelated records, so that studies can account for them.

    Key sizes of real patients, providers, encounters, charge slips and orders are distributed
    without large gaps. A column's largest ids are therefore flagged if each has a size of at least
    ``min_size`` and at least ``min_ratio`` times ``largest_real``, the largest remaining size. Any
    number of placeholders can be detected, provided that most ids in the column are real.
    """
    extract = open_extract(spark, source)
    key_sizes = union_all(
        _compute_key_sizes(extract.table(name, having=[column]), column).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for name, columns in FOREIGN_KEYS.items()
        for column in columns
    )
    group_keys = ["table_name", "column_name"]
    size = F.col("size")
    column_window = Window.partitionBy(*group_keys)
    size_desc_window = column_window.orderBy(size.desc())
    is_gap = (size >= min_ratio * F.col("next_size")) & (size >= min_size)
    # Ignore gaps with most ids above them, which only separate a few unusually small keys.
    is_in_upper_half = 2 * F.col("so_far") < F.col("in_all")
    # The windows process one row per distinct size: at most about sqrt(2n) for a column of n rows.
    thresholds = (
        key_sizes.groupBy(*group_keys, "size")
        .count()
        .withColumn("next_size", F.lead(size).over(size_desc_window))
        .withColumn("so_far", F.sum("count").over(size_desc_window))
        .withColumn("in_all", F.sum("count").over(column_window))
        .filter(is_gap & is_in_upper_half)
        .groupBy(*group_keys)
        .agg(F.min("next_size").alias("largest_real"))
    )
    return (
        key_sizes.join(F.broadcast(thresholds), group_keys)
        .filter(size > F.col("largest_real"))
        .select(*group_keys, "id", "n_rows", "size", "largest_real")
    )


def _compute_key_sizes(df: DataFrame, column: str) -> DataFrame:
    size = (
        F.count_distinct(KEY_SIZE_COLUMNS[column])
        if column in KEY_SIZE_COLUMNS
        else F.count("*")
    )
    key_sizes = df.groupBy(column).agg(F.count("*").alias("n_rows"), size.alias("size"))
    return key_sizes.select(F.col(column).cast("string").alias("id"), "n_rows", "size")
