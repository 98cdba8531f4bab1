"""Merge date intervals into periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` days apart.

    Returns the keys with ``period_no``, ``first_day``, ``last_day`` and ``n_rows``. Intervals are
    pre-aggregated by start date, so a window partition holds at most one row per calendar day.
    """
    intervals = df.groupBy(*keys, start.alias("start")).agg(
        F.max(end).alias("end"), F.count("*").alias("n_rows")
    )
    window = Window.partitionBy(*keys).orderBy("start")
    prior_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_period_flag = F.when(
        F.datediff("start", prior_max_end) <= max_gap, 0
    ).otherwise(1)
    return (
        intervals.withColumn("opens", new_period_flag)
        .withColumn("period_no", F.sum("opens").over(window).cast("int"))
        .groupBy(*keys, "period_no")
        .agg(
            F.min("start").alias("first_day"),
            F.max("end").alias("last_day"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
