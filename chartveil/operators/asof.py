"""As-of joins and running maxima over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartveil.functions.dates import day_of
from chartveil.operators.joins import join_derived, union_all
from chartveil.operators.numbering import Materializer


def with_preceding_max(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over preceding rows with the same keys.

    ``chunk_col`` splits each group into chunks and must be non-decreasing along ``order_by``. One
    window runs within each chunk and another over the chunk maxima, so no task processes a whole
    group. Keys and chunks must not be null. ``df`` is read twice, so it should be materialized.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, chunk_col)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    chunk_window = (
        Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(*preceding_frame)
    )
    prior_chunk_maxima = (
        df.groupBy(*keys, chunk_col)
        .agg(F.max(value_col).alias("carried"))
        .withColumn("carried", F.max("carried").over(chunk_window))
    )
    return (
        df.join(prior_chunk_maxima, [*keys, chunk_col])
        .withColumn(
            output_col, F.greatest(F.max(value_col).over(row_window), "carried")
        )
        .drop("carried")
    )


def asof_join(
    probes: DataFrame,
    readings: DataFrame,
    key: str,
    probed_at: str,
    read_at: str,
    within: timedelta,
    keep: Materializer,
) -> DataFrame:
    """Left join each probe to the latest reading for its key at or before ``probed_at``.

    Only readings inside the ``within`` tolerance match. Timestamp ties go to the reading with the
    greatest values in its other columns. The windows run over deduplicated timestamps, chunked by
    day, so neither a hot key nor a heavily repeated timestamp overloads a task.
    """
    value_cols = [name for name in readings.columns if name not in (key, read_at)]
    reading_events = readings.select(
        key,
        F.col(read_at).alias("moment"),
        F.lit(False).alias("is_probe"),
        F.struct(read_at, *value_cols).alias("reading"),
    )
    probe_events = probes.select(
        key, F.col(probed_at).alias("moment"), F.lit(True).alias("is_probe")
    )
    events = keep(
        union_all([reading_events, probe_events])
        .filter(F.isnotnull(key) & F.isnotnull("moment"))
        .groupBy(key, "moment", "is_probe")
        .agg(F.max("reading").alias("reading"))
        .withColumn("day", day_of("moment"))
    )
    is_within_tolerance = F.col("latest")[read_at] >= F.col("moment") - F.lit(within)
    matches = (
        with_preceding_max(
            events, "reading", [key], "day", ["moment", "is_probe"], "latest"
        )
        .filter(F.col("is_probe") & is_within_tolerance)
        .select(key, F.col("moment").alias(probed_at), "latest.*")
    )
    return join_derived(probes, matches, [key, probed_at], "left")
