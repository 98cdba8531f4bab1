"""Exact distinct counts for mostly sequential integers and for entire rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.operators.salting import find_hot_keys
from chartveil.session import compute_partition_count


def partial_count_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return ``n_distinct`` and ``extra_aggs`` as partial aggregates that can be summed by key.

    Each partial aggregate uses a bitmap of 64 consecutive values of ``value_col``. Row ids and line
    numbers are therefore combined map-side, whereas ``count_distinct`` would shuffle every value,
    and a hot key's bitmaps are spread across tasks.
    """
    n_distinct = F.expr(f"bit_count(bit_or(shiftleft(1L, int({value_col} & 63))))")
    grouped = df.groupBy(*keys, F.shiftright(value_col, 6).alias("part"))
    return grouped.agg(
        F.coalesce(n_distinct, F.lit(0)).alias("n_distinct"), *extra_aggs
    ).drop("part")


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``, using bounded memory per task.

    A plain ``groupBy`` buffers all distinct rows of a file split in memory, where they take many
    times their on-disk size. Here, only the few heavily duplicated rows are aggregated map-side.
    The rest are repartitioned first, with a partition count that scales with the row count.
    """
    hashed_df = df.withColumn("row_hash", F.hash(*df.columns))
    key_stats = find_hot_keys(hashed_df, "row_hash")
    is_hot = F.col("row_hash").isin(*key_stats.hot_values)
    cold_df = hashed_df.filter(~is_hot).repartition(
        compute_partition_count(key_stats.n_rows), "row_hash"
    )
    hot_counts, cold_counts = (
        part.groupBy(hashed_df.columns).count()
        for part in (hashed_df.filter(is_hot), cold_df)
    )
    return cold_counts.union(hot_counts).drop("row_hash")
