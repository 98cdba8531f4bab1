"""Consecutive row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartveil.operators.joins import union_all

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id
# in the bits above them.
ROW_BITS = 33

# Writes a DataFrame to durable storage and reads it back, as ``ScratchSpace.keep`` does.
Materializer = Callable[[DataFrame], DataFrame]


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int
    next_number: int


def number_rows(
    rows: DataFrame, column: str, start: int, keep: Materializer
) -> NumberedRows:
    """Add ``column`` with unique, consecutive row numbers beginning at ``start``.

    Rows are materialized with their index within their partition, and partition offsets are then
    computed from the partition sizes. No rows are shuffled, so hot keys and duplicates cost nothing
    extra, and a retried task produces the same numbers. Sorted input is numbered in sort order.
    """
    indexed_df = keep(rows.withColumn("position", F.monotonically_increasing_id()))
    partition_id = F.shiftright("position", ROW_BITS).cast("int")
    row_in_partition = F.col("position").bitwiseAND(2**ROW_BITS - 1)

    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=start))
    # Spark constant-folds this into one literal; F.lit(list) would build an expression per element.
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )

    numbered_df = indexed_df.withColumn(
        column, offset_array[partition_id] + row_in_partition
    )
    return NumberedRows(numbered_df.drop("position"), offsets[-1] - start, offsets[-1])


def number_partitioned_rows(
    dfs: Sequence[DataFrame],
    column: str,
    start: int,
    sort_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Like ``number_rows``, but skip materialization for rows shuffled into fixed partitions.

    Numbering continues across all ``dfs`` and follows ``sort_fn`` within each partition. One query
    reads the shuffle files twice: first for the partition sizes, then for the rows. If the two
    reads disagree, it fails rather than assign a duplicate number.
    """
    partition_keys = ["part_no", "partition_no"]

    def with_partition_keys(df_index: int, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"part_no": F.lit(df_index), "partition_no": F.spark_partition_id()}
        )

    # Spark only reuses an exchange for reads of the same columns, so the count references them all.
    partition_sizes = union_all(
        with_partition_keys(i, df)
        .groupBy(partition_keys)
        .agg(F.count(F.hash(*df.columns) % 2).alias("size"))
        for i, df in enumerate(dfs)
    )
    offset = F.sum("size").over(Window.orderBy(partition_keys)) - F.col("size") + start
    offsets_df = F.broadcast(partition_sizes.withColumn("first_number", offset))
    row_in_partition = F.col("position").bitwiseAND(2**ROW_BITS - 1)
    row_number = F.when(
        row_in_partition < F.col("size"), F.col("first_number") + row_in_partition
    )
    row_number = row_number.otherwise(
        F.raise_error(F.lit("The rows changed while they were numbered."))
    )
    return [
        with_partition_keys(i, sort_fn(df))
        .withColumn("position", F.monotonically_increasing_id())
        .join(offsets_df, partition_keys, "left")
        .select(*df.columns, row_number.alias(column))
        for i, df in enumerate(dfs)
    ]
