"""Randomize row order so that it leaks no information about the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.pseudonyms import SecretKey, hashed_sort_key
from chartveil.operators.salting import SALT
from chartveil.session import SHUFFLE_PARTITIONS

# Number of row hash bits in the sort key. The bits above them hold the shuffle partition id.
HASH_BITS = 39


def randomize_row_order(df: DataFrame, key: SecretKey) -> DataFrame:
    """Repartition and sort rows by a keyed hash of all their columns.

    Source rows are in chronological order, which joins largely preserve. A patient's date shift
    could therefore be inferred by comparing their dates with those of neighbouring rows.
    Sorting within partitions is not enough, as a partition may itself cover a single time range.

    A ``SALT`` column is included in the hash and then dropped, which spreads a hot key's exact
    duplicates across partitions. The order does not depend on how adaptive query execution
    coalesces partitions, so row numbers are reproducible across runs.
    """
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    partition_id = F.pmod(F.hash("row_hash"), F.lit(n_partitions)).cast("bigint")
    sort_key = F.shiftleft(partition_id, HASH_BITS) + F.shiftrightunsigned(
        "row_hash", 64 - HASH_BITS
    )
    return (
        df.withColumn("row_hash", hashed_sort_key(F.struct("*"), key))
        .repartition("row_hash")
        .sortWithinPartitions(sort_key, "row_hash")
        .drop("row_hash", SALT)
    )


def randomize_within_partitions(
    df: DataFrame, key: SecretKey, *column_sets: Sequence[str]
) -> DataFrame:
    """Randomize the order of rows that are already hash-partitioned, e.g. by ``join_dealt``.

    Each partition is sorted by a keyed hash of the first column set. Later sets break ties.
    """
    sort_keys = (hashed_sort_key(F.struct(*columns), key) for columns in column_sets)
    return df.sortWithinPartitions(*sort_keys)
