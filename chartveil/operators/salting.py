"""Salted joins that distribute hot keys across all tasks.

Adaptive query execution splits skewed partitions by compressed size. That is too coarse when a hot
key's rows may be duplicates, because duplicates compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.pseudonyms import SecretKey
from chartveil.session import SHUFFLE_PARTITIONS, compute_partition_count

# A key is hot if it has at least this fraction of the rows, so there are at most about 100.
HOT_KEY_FRACTION = 0.01
SAMPLE_ROWS = 50_000

# Several salts per partition even out the load when some salts hash to the same partition.
SALTS_PER_PARTITION = 8
MIN_SALTS = 1024

SALT = "salt"

# Reuse the parent table's bucketing only if each task gets at most this multiple of its usual load.
SHARES_PER_BUCKET = 2


class JoinKey(NamedTuple):
    column: str
    hot_values: tuple = ()
    n_rows: int = 0


class BucketedTable(NamedTuple):
    """A parent table with one row per key, stored as partitioned by ``repartition_salted``."""

    rows: DataFrame
    n_buckets: int


ParentTable = DataFrame | BucketedTable


def find_hot_keys(df: DataFrame, column: str) -> JoinKey:
    """Estimate hot keys from a sample. The estimate affects join performance, not results."""
    n_rows = df.count()
    fraction = min(SAMPLE_ROWS / max(n_rows, 1), 1.0)
    counts = df.select(column).sample(fraction, seed=0).dropna().groupBy(column).count()
    hot_keys = counts.filter(F.col("count") >= HOT_KEY_FRACTION * fraction * n_rows)
    return JoinKey(
        column, tuple(sorted(value for value, _ in hot_keys.collect())), n_rows
    )


def join_salted(
    facts: DataFrame, parents: DataFrame, on: JoinKey, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``parents`` with a salted inner, left or right join.

    Fact rows with a hot key are salted, and their parent row is replicated for every salt. The salt
    is a hash of the row's values and input partition, so duplicates are spread too and task retries
    are deterministic. The result keeps ``SALT`` so that a later shuffle can also spread duplicates.
    """
    n_partitions = int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_salts = _salt_count(on, n_partitions)
    joined_df = facts.withColumns(
        {SALT: _assign_salt(facts, n_salts), "is_fact": F.lit(True)}
    ).join(parents.withColumn(SALT, _explode_salts(n_salts)), [on.column, SALT], how)
    return _drop_redundant_parents(joined_df, n_salts, how)


def join_dealt(
    facts: DataFrame,
    parents: Sequence[ParentTable],
    on: JoinKey,
    key: SecretKey | None = None,
    how: str = "inner",
    are_distinct: bool = False,
) -> DataFrame:
    """Like ``join_salted``, but with a fixed partition count derived from ``on.n_rows``.

    Multiple ``parents`` are joined to each other in the same shuffle. No partition is coalesced,
    split or left in source order, so none corresponds to a time range, and sorting within
    partitions is enough to obscure the source order. With a secret ``key``, a row's partition also
    reveals nothing about its source id.

    If ``are_distinct`` is set, facts are salted by value only, regardless of input partitioning.
    The last parent may be a ``BucketedTable`` bucketed by the same key, which avoids shuffling it.
    """
    n_partitions, join_keys = compute_partition_count(on.n_rows), [on.column, SALT]
    *unbucketed, bucketed = parents
    if not isinstance(bucketed, BucketedTable):
        unbucketed, bucketed = parents, None
    elif (
        how != "inner" and not unbucketed
    ) or n_partitions > SHARES_PER_BUCKET * bucketed.n_buckets:
        unbucketed, bucketed = [*unbucketed, bucketed.rows.drop(SALT)], None
    else:
        n_partitions = bucketed.n_buckets

    n_salts = _salt_count(on, n_partitions)
    salt = (
        F.pmod(F.hash(*facts.columns), n_salts)
        if are_distinct
        else _assign_salt(facts, n_salts)
    )
    if not unbucketed:
        bucketed_facts = repartition_salted(
            facts.filter(F.isnotnull(on.column)), on.column, salt, key, n_partitions
        )
        return _join_with_buckets(bucketed_facts, bucketed.rows, on).drop(SALT)

    all_salts = _explode_salts(n_salts)
    parent_df, *other_dfs = (
        repartition_salted(df, on.column, all_salts, key, n_partitions)
        for df in unbucketed
    )
    if bucketed:
        parent_df = _join_with_buckets(parent_df, bucketed.rows, on)
    for other_df in other_dfs:
        parent_df = parent_df.join(other_df, join_keys)
    salted_facts = repartition_salted(
        facts, on.column, salt, key, n_partitions
    ).withColumn("is_fact", F.lit(True))
    return _drop_redundant_parents(
        salted_facts.join(parent_df, join_keys, how), n_salts, how
    ).drop(SALT)


def repartition_salted(
    df: DataFrame, column: str, salt: Column, key: SecretKey | None, n_partitions: int
) -> DataFrame:
    """Repartition by ``column`` and ``SALT``, mixing the secret ``key``, if any, into the salt."""
    secret_hash = F.xxhash64(key.hidden("partition")) if key else F.lit(0)
    salted_df = df.withColumn(SALT, salt).withColumn(
        SALT, F.col(SALT).bitwiseXOR(secret_hash)
    )
    return salted_df.repartition(n_partitions, column, SALT)


def _join_with_buckets(
    salted_df: DataFrame, parents: DataFrame, on: JoinKey
) -> DataFrame:
    """Inner join to bucketed ``parents``.

    A hot key's rows span all buckets, so its parent row is broadcast.
    """
    parents = parents.withColumn("has_parent", F.lit(True))
    hot_aliases = {
        name: f"hot_{name}" for name in parents.columns if name not in (on.column, SALT)
    }
    hot_parents = parents.filter(F.col(on.column).isin(*on.hot_values)).drop(SALT)
    # Force a sort-merge join: broadcasting a small fact table would lose the fixed partitioning.
    return (
        salted_df.join(parents.hint("merge"), [on.column, SALT], "left")
        .join(
            F.broadcast(hot_parents.withColumnsRenamed(hot_aliases)), on.column, "left"
        )
        .withColumns(
            {name: F.coalesce(name, alias) for name, alias in hot_aliases.items()}
        )
        .filter("has_parent")
        .drop("has_parent", *hot_aliases.values())
    )


def _salt_count(on: JoinKey, n_partitions: int) -> Column:
    is_hot = F.col(on.column).isin(*on.hot_values)
    return F.when(is_hot, max(SALTS_PER_PARTITION * n_partitions, MIN_SALTS)).otherwise(
        1
    )


def _assign_salt(facts: DataFrame, n_salts: Column) -> Column:
    return F.pmod(F.hash(F.spark_partition_id(), *facts.columns), n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def _drop_redundant_parents(
    joined_df: DataFrame, n_salts: Column, how: str
) -> DataFrame:
    if how == "right":
        # A hot key always has fact rows, so replicas for unused salts are not unmatched parents.
        joined_df = joined_df.filter(F.col("is_fact") | (n_salts == 1))
    return joined_df.drop("is_fact")
