"""Skew-resistant join and union helpers.

A table that grows with the data only gets a broadcast hint if its row count is known to be small.
Otherwise Spark shuffles both sides of a large join, and adaptive query execution (AQE) splits
skewed partitions. These helpers cover the cases that AQE cannot handle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of id rows that can safely be broadcast.
FEW_IDS = 2_000_000


def broadcast_ids_if_small(ids: DataFrame, n_ids: int) -> DataFrame:
    """Broadcast ``ids`` if it is small enough, to avoid shuffling the other side of a join."""
    return F.broadcast(ids) if n_ids <= FEW_IDS else ids


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_derived(
    facts: DataFrame, derived: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a table that was just aggregated or joined on the same key.

    Spark would reuse that table's partitioning, but AQE only splits skewed partitions when both
    sides come directly from a shuffle. ``greatest(key, key)`` preserves the join key but hides the
    partitioning from the planner, at the cost of an extra shuffle of the smaller side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(
        derived.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Right and full joins are unsupported."""
    right_aliases = {key: f"right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def filter_new_rows(batch_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch_df`` (one per key) whose key is not in ``existing_df``.

    An anti join can only broadcast its right side. Semi-joining ``existing_df`` to the batch's keys
    first lets a small batch be checked against a large table without shuffling that table.
    """
    matched_keys = join_null_safe(
        existing_df.select(key), batch_df.select(key), [key], "left_semi"
    )
    return join_null_safe(batch_df, matched_keys, [key], "left_anti")
