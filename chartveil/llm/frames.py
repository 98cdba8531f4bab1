"""Shared DataFrame helpers for training data sampling and size-aware joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError

BROADCAST_BYTES = 32 * 2**20
MAX_CLASSES = 1000


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is deterministic across runs."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def sample_rows(df: DataFrame, key: str, n_rows: int, size: int) -> DataFrame:
    """Sample at most ``size`` of the ``n_rows`` rows, pre-filtering before the shuffle."""
    prefiltered = df.filter(hash_uniform(key) * n_rows < 2 * size)
    return prefiltered.orderBy(hash_uniform(key)).limit(size)


def sample_per_class(df: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """Draw a stratified sample of about ``size`` distinct keys per label, or all if it has fewer.

    Returns ``key``, ``label`` and ``weight``, the number of input rows each sampled row represents.
    """
    counts = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ConfigurationError(
            f"Column {label} has more than {MAX_CLASSES} different values."
        )
    weights = F.map_from_arrays(
        F.array(*(F.lit(value) for value, _ in counts)).cast(
            f"array<{dict(df.dtypes)[label]}>"
        ),
        F.array(*(F.lit(max(count / size, 1.0)) for _, count in counts)).cast(
            "array<double>"
        ),
    )
    weighted = df.select(
        key, label, F.try_element_at(weights, F.col(label)).alias("weight")
    )
    return weighted.filter(hash_uniform(key) * F.col("weight") < 1).distinct()


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if a materialized table's estimated size is within ``BROADCAST_BYTES``.

    Larger tables are shuffled, and adaptive query execution then splits skewed partitions.
    """
    [n_bytes] = df.agg(F.sum(F.lit(row_bytes))).first()
    return F.broadcast(df) if (n_bytes or 0) <= BROADCAST_BYTES else df


def left_join_columns(
    df: DataFrame, key: Column, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Left-join the non-key columns of ``lookup``, replacing same-named columns in ``df``."""
    new_cols = [name for name in lookup.columns if name != join_key]
    return (
        df.drop(*new_cols)
        .join(lookup, key == lookup[join_key], "left")
        .drop(lookup[join_key])
    )
