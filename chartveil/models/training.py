"""Feature and training data preparation for Spark ML estimators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.values import ColumnOrName
from chartveil.session import compute_task_count

# Estimators make many passes over the data, so each task needs enough rows to justify its overhead.
ROWS_PER_TASK = 50_000
MIN_TASKS = 2


def with_features(
    rows: DataFrame, numbers: Mapping[str, Column], *vectors: str
) -> DataFrame:
    """Assemble a ``features`` vector from ``numbers`` (nulls filled with 0) and ``vectors``."""
    numeric_features = {
        f"feature_{name}": F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in numbers.items()
    }
    assembler = VectorAssembler(
        inputCols=[*numeric_features, *vectors], outputCol="features"
    )
    return assembler.transform(rows.withColumns(numeric_features)).drop(
        *numeric_features
    )


def with_counts(rows: DataFrame, buckets: Column, name: str, size: int) -> DataFrame:
    """Add the column ``name``, a sparse count vector of the ``buckets`` array."""
    vocabulary = [str(bucket) for bucket in range(size)]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "buckets", name)
    input_df = rows.withColumn("buckets", buckets.cast("array<string>"))
    return vectorizer.transform(input_df).drop("buckets")


def hash_bucket(value: ColumnOrName, n_buckets: int) -> Column:
    """Hash a value to a bucket index, which bounds the number of distinct values per patient."""
    return F.pmod(F.xxhash64(value), F.lit(n_buckets))


@contextmanager
def training_rows(rows: DataFrame, key: str, n_rows: int) -> Iterator[DataFrame]:
    """Temporarily cache ``rows``, partitioned and sorted by ``key`` for reproducible training."""
    n_tasks = max(
        compute_task_count(rows.sparkSession, n_rows, ROWS_PER_TASK), MIN_TASKS
    )
    cached_df = rows.repartition(n_tasks, key).sortWithinPartitions(key).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
