"""Bucketed tables that can be joined without being reshuffled."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.pseudonyms import SecretKey
from chartveil.operators.salting import SALT, BucketedTable, JoinKey, repartition_salted
from chartveil.session import compute_partition_count
from chartveil.sources.locations import COMPACT_PARQUET_OPTIONS, Location
from chartveil.sources.schemas import to_ddl

logger = logging.getLogger(__name__)


def store_bucketed(
    location: Location, parents: DataFrame, join_key: JoinKey, key: SecretKey
) -> BucketedTable | None:
    """Write ``parents`` as a bucketed table for ``join_dealt``, or reuse a previous run's output.

    ``parents`` must have one row per join key. Returns None if bucketing is disabled or the
    catalog rejects table creation.
    """
    spark = location.spark
    if spark.conf.get("spark.sql.sources.bucketing.enabled").lower() != "true":
        return None
    n_buckets = compute_partition_count(join_key.n_rows)
    salted_df = repartition_salted(parents, join_key.column, F.lit(0), key, n_buckets)
    try:
        if not location.is_finished():
            with location.publishing(str(n_buckets)) as staging, _passing_name(
                spark
            ) as name:
                writer = salted_df.write.bucketBy(n_buckets, join_key.column, SALT)
                writer.saveAsTable(
                    name, "parquet", path=staging.uri, **COMPACT_PARQUET_OPTIONS
                )
        n_buckets = int(location.note())
        with _passing_name(spark) as name:
            bucket_spec = (
                f"CLUSTERED BY ({join_key.column}, {SALT}) INTO {n_buckets} BUCKETS"
            )
            ddl = f"CREATE TABLE {name} ({to_ddl(dict(salted_df.dtypes))}) USING parquet {bucket_spec}"
            spark.sql(f"{ddl} LOCATION ?", [location.uri])
            return BucketedTable(spark.table(name), n_buckets)
    except AnalysisException as exc:
        logger.warning("Going on without buckets for %s: %s", location, exc)
        return None


@contextmanager
def _passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table preserves its files.
    """
    name = f"spark_catalog.default.chartveil_work_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
