"""Storage backends for reading source tables."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.sources.locations import Location, PathLike
from chartveil.sources.schemas import DECLARED_TABLES, conform_to_schema, to_ddl

# Broadcast thresholds: maximum size on disk, or maximum row count if the size is unknown.
SMALL_BYTES = 4 * 2**20
SMALL_TABLE_MAX_ROWS = 100_000


class Store(ABC):
    """Base class for reading source tables by name. Tables must not change while a job runs."""

    def __init__(self, spark: SparkSession, address: PathLike) -> None:
        self.spark = spark
        self.address = os.fspath(address)

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def describe(self, name: str) -> str:
        """Return a short table fingerprint, so a resumed job can detect different input."""

    @abstractmethod
    def is_small(self, name: str) -> bool:
        """Return whether the table is small enough to broadcast."""

    @abstractmethod
    def _as_found(self, name: str) -> DataFrame:
        """Read the table with its actual schema rather than the declared one."""

    def edition(self, name: str) -> str:
        """Return a version string that, unlike ``describe``, may change on identical redelivery."""
        return self.describe(name)

    def column_types(self, name: str) -> dict[str, str]:
        return {column.lower(): dtype for column, dtype in self._as_found(name).dtypes}

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared columns and types."""
        return conform_to_schema(self._as_found(name), DECLARED_TABLES[name])


class _FolderStore(Store):
    extension: str

    def path(self, name: str) -> str:
        return f"{self.address}/{name}.{self.extension}"

    def exists(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def describe(self, name: str) -> str:
        location = Location(self.spark, self.path(name))
        return f"{location.size()} bytes" if location.exists() else "missing"

    def edition(self, name: str) -> str:
        location = Location(self.spark, self.path(name))
        return (
            f"{location.uri}: {self.describe(name)}, changed at {location.changed_at()}"
        )

    def is_small(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).size() <= SMALL_BYTES


class ParquetFolder(_FolderStore):
    """A directory with one ``<table>.parquet`` file or subdirectory per table."""

    extension = "parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(DECLARED_TABLES[name])).parquet(
            self.path(name)
        )

    def _as_found(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class CsvFolder(_FolderStore):
    """A directory of manually maintained mapping tables, each a ``<table>.csv`` with a header row."""

    extension = "csv"

    def column_types(self, name: str) -> dict[str, str]:
        """Return the declared type of each declared column present, since CSV files are untyped."""
        actual_types = super().column_types(name)
        return {
            column: dtype
            for column, dtype in DECLARED_TABLES[name].items()
            if column in actual_types
        }

    def _as_found(self, name: str) -> DataFrame:
        return self.spark.read.csv(
            self.path(name), header=True, multiLine=True, escape='"', mode="FAILFAST"
        )


class CatalogNamespace(Store):
    """A Spark catalog namespace, such as a metastore database or a JDBC schema."""

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.address}.{name}")

    def describe(self, name: str) -> str:
        """Fingerprint the table by its row count and either its latest load time or a checksum.

        The name alone isn't enough because it stays the same when the table is refreshed.
        """
        if not self.exists(name):
            return "missing"
        df = self._as_found(name)
        if "loaded_at" in self.column_types(name):
            fingerprint = F.max("loaded_at")
        else:
            fingerprint = F.sum(F.hash(*df.columns).cast("decimal(30,0)"))
        n_rows, fingerprint = df.agg(F.count("*"), fingerprint.cast("string")).first()
        return f"{self.address}.{name}: {n_rows} rows, at {fingerprint}"

    def is_small(self, name: str) -> bool:
        return (
            self._as_found(name).limit(SMALL_TABLE_MAX_ROWS + 1).count()
            <= SMALL_TABLE_MAX_ROWS
        )

    def _as_found(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.address}.{name}")


STORES_BY_PREFIX = {"csv:": CsvFolder, "catalog:": CatalogNamespace}


def open_store(spark: SparkSession, address: Store | PathLike) -> Store:
    """Open a store from ``csv:<directory>``, ``catalog:<namespace>`` or a Parquet directory path.

    An existing ``Store`` is returned unchanged.
    """
    if isinstance(address, Store):
        return address
    address = os.fspath(address)
    for prefix, store_cls in STORES_BY_PREFIX.items():
        if address.startswith(prefix):
            return store_cls(spark, address.removeprefix(prefix))
    return ParquetFolder(spark, address)
