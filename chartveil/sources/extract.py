"""Read and validate a hospital extract."""

from __future__ import annotations

import copy
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.errors import ExtractError
from chartveil.functions.dates import parse_timestamp
from chartveil.operators.salting import JoinKey, find_hot_keys
from chartveil.session import (
    SKEW_DEFAULTS,
    apply_defaults,
    compute_partition_count,
    run_concurrently,
)
from chartveil.sources.locations import PathLike
from chartveil.sources.schemas import (
    DECLARED_TABLES,
    IDENTITY_COLUMNS,
    MAPPING_TABLES,
    SOURCE_TABLES,
    get_text_columns,
)
from chartveil.sources.stores import Store, open_store


class Extract:
    """The twelve source tables, read from any location that ``stores.open_store`` accepts.

    The two manually maintained mapping tables can be stored separately, in ``mappings``. Opening
    an extract applies any ``session.SKEW_DEFAULTS`` not already set on the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        clinical: Store | PathLike,
        mappings: Store | PathLike | None = None,
    ) -> None:
        apply_defaults(spark, SKEW_DEFAULTS)
        self.spark = spark
        self._clinical = open_store(spark, clinical)
        self._mappings = open_store(spark, mappings or clinical)
        self._replaced: dict[str, DataFrame] = {}
        self._column_types: dict[str, dict[str, str]] = {}
        self._join_keys: dict[tuple[str, str], JoinKey] = {}

    def table(self, name: str, having: Sequence[str] = ()) -> DataFrame:
        """Read a table with empty strings as null, dropping rows missing any ``having`` value.

        The source doesn't distinguish empty strings from null. Only the table's ID column is left
        unchanged. Filters run before normalization so that they can be pushed down to the scan.
        """
        df = self.stored(name)
        for column in having:
            df = df.filter(_is_present(name, column))
        columns_to_normalize = set(get_text_columns(name)) - {
            IDENTITY_COLUMNS.get(name),
            *having,
        }
        return df.selectExpr(
            *(
                (
                    f"NULLIF({column}, '') AS {column}"
                    if column in columns_to_normalize
                    else column
                )
                for column in DECLARED_TABLES[name]
            )
        )

    def stored(self, name: str) -> DataFrame:
        """Read a table's declared columns without normalizing their values.

        Raises ``ExtractError`` if a column is missing, since Spark would silently read it as null.
        """
        if name in self._replaced:
            return self._replaced[name]
        _raise_on_errors(self._missing(name))
        return self._store(name).read(name)

    def broadcast_if_small(self, name: str, subset_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``subset_df`` if its whole source table is small.

        Without the hint, Spark shuffles both sides of a join when the table size is unknown.
        """
        return F.broadcast(subset_df) if self.is_small(name) else subset_df

    def is_small(self, name: str) -> bool:
        return name not in self._replaced and self._store(name).is_small(name)

    def join_key(self, name: str, column: str) -> JoinKey:
        """Return the column's ``JoinKey``, detecting hot keys on first use and caching the result."""
        if (name, column) not in self._join_keys:
            self._join_keys[name, column] = find_hot_keys(self.stored(name), column)
        return self._join_keys[name, column]

    def replacing(self, **tables: DataFrame) -> Extract:
        """Return a copy with the given tables overridden by batch or streaming DataFrames."""
        new_extract = copy.copy(self)
        new_extract._replaced, new_extract._join_keys = self._replaced | tables, {}
        return new_extract

    def split_at(self, cutoff: str, *names: str) -> tuple[Extract, Extract]:
        """Split the named tables into rows loaded before ``cutoff`` and rows loaded at or after it."""
        before_cutoff = F.col("loaded_at") < parse_timestamp(cutoff)
        tables = {name: self.stored(name) for name in names}
        return (
            self.replacing(
                **{name: df.filter(before_cutoff) for name, df in tables.items()}
            ),
            self.replacing(
                **{name: df.filter(~before_cutoff) for name, df in tables.items()}
            ),
        )

    def identity(self) -> dict[str, str]:
        """Return a fingerprint per stored table, so a resumed job can detect different input."""
        return {name: self._store(name).describe(name) for name in SOURCE_TABLES}

    def edition(self, names: Iterable[str]) -> list[str]:
        """Return a version string per named table, used to detect new deliveries."""
        return [self._store(name).edition(name) for name in names]

    def check(self, names: Sequence[str]) -> None:
        self.check_schemas(names)
        self.check_ids(names)

    def check_schemas(self, names: Iterable[str] = tuple(SOURCE_TABLES)) -> None:
        """Raise one ``ExtractError`` listing any missing tables or columns and type mismatches."""
        errors_per_table = run_concurrently(
            self.spark, self._faults, names, len(SOURCE_TABLES)
        )
        _raise_on_errors([error for errors in errors_per_table for error in errors])

    def check_ids(self, names: Iterable[str] = tuple(SOURCE_TABLES)) -> None:
        """Raise ``ExtractError`` if a patient or encounter primary key is missing or duplicated."""
        run_concurrently(
            self.spark,
            self._check_id,
            [name for name in names if name in IDENTITY_COLUMNS],
        )

    def _check_id(self, name: str) -> None:
        column = IDENTITY_COLUMNS[name]
        ids_df = self.stored(name).select(
            F.when(_is_present(name, column), F.col(column)).alias("id")
        )
        n_rows, n_present = ids_df.agg(F.count("*"), F.count("id")).first()
        if n_present < n_rows:
            raise ExtractError(
                f"{name}.{column} is missing in {n_rows - n_present} row(s)."
            )
        # Repartition first to bound the number of IDs per task, regardless of table size.
        n_distinct = (
            ids_df.repartition(compute_partition_count(n_rows), "id").distinct().count()
        )
        if n_distinct < n_present:
            raise ExtractError(
                f"{name}.{column} repeats in {n_present - n_distinct} row(s)."
            )

    def _faults(self, name: str) -> list[str]:
        return self._missing(name) + self._mistyped(name)

    def _missing(self, name: str) -> list[str]:
        if not self._store(name).exists(name):
            return [f"table {name} is missing from {self._store(name).address}"]
        missing = (
            column
            for column in DECLARED_TABLES[name]
            if column not in self._found(name)
        )
        return [f"column {name}.{column} is missing" for column in missing]

    def _mistyped(self, name: str) -> list[str]:
        actual_types = self._found(name) if self._store(name).exists(name) else {}
        return [
            f"column {name}.{column} is {actual_types[column]}, not {expected_type}"
            for column, expected_type in DECLARED_TABLES[name].items()
            if actual_types.get(column, expected_type) != expected_type
        ]

    def _found(self, name: str) -> dict[str, str]:
        if name not in self._column_types:
            self._column_types[name] = self._store(name).column_types(name)
        return self._column_types[name]

    def _store(self, name: str) -> Store:
        return self._mappings if name in MAPPING_TABLES else self._clinical


Source = Extract | Store | PathLike


def open_extract(spark: SparkSession, source: Source) -> Extract:
    """Open an extract from a store or path. An existing ``Extract`` is returned unchanged."""
    return source if isinstance(source, Extract) else Extract(spark, source)


def _raise_on_errors(errors: Sequence[str]) -> None:
    if errors:
        raise ExtractError(f"The extract can't be used: {'; '.join(errors)}.")


def _is_present(table: str, column: str) -> Column:
    return (
        F.col(column) != ""
        if column in get_text_columns(table)
        else F.isnotnull(column)
    )
