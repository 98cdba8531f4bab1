"""Publish a release as named tables in a schema of the Spark session catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartveil.errors import ConfigurationError, TargetError
from chartveil.plans.identities import link_visits_to_source
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.plans.recipes import DEFAULT_POLICY, DEFAULT_SITE, Policy
from chartveil.release.crosswalks import RELEASE_FOLDER, VAULT_FOLDER
from chartveil.release.pipeline import Release
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import (
    COMPACT_PARQUET_OPTIONS,
    Location,
    PathLike,
    open_workspace,
)
from chartveil.sources.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_literal_df,
)
from chartveil.sources.tables import ensure_manifest, read_manifest

# Commit log of completed tables. Its first row has a null table name and records which release
# owns the schema.
COMMIT_LOG_TABLE = "finished_tables"
COMMIT_LOG_SCHEMA = {"table_name": "string", "release_id": "string"}


class CatalogTable:
    """A catalog table, created as an external table at ``location`` if it does not exist."""

    def __init__(self, name: str, location: Location, schema: Schema) -> None:
        self.name = name
        self.location = location
        self.schema = schema
        self._spark = location.spark

    def is_there(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def create(self) -> None:
        if not self.is_there():
            self.location.make_folder()
            spark_schema = StructType.fromDDL(to_ddl(self.schema))
            self._spark.catalog.createTable(
                self.name,
                self.location.uri,
                "parquet",
                spark_schema,
                **COMPACT_PARQUET_OPTIONS,
            )
        if self.read().dtypes != list(self.schema.items()):
            raise TargetError(
                f"The table {self.name} does not have the declared columns."
            )

    def insert(self, df: DataFrame) -> None:
        conform_to_schema(df, self.schema).write.insertInto(self.name)

    def fill_up(self, df: DataFrame, id_col: str | None = None) -> None:
        """Insert only the rows of ``df`` that a previous attempt has not already written.

        If existing values of the unique ``id_col`` are contiguous, a range filter finds the missing
        rows without a shuffle.
        """
        existing = self.read()
        if existing.isEmpty():
            return self.insert(df)
        if id_col:
            min_id, max_id, n_existing = existing.agg(
                F.min(id_col), F.max(id_col), F.count("*")
            ).first()
            if max_id - min_id + 1 == n_existing:
                return self.insert(df.filter(~F.col(id_col).between(min_id, max_id)))
        return self.insert(conform_to_schema(df, self.schema).exceptAll(existing))


class CatalogRelease(Release):
    """A release that inserts research tables into ``schema`` and stores its vault in ``workspace``.

    An interrupted insert leaves partial data, so a table is complete only once it is logged in
    ``finished_tables``. Each table's numbered rows are staged in the vault first, which lets a
    retry insert only the missing rows without deleting or renaming anything.
    """

    def __init__(
        self,
        extract: Extract,
        schema: str,
        workspace: Location,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        if not re.fullmatch(r"\w+(\.\w+)*", schema, re.ASCII):
            raise ConfigurationError(f"{schema!r} is not the name of a schema.")
        super().__init__(
            extract, workspace / RELEASE_FOLDER, workspace / VAULT_FOLDER, policy
        )
        self.schema, self._workspace = schema, workspace
        # Serialize commit log writes, as concurrent inserts into one directory are unsafe.
        self._recording = Lock()

    def table(self, name: str) -> CatalogTable:
        table_schema = RESEARCH_TABLES[name].schema
        return CatalogTable(f"{self.schema}.{name}", self.target / name, table_schema)

    def finished(self) -> list[str]:
        commits = self._record.read().collect() if self._record.is_there() else []
        return [
            name
            for name in RESEARCH_TABLES
            if any(row.table_name == name for row in commits)
        ]

    @cached_property
    def _record(self) -> CatalogTable:
        return CatalogTable(
            f"{self.schema}.{COMMIT_LOG_TABLE}",
            self.target / COMMIT_LOG_TABLE,
            COMMIT_LOG_SCHEMA,
        )

    def _prepare(self, tables: Iterable[str]) -> list[str]:
        """Create the schema and tables if missing, and fail if they hold data from elsewhere."""
        ensure_manifest(self._workspace, {"schema": self.schema})
        create_sql = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?) LOCATION ?"
        self.spark.sql(create_sql, [self.schema, self.target.uri])
        research_tables = [self.table(name) for name in RESEARCH_TABLES]
        for table in (self._record, *research_tables):
            table.create()
        log_entry = self._record.read().first()
        if log_entry is None and all(
            table.read().isEmpty() for table in research_tables
        ):
            self._note(None)
        elif (
            log_entry is None
            or log_entry.release_id != read_manifest(self._workspace)["id"]
        ):
            raise TargetError(f"The schema {self.schema} holds another release.")
        return super()._prepare(tables)

    def _has_trail(self, name: str) -> bool:
        return True

    def _visits_place(self) -> AbstractContextManager[Location]:
        """Return the linked encounters' location, reused across runs until more patients withdraw."""
        return nullcontext(
            self._trail(f"visits-{self.vault.withdrawn.table.next_batch()}")
        )

    def _link(self, links: DataFrame | None) -> DataFrame:
        """Link the catalog's encounter table to source ids, excluding withdrawn patients."""
        visits = link_visits_to_source(
            self.table("encounter").read(), self.vault.read(), links
        )
        return self.vault.withdrawn.leave_out(visits, "pat_id")

    def _publish(self, name: str, df: DataFrame) -> None:
        table_spec = RESEARCH_TABLES[name]
        self.table(name).fill_up(
            df, None if table_spec.first_id is None else table_spec.key
        )
        self._note(name)

    def _note(self, name: str | None) -> None:
        log_entry = [(name, read_manifest(self._workspace)["id"])]
        with self._recording:
            self._record.insert(
                create_literal_df(self.spark, COMMIT_LOG_SCHEMA, log_entry)
            )


def catalog_release(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    schema: str = "",
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Write a release to catalog tables in ``schema``, or resume an interrupted one.

    ``schema`` defaults to the workspace's previous schema, or else a generated name. Returns one
    row per table with row and patient counts and its commit status before and after this run.
    """
    workspace_dir = open_workspace(spark, workspace, "catalog")
    schema = (
        schema or read_manifest(workspace_dir).get("schema") or generate_schema_name()
    )
    release = CatalogRelease(
        open_extract(spark, source), schema, workspace_dir, Policy(site)
    )
    written_tables = release.run()
    table_name = F.col("table_name")
    return release.measure().select(
        table_name,
        "n_rows",
        "n_patients",
        (~table_name.isin(written_tables)).alias("finished_at_stop"),
        table_name.isin(release.finished()).alias("finished"),
    )


def generate_schema_name() -> str:
    return f"release_{uuid.uuid4().hex[:12]}"
