"""Parquet table abstractions: write-once, append-only by batch, and upsert by key.

Every write is staged in a hidden directory, renamed, and only then marked as committed. This makes
writes atomic, even on storage that implements a rename as a copy. Data is never overwritten. Each
table supports a single writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.errors import TargetError
from chartveil.operators.joins import join_null_safe
from chartveil.operators.ranking import first_per_group
from chartveil.sources.locations import COMPACT_PARQUET_OPTIONS, Location, ScratchSpace
from chartveil.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df

logger = logging.getLogger(__name__)

MANIFEST = "_inputs.json"

# Rows per Parquet page in a sorted table. A page is the smallest unit that a scan can skip.
SORTED_PAGE_ROWS = 2000

Check = Callable[[DataFrame], None]


def read_manifest(folder: Location) -> dict[str, object]:
    """Return the folder's input manifest, or an empty dict if it has none."""
    manifest = folder / MANIFEST
    return json.loads(manifest.read_text()) if manifest.exists() else {}


def ensure_manifest(folder: Location, inputs: Mapping[str, object]) -> None:
    """Write the folder's input manifest, or raise if an existing one has different inputs.

    A resumed job reuses committed tables, which is only valid if the inputs are unchanged. The
    manifest gets a unique ``id`` to distinguish this folder from an earlier one at the same path.
    """
    manifest = read_manifest(folder)
    if not manifest:
        (folder / MANIFEST).write_text(
            json.dumps({"id": uuid.uuid4().hex, **inputs}, indent=2)
        )
        return
    changed = [
        key
        for key in inputs
        if json.dumps(manifest.get(key)) != json.dumps(inputs[key])
    ]
    if changed:
        raise TargetError(
            f"{folder} was begun with other inputs: {', '.join(changed)}."
        )


class Table:
    """A write-once table with a declared schema.

    Setting ``sorted_by`` enables data skipping for range filters on those columns.
    """

    def __init__(
        self, location: Location, schema: Schema, sorted_by: Sequence[str] = ()
    ) -> None:
        self.location = location
        self.schema = schema
        self._sorted_by = sorted_by

    def exists(self) -> bool:
        return self.location.is_finished()

    def read(self) -> DataFrame:
        return self.location.spark.read.schema(to_ddl(self.schema)).parquet(
            self.location.path
        )

    def publish(
        self, rows: DataFrame, check: Check | None = None, note: str = ""
    ) -> bool:
        """Write the declared columns of ``rows`` unless the table exists. Return True if written.

        ``check`` validates the staged rows before they become visible, and may raise to abort the
        commit. ``note`` is stored in the commit marker.
        """
        if self.exists():
            logger.info("Left %s as it is: it was written before", self.location)
            return False
        with self.location.publishing(note) as staging:
            self._write(conform_to_schema(rows, self.schema), staging)
            if check:
                check(Table(staging, self.schema).read())
        logger.info("Wrote %s", self.location)
        return True

    def _write(self, rows: DataFrame, staging: Location) -> None:
        if not self._sorted_by:
            rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(staging.path)
            return
        # Materialize first: a sort evaluates its input twice, which is unsafe for stateful streams.
        with ScratchSpace(rows.sparkSession) as scratch:
            writer = scratch.keep(rows).orderBy(*self._sorted_by).write
            writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS).parquet(
                staging.path
            )


def store_once(location: Location, rows: DataFrame) -> DataFrame:
    """Write ``rows`` unless a previous run already did, and return the stored rows."""
    table = Table(location, dict(rows.dtypes))
    table.publish(rows)
    return table.read()


class BatchTable:
    """An append-only table that stores each batch in its own ``batch=<id>`` partition."""

    def __init__(
        self, location: Location, schema: Schema, sorted_by: Sequence[str] = ()
    ) -> None:
        self.location = location
        self.schema = schema
        self._sorted_by = sorted_by

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        name_parts = (name.partition("=") for name in self.location.finished_names())
        return sorted(
            int(batch_id) for prefix, _, batch_id in name_parts if prefix == "batch"
        )

    def batch(self, batch_id: int) -> Table:
        return Table(self.location / f"batch={batch_id}", self.schema, self._sorted_by)

    def last_note(self, default: str) -> str:
        """Return the latest batch's commit note, or ``default`` if there are no batches."""
        batch_ids = self.batches()
        return self.batch(batch_ids[-1]).location.note() if batch_ids else default

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(self.batch(batch_id).location.size() for batch_id in batch_ids)

    def next_batch(self) -> int:
        return max(self.batches(), default=0) + 1

    def append(
        self, batch_id: int, rows: DataFrame, check: Check | None = None, note: str = ""
    ) -> bool:
        """Append a batch unless it already exists, e.g. after a restart. Return True if written."""
        started = {name for name in self.location.names() if name.startswith("batch=")}
        if uncommitted := started - {
            *self.location.finished_names(),
            f"batch={batch_id}",
        }:
            raise TargetError(
                f"{self.location}/{min(uncommitted)} must be finished first."
            )
        return self.batch(batch_id).publish(rows, check, note)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all batches, or only ``batch_ids``, including the ``batch`` partition column."""
        spark = self.location.spark
        schema = {**self.schema, "batch": "int"}
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(to_ddl(schema)).option(
            "basePath", self.location.path
        )
        return reader.parquet(
            *(f"{self.location}/batch={batch_id}" for batch_id in batch_ids)
        )


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Plain Parquet has no MERGE, and rewriting a large table for a small batch is wasteful. Each
    batch therefore stores only its changed rows, and reads select the latest version of each key,
    ordered by the ``newest_by`` columns and then by batch ID.

    Changes are periodically compacted into a snapshot that later reads start from. Compaction is
    considered every ``snapshot_every`` batches, and runs once the change log has at least half as
    many rows as the last snapshot, which keeps its cost proportional to the volume of changes.
    """

    def __init__(
        self,
        location: Location,
        schema: Schema,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        snapshot_every: int = 16,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self._newest_by = [*newest_by, "changed_in"]
        self._snapshot_every = snapshot_every
        change_schema = {**schema, "deleted": "boolean"}
        self.changes = BatchTable(location / "changes", change_schema, sorted_by)
        snapshot_schema = {**change_schema, "changed_in": "int"}
        self._snapshots = BatchTable(location / "snapshots", snapshot_schema, sorted_by)

    def merge(self, batch_id: int, rows: DataFrame, note: str = "") -> bool:
        """Upsert ``rows`` (at most one per key) unless this batch was already applied.

        A row whose optional ``deleted`` column is true deletes its key. Batch IDs must increase.
        """
        applied_ids = self.changes.batches()
        if batch_id in applied_ids:
            logger.info(
                "Left %s as it is: batch %d was applied",
                self.changes.location,
                batch_id,
            )
            return False
        if applied_ids and batch_id < applied_ids[-1]:
            raise TargetError(
                f"{self.changes.location} already holds batches after {batch_id}."
            )
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        self.changes.append(batch_id, rows, note=note)
        if self._needs_snapshot():
            self._snapshots.batch(batch_id).publish(self.newest())
        return True

    def next_batch(self) -> int:
        return self.changes.next_batch()

    def read(
        self, keys_df: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally only those matching ``keys_df`` on some key columns.

        ``predicate`` is a key filter used to prune the scan. All requested rows must satisfy it.
        """
        return (
            self.newest(keys_df, predicate)
            .filter(~F.col("deleted"))
            .select(*self.schema)
        )

    def newest(
        self, keys_df: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Like ``read``, but include tombstones and each row's batch ID in ``changed_in``."""
        versions = (
            self.versions() if predicate is None else self.versions().filter(predicate)
        )
        if keys_df is not None:
            versions = join_null_safe(versions, keys_df, keys_df.columns, "left_semi")
        return first_per_group(
            versions, self.keys, [F.desc(name) for name in self._newest_by]
        )

    def versions(self) -> DataFrame:
        """Return the latest snapshot and all later changes. A key may have multiple rows."""
        snapshot_ids, change_ids = self._batches_in_use()
        changes = self.changes.read(change_ids).withColumnRenamed("batch", "changed_in")
        if not snapshot_ids:
            return changes
        return self._snapshots.read(snapshot_ids).drop("batch").unionByName(changes)

    def _batches_in_use(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches()[-1:]
        change_ids = [
            i for i in self.changes.batches() if not snapshot_ids or i > snapshot_ids[0]
        ]
        return snapshot_ids, change_ids

    def _needs_snapshot(self) -> bool:
        snapshot_ids, change_ids = self._batches_in_use()
        is_check_due = len(change_ids) % self._snapshot_every == 0
        return is_check_due and (
            2 * self.changes.read(change_ids).count()
            >= self._snapshots.read(snapshot_ids).count()
        )
