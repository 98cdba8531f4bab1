"""Base class for streams that release rows and defer those whose parent record is still missing."""

from __future__ import annotations

import hashlib
from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.operators.scrambling import randomize_row_order
from chartveil.release.crosswalks import Vault
from chartveil.sources.extract import Extract
from chartveil.sources.locations import ScratchSpace
from chartveil.sources.schemas import Schema, to_ddl, get_source_schema
from chartveil.sources.tables import BatchTable
from chartveil.streaming.feeds import StreamJob


class ReleaseStreamJob(StreamJob):
    """Resolves one feed against the ``static`` tables, marking each row as released or pending.

    Each batch's outcome is committed to the vault's audit trail in a single write, and the released
    batch is derived from it. When the job starts with updated static tables, pending rows are
    retried through a second feed, so Spark's checkpoint tracks them like any other input.
    """

    static: ClassVar[tuple[str, ...]]
    # The source columns stored with each released row in the audit trail, and the trail's sort keys.
    links: ClassVar[Schema]
    trail_order: ClassVar[tuple[str, ...]] = ()

    _vault: Vault
    _released: BatchTable

    @abstractmethod
    def _settle(self, batch_extract: Extract, scratch: ScratchSpace) -> DataFrame:
        """Classify rows as releasable or pending, dropping those that can never be released.

        Pending rows (``is_waiting``) carry their feed columns in ``source``. All other rows have
        the released columns and the ``links`` columns.
        """

    def waiting(self) -> DataFrame:
        """Return the feed rows that are still pending."""
        return self._waiting_in(self._not_retried())

    def _traced(self) -> DataFrame:
        """Return the released rows with their ``links`` columns from the audit trail."""
        audit_trail = self._trail.read(self._released.batches())
        return audit_trail.filter("NOT is_waiting").select(
            *self.links, *self._released.schema
        )

    def _writer(self, stream_extract: Extract) -> DataStreamWriter:
        if (batch_ids := self._not_retried()) and self._edition_of(
            batch_ids[0]
        ) != self._edition:
            pending = self._waiting_in(batch_ids)
            self._retries.append(
                self._retries.next_batch(), pending, note=str(batch_ids[-1])
            )
        retries = self._read_feed(self._feed, self._retries.location)
        return (
            stream_extract.stored(self._feed)
            .union(retries)
            .writeStream.foreachBatch(self._append)
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        audit_batch = self._trail.batch(batch_id)
        if not audit_batch.exists():
            with ScratchSpace(self.spark) as scratch:
                classified = self._settle(
                    self.extract.replacing(**{self._feed: batch_df}), scratch
                )
                audit_df = classified.withColumn(
                    "source", F.when(F.col("is_waiting"), F.col("source"))
                )
                self._trail.append(batch_id, audit_df, note=self._edition)
        released = audit_batch.read().filter("NOT is_waiting").drop("source")
        # Add the audit trail row index so that even exact duplicates are randomized independently.
        indexed = released.withColumn("place", F.col("_metadata.row_index"))
        self._released.append(batch_id, randomize_row_order(indexed, self._vault.key))

    def _not_retried(self) -> list[int]:
        last_retried_id = int(self._retries.last_note("-1"))
        return [
            batch_id for batch_id in self._trail.batches() if batch_id > last_retried_id
        ]

    def _waiting_in(self, batch_ids: list[int]) -> DataFrame:
        return self._trail.read(batch_ids).filter("is_waiting").select("source.*")

    def _edition_of(self, batch_id: int) -> str:
        return self._trail.batch(batch_id).location.note()

    @cached_property
    def _edition(self) -> str:
        """Version fingerprint of the static tables and withdrawals at job startup."""
        versions = [
            *self.extract.edition(self.static),
            self._vault.withdrawn.table.next_batch(),
        ]
        return hashlib.sha256(repr(versions).encode()).hexdigest()[:16]

    @property
    def _feed(self) -> str:
        (name,) = self.feeds
        return name

    @cached_property
    def _retries(self) -> BatchTable:
        schema = get_source_schema(self._feed, *self.feeds[self._feed])
        return BatchTable(self._vault.folder / f"{self._feed}_retries", schema)

    @cached_property
    def _trail(self) -> BatchTable:
        status_schema = {
            "is_waiting": "boolean",
            "source": f"struct<{to_ddl(self._retries.schema)}>",
        }
        schema = {**self.links, **self._released.schema, **status_schema}
        return BatchTable(
            self._vault.folder / f"{self._feed}_trail", schema, self.trail_order
        )
