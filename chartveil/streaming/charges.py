"""Streaming jobs for facility charges."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.functions.clinical import procedure_type
from chartveil.operators.ranges import compute_covering_ranges, in_ranges
from chartveil.operators.ranking import top_n_per_group
from chartveil.plans.billing import PROCEDURE_KEY, get_complete_charges
from chartveil.sources.extract import Extract, Source
from chartveil.sources.locations import PathLike
from chartveil.sources.tables import BatchTable, KeyedTable
from chartveil.streaming.feeds import StreamJob, replay, write_changes

SLIP_COLUMN = "charge_slip_number"

PROCEDURE_SCHEMA = {
    "pat_enc_csn_id": "bigint",
    "px": "string",
    "orig_service_date": "timestamp_ntz",
    "px_type": "string",
}
SLIP_PATIENT_SCHEMA = {
    SLIP_COLUMN: "string",
    "slip_place": "bigint",
    "int_pat_id": "string",
    "n_charges": "bigint",
    "first_loaded_at": "timestamp_ntz",
}
FLAGGED_SLIP_SCHEMA = {
    SLIP_COLUMN: "string",
    "n_patients": "bigint",
    "n_charges": "bigint",
    "flagged_at": "timestamp_ntz",
}


class ChargeDedupe(StreamJob):
    """Deduplicates charges, appending each procedure in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a charge to one task. An aggregation combines
    them before the shuffle, so the state tracks each procedure's first and last batch timestamps.
    """

    feeds = {"tdl_tran": (SLIP_COLUMN, *PROCEDURE_KEY)}

    @cached_property
    def _procedures(self) -> BatchTable:
        return BatchTable(self.workspace / "procedures", PROCEDURE_SCHEMA)

    def result(self) -> DataFrame:
        return self._procedures.read().drop("batch")

    def _writer(self, stream_extract: Extract) -> DataStreamWriter:
        new_procedures = (
            get_complete_charges(stream_extract)
            # In a stream this is the checkpointed batch start time, so it is stable across retries.
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*PROCEDURE_KEY)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .withColumns(
                {"px": F.col("cpt_code"), "px_type": procedure_type("cpt_code")}
            )
        )
        return write_changes(new_procedures, self._procedures.append)


class AmbiguousSlips(StreamJob):
    """Maintains totals per slip and patient, and re-evaluates the slips affected by each batch."""

    feeds = {"tdl_tran": (SLIP_COLUMN, "int_pat_id", "loaded_at")}

    @cached_property
    def _billed(self) -> KeyedTable:
        location = self.workspace / "slip_patients"
        keys = [SLIP_COLUMN, "int_pat_id"]
        return KeyedTable(location, SLIP_PATIENT_SCHEMA, keys, sorted_by=["slip_place"])

    @cached_property
    def _flagged(self) -> KeyedTable:
        return KeyedTable(
            self.workspace / "ambiguous_slips", FLAGGED_SLIP_SCHEMA, [SLIP_COLUMN]
        )

    def result(self) -> DataFrame:
        return self._flagged.read()

    def _writer(self, stream_extract: Extract) -> DataStreamWriter:
        totals = (
            stream_extract.table("tdl_tran", having=[SLIP_COLUMN])
            .groupBy(SLIP_COLUMN, "int_pat_id")
            .agg(
                F.count("*").alias("n_charges"),
                F.min("loaded_at").alias("first_loaded_at"),
            )
        )
        return write_changes(totals, self._judge)

    def _judge(self, batch_id: int, batch_df: DataFrame) -> bool:
        # Slip numbers are mostly numeric and increase over time, so a batch's keys are clustered.
        sort_key = F.coalesce(
            F.col(SLIP_COLUMN).try_cast("bigint"), F.xxhash64(SLIP_COLUMN)
        )
        was_merged = self._billed.merge(
            batch_id, batch_df.withColumn("slip_place", sort_key)
        )
        changes = self._billed.changes.batch(batch_id).read()
        range_filter = in_ranges(
            "slip_place", compute_covering_ranges(changes, "slip_place")
        )
        slip_patients = self._billed.read(
            changes.select(SLIP_COLUMN).distinct(), range_filter
        )
        totals = slip_patients.groupBy(SLIP_COLUMN).agg(
            F.count("*").alias("n_patients"), F.sum("n_charges").alias("n_charges")
        )
        second_patients = (
            top_n_per_group(
                slip_patients, [SLIP_COLUMN], ["first_loaded_at"], 2, "patient_no"
            )
            .filter(F.col("patient_no") == 2)
            .select(SLIP_COLUMN, F.col("first_loaded_at").alias("flagged_at"))
        )
        self._flagged.merge(batch_id, totals.join(second_patients, SLIP_COLUMN))
        return was_merged


def stream_charge_dedupe(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Emit each facility procedure exactly once, dropping duplicates however late they arrive."""
    return replay(ChargeDedupe, spark, source, workspace, state_partitions)


def stream_ambiguous_slips(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Incrementally flag charge slips that are billed to multiple patients.

    ``flagged_at`` is the load time of the first charge for a second patient.
    """
    return replay(AmbiguousSlips, spark, source, workspace, state_partitions)
