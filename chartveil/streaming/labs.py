"""Streaming jobs for lab orders and reports."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.functions import labs
from chartveil.functions.dates import clock_seconds, day_of, days_between, shift_day
from chartveil.functions.values import is_true
from chartveil.operators.distinct import partial_count_distinct
from chartveil.operators.joins import join_derived, union_all
from chartveil.operators.ranges import compute_covering_ranges, in_ranges
from chartveil.operators.salting import join_salted
from chartveil.plans.lookups import with_standard_code
from chartveil.plans.orders import get_interpretable_reports
from chartveil.plans.selections import get_final_reports, get_lab_orders
from chartveil.release.crosswalks import RELEASE_FOLDER, VAULT_FOLDER, Vault
from chartveil.sources.extract import Extract, Source
from chartveil.sources.locations import PathLike, ScratchSpace
from chartveil.sources.tables import BatchTable, KeyedTable, Table
from chartveil.streaming.feeds import StreamJob, replay, write_changes
from chartveil.streaming.releasing import ReleaseStreamJob

# A report is late if it is loaded more than this many days after its result date.
LATE_REPORT_DAYS = 7

# A report matches an order only if their load times are at most this far apart.
RESULT_WINDOW = timedelta(days=7)

RESULT_KEY = ("order_proc_id", "line_no")
FLAGGED_REPORT_COLUMNS = (
    "component_id",
    "result_date",
    "result_flag_c",
    "result_status_c",
)

ORDER_SCHEMA = {
    "order_proc_id": "bigint",
    "patid": "bigint",
    "date_shift": "int",
    "is_barred": "boolean",
}
LAB_RESULT_SCHEMA = {
    "patid": "bigint",
    "lab_loinc": "string",
    "result_date": "date",
    "result_qual": "string",
    "result_value": "decimal(18,4)",
    "abn_ind": "string",
}
DAILY_COUNT_SCHEMA = {
    "component_id": "bigint",
    "result_day": "date",
    "n_reports": "bigint",
    "n_critical": "bigint",
    "n_late": "bigint",
}
# Each row is an order, or a report if line_no is set. loaded_day is days since the Unix epoch.
ARRIVAL_SCHEMA = {
    "order_proc_id": "bigint",
    "ordering_date": "timestamp_ntz",
    "line_no": "int",
    "result_date": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
    "loaded_day": "bigint",
}
MATCH_SCHEMA = {
    "order_proc_id": "bigint",
    "n_results": "bigint",
    "first_result_at": "timestamp_ntz",
    "turnaround_seconds": "bigint",
}


class LabResults(ReleaseStreamJob):
    """Appends de-identified lab results to a table, and their audit trail to the vault.

    A report stays pending until the extract has its order, encounter, patient and LOINC mapping.
    """

    feeds = {
        "order_results": (
            *RESULT_KEY,
            *FLAGGED_REPORT_COLUMNS,
            "ord_num_value",
            "ord_value",
        )
    }
    static = ("order_proc", "pat_enc", "patient", "code_mapping")
    links = {"order_proc_id": "bigint", "line_no": "int", "date_shift": "int"}

    def __init__(
        self, extract: Extract, landing: PathLike, workspace: PathLike
    ) -> None:
        super().__init__(extract, landing, workspace)
        self._vault = Vault(self.workspace / VAULT_FOLDER)
        self._released = BatchTable(
            self.workspace / RELEASE_FOLDER / "lab_result", LAB_RESULT_SCHEMA
        )
        self._orders = self._stored_orders()

    def result(self) -> DataFrame:
        return self._traced()

    def _stored_orders(self) -> DataFrame:
        """Return all orders with patient pseudonyms, materialized once per static table version.

        ``is_barred`` flags non-lab orders and orders whose encounter is excluded from the release.
        """
        location = self._vault.folder / f"orders/{self._edition}"
        table = Table(location, ORDER_SCHEMA, sorted_by=["order_proc_id"])
        if not table.exists():
            self._vault.extend(self.extract, "patient")
            is_unattended = F.isnull("pat_id") | F.isnull("visit_provider_id")
            encounters = self.extract.table("pat_enc").withColumn(
                "is_unattended", is_unattended
            )
            encounters = encounters.join(self._vault.read().patients, "pat_id", "left")
            orders = self.extract.table("order_proc").join(
                encounters, "pat_enc_csn_id", "left"
            )
            is_excluded = ~is_true(labs.is_lab_order()) | is_true(
                F.col("is_unattended")
            )
            table.publish(orders.withColumn("is_barred", is_excluded))
        return table.read()

    def _settle(self, batch_extract: Extract, scratch: ScratchSpace) -> DataFrame:
        source_struct = F.struct(*self.feeds["order_results"])
        # Keep the text only for non-numeric results. Otherwise it is unused and may be very long.
        reports = (
            get_interpretable_reports(batch_extract)
            .withColumn("ord_value", F.when(~labs.is_numeric(), F.col("ord_value")))
            .select(*self.feeds["order_results"], "result_qual")
        )
        join_key = batch_extract.join_key("order_results", "order_proc_id")
        range_filter = in_ranges(
            join_key.column, compute_covering_ranges(reports, join_key.column)
        )
        return (
            join_salted(reports, self._orders.filter(range_filter), join_key, "left")
            .filter(~is_true(F.col("is_barred")))
            .withColumn("source", source_struct)
            # Null the join key of pending reports so that multiple LOINC codes don't fan them out.
            .withColumn(
                "component_id", F.when(F.isnotnull("patid"), F.col("component_id"))
            )
            .transform(with_standard_code, batch_extract, "loinc", "left")
            .withColumns(
                {
                    "is_waiting": F.isnull("loinc_mapped"),
                    "lab_loinc": F.col("loinc_code"),
                    "result_date": shift_day("result_date"),
                    "result_value": labs.numeric_result(),
                    "abn_ind": labs.abnormal_code("result_flag_c"),
                }
            )
        )


class DailyCriticalLabs(StreamJob):
    """Tracks report counts per component and day in state, and upserts those that change."""

    feeds = {"order_results": (*FLAGGED_REPORT_COLUMNS, "loaded_at")}

    @cached_property
    def _counts(self) -> KeyedTable:
        keys = ["component_id", "result_day"]
        return KeyedTable(self.workspace / "daily_lab_counts", DAILY_COUNT_SCHEMA, keys)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, stream_extract: Extract) -> DataStreamWriter:
        is_late = days_between("result_date", "loaded_at") > LATE_REPORT_DAYS
        counts = (
            get_final_reports(stream_extract, having=["component_id", "result_date"])
            .groupBy("component_id", day_of("result_date").alias("result_day"))
            .agg(
                F.count("*").alias("n_reports"),
                F.count_if(F.col("result_flag_c").isin(*labs.CRITICAL_FLAGS)).alias(
                    "n_critical"
                ),
                F.count_if(is_late).alias("n_late"),
            )
        )
        return write_changes(counts, self._counts.merge)


class OrderResultMatch(StreamJob):
    """Appends both feeds to a log, and recomputes matches for the orders affected by each batch.

    A stream-stream join would hold all reports for a hot key in one task's state, drop rows behind
    the watermark and delay the most recent unmatched orders. Joining against the log avoids these
    problems, and because the log is sorted, only the batch's orders and days are scanned.
    """

    feeds = {
        "order_proc": ("order_proc_id", "ordering_date", "order_type_c", "loaded_at"),
        "order_results": (*RESULT_KEY, "result_date", "result_status_c", "loaded_at"),
    }

    @cached_property
    def _arrivals(self) -> BatchTable:
        return BatchTable(
            self.workspace / "arrivals", ARRIVAL_SCHEMA, ["order_proc_id", "loaded_day"]
        )

    @cached_property
    def _matches(self) -> KeyedTable:
        return KeyedTable(
            self.workspace / "order_matches", MATCH_SCHEMA, ["order_proc_id"]
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    def _writer(self, stream_extract: Extract) -> DataStreamWriter:
        events = union_all(
            [get_lab_orders(stream_extract), get_final_reports(stream_extract)]
        )
        arrivals = events.withColumn(
            "loaded_day", F.unix_date(day_of("loaded_at"))
        ).select(*ARRIVAL_SCHEMA)
        return arrivals.writeStream.foreachBatch(self._match)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.append(batch_id, batch_df)
        new_rows = self._arrivals.batch(batch_id).read()
        day_ranges = compute_covering_ranges(new_rows, "loaded_day", block_bits=0)
        if not day_ranges:
            return
        range_filter = in_ranges(
            "order_proc_id", compute_covering_ranges(new_rows, "order_proc_id")
        )
        arrivals = self._arrivals.read().filter(range_filter)
        is_order = F.isnull("line_no")
        orders = (
            arrivals.filter(
                is_order & in_ranges("loaded_day", day_ranges, RESULT_WINDOW.days)
            )
            .join(
                new_rows.select("order_proc_id").distinct(),
                "order_proc_id",
                "left_semi",
            )
            .select(
                "order_proc_id",
                "ordering_date",
                F.col("loaded_at").alias("order_loaded_at"),
            )
        )
        is_candidate = ~is_order & in_ranges(
            "loaded_day", day_ranges, 2 * RESULT_WINDOW.days
        )
        reports = arrivals.filter(is_candidate).drop("ordering_date")
        in_window = F.abs(F.col("loaded_at") - F.col("order_loaded_at")) <= F.lit(
            RESULT_WINDOW
        )
        results = join_derived(reports, orders, "order_proc_id").filter(in_window)

        first_result_at = F.min("result_date")
        turnaround = clock_seconds(first_result_at) - clock_seconds(
            F.min("ordering_date")
        )
        min_dates = (
            F.min(name).alias(name) for name in ("ordering_date", "result_date")
        )
        matches = (
            partial_count_distinct(
                union_all([orders, results]), ["order_proc_id"], "line_no", *min_dates
            )
            .groupBy("order_proc_id")
            .agg(
                F.sum("n_distinct").alias("n_results"),
                first_result_at.alias("first_result_at"),
                turnaround.alias("turnaround_seconds"),
            )
        )
        self._matches.merge(batch_id, matches)


def stream_lab_results(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Filter, standardize and de-identify incoming lab results using the batch release rules.

    Returns the audit trail: the source keys and date shifts, followed by the released columns.
    """
    return replay(LabResults, spark, source, workspace)


def stream_daily_critical_labs(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Count final, critical and late lab reports per component and day, as they arrive."""
    return replay(DailyCriticalLabs, spark, source, workspace, state_partitions)


def stream_order_result_match(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Match lab orders to their final results, regardless of which arrives first.

    Returns one row per lab order with its turnaround time, or with zero results if none arrived
    within a week.
    """
    return replay(OrderResultMatch, spark, source, workspace)
