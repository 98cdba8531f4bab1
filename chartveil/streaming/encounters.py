"""Streaming jobs for encounters."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartveil.operators.joins import filter_new_rows, union_all
from chartveil.operators.ranges import compute_covering_ranges, in_ranges
from chartveil.operators.ranking import first_per_group
from chartveil.plans.encounters import get_contact_periods, encounter, is_enrolled
from chartveil.plans.lookups import check_encounter_types
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.plans.recipes import DEFAULT_SITE
from chartveil.plans.selections import get_attended_encounters, of_registered_patients
from chartveil.release.incremental import EncounterTable
from chartveil.sources.extract import Extract, Source
from chartveil.sources.locations import PathLike, ScratchSpace
from chartveil.sources.schemas import get_source_schema
from chartveil.sources.tables import KeyedTable
from chartveil.streaming.feeds import StreamJob, replay, write_changes
from chartveil.streaming.releasing import ReleaseStreamJob

CSN_COLUMN = "pat_enc_csn_id"
CONTACT_COLUMNS = ("pat_id", "visit_provider_id", "contact_date")
PERIOD_SCHEMA = {
    "pat_id": "string",
    "first_day": "date",
    "last_day": "date",
    "n_encounters": "bigint",
}


class EncounterLoad(ReleaseStreamJob):
    """Pseudonymizes incoming encounters and appends them to the released encounter table.

    An encounter stays pending until its patient is registered. Duplicates are released only once.
    """

    feeds = {"pat_enc": (CSN_COLUMN, *CONTACT_COLUMNS, "checkin_time", "enc_type_c")}
    static = ("patient",)
    links = {
        **get_source_schema("pat_enc", CSN_COLUMN, "pat_id", "visit_provider_id"),
        "date_shift": "int",
    }
    trail_order = (CSN_COLUMN,)

    def __init__(
        self,
        extract: Extract,
        landing: PathLike,
        workspace: PathLike,
        site: str = DEFAULT_SITE,
    ) -> None:
        super().__init__(extract, landing, workspace)
        check_encounter_types(extract)
        encounters = EncounterTable(self.workspace, site, streamed=True)
        self._vault = encounters.vault
        self._released = encounters.table
        self._site = site
        self._vault.extend(extract, "patient")

    def result(self) -> DataFrame:
        released_cols = (
            "encounterid",
            "patid",
            "providerid",
            "admit_date",
            "admit_time",
            "enc_type",
        )
        return self._traced().select(*self.links, *released_cols)

    def _settle(self, batch_extract: Extract, scratch: ScratchSpace) -> DataFrame:
        attended = get_attended_encounters(batch_extract)
        columns = self.feeds["pat_enc"]
        range_filter = in_ranges(
            CSN_COLUMN, compute_covering_ranges(attended, CSN_COLUMN)
        )
        deduped = first_per_group(
            attended, [CSN_COLUMN], [F.desc(name) for name in ("loaded_at", *columns)]
        )
        new_rows = scratch.keep(
            filter_new_rows(deduped, self._traced().filter(range_filter), CSN_COLUMN)
        )

        self._vault.encounters.extend(new_rows, range_filter)
        self._vault.providers.extend(new_rows)
        crosswalks = self._vault.read()
        crosswalks = crosswalks._replace(
            patients=scratch.keep(
                crosswalks.patients.join(new_rows, "pat_id", "left_semi")
            ),
            encounters=crosswalks.encounters.filter(range_filter),
        )
        deidentified = encounter(
            batch_extract.replacing(pat_enc=new_rows), crosswalks, self._site
        )
        pending = new_rows.join(crosswalks.patients, "pat_id", "left_anti")
        return union_all(
            [
                RESEARCH_TABLES["encounter"].complete(deidentified),
                pending.select(CSN_COLUMN, F.struct(*columns).alias("source")),
            ]
        ).withColumn("is_waiting", F.isnotnull("source"))


class Enrollment(StreamJob):
    """Tracks each patient's contact period in state, and upserts changes for enrolled patients.

    Periods of unregistered patients are stored too, but appear in the result only once registered.
    """

    feeds = {"pat_enc": CONTACT_COLUMNS}

    @cached_property
    def _periods(self) -> KeyedTable:
        return KeyedTable(self.workspace / "enrollment", PERIOD_SCHEMA, ["pat_id"])

    def result(self) -> DataFrame:
        return of_registered_patients(self._periods.read(), self.extract)

    def _writer(self, stream_extract: Extract) -> DataStreamWriter:
        return write_changes(
            get_contact_periods(stream_extract).filter(is_enrolled()),
            self._periods.merge,
        )


def stream_encounter_load(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """De-identify encounters as they arrive, adding new IDs to the crosswalks.

    Returns the released rows with their source IDs from the vault's audit trail.
    """
    return replay(EncounterLoad, spark, source, workspace, site=site)


def stream_enrollment(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Update each patient's enrollment period as encounters arrive, including late arrivals."""
    return replay(Enrollment, spark, source, workspace, state_partitions)
