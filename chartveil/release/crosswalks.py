"""The vault: crosswalks from source IDs to pseudonyms, and the secret key used to generate them.

Anyone with read access to the vault can re-identify a release, so it is stored separately from the
released tables. Crosswalks are append-only, so a pseudonym never changes once it is assigned.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.errors import CrosswalkError
from chartveil.functions.pseudonyms import (
    PATID_COUNT,
    SecretKey,
    date_offset,
    generate_secret,
    hashed_sort_key,
    with_patid,
)
from chartveil.operators.joins import broadcast_ids_if_small, filter_new_rows, union_all
from chartveil.operators.numbering import NumberedRows, number_rows
from chartveil.plans.identities import Pseudonyms
from chartveil.release.consent import WithdrawnPatients
from chartveil.session import compute_task_count, run_concurrently
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import (
    SUCCESS_MARKER,
    Location,
    PathLike,
    ScratchSpace,
    open_workspace,
)
from chartveil.sources.tables import BatchTable

# Starting values of the encounter and provider research ID sequences.
FIRST_ENCOUNTERID = 9_999_999
FIRST_PROVIDERID = 10_000

# Each patient ID requires several hashes, so tasks are sized by row count rather than by bytes.
PATIENTS_PER_TASK = 10_000

# Workspace subdirectories for the vault and the shareable tables.
VAULT_FOLDER = "vault"
RELEASE_FOLDER = "release"

KEY_FILE = "_key"
# Marks a vault whose batches have success markers. Version 0.1 did not write them.
RECORDS_FILE = "_keeps_records"


class Crosswalk(ABC):
    """A persisted mapping from source IDs (the first column of ``table``) to pseudonyms.

    Each batch's note stores the running total of assigned IDs, so appends avoid a recount.
    """

    def __init__(self, table: BatchTable, source_table: str, key: SecretKey) -> None:
        self.source_table = source_table
        self.source_id, self.pseudonym, *_ = table.schema
        self.table = table
        self._key = key

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")

    def extend(self, df: DataFrame, within: Column | None = None) -> None:
        """Assign pseudonyms to the source IDs in ``df`` that are not mapped yet.

        ``within`` is a predicate that narrows the lookup of existing mappings. Every source ID in
        ``df`` must satisfy it.
        """
        source_ids = df.select(self.source_id)
        batch = self.table.next_batch()
        new_ids = source_ids.distinct()
        n_assigned = int(self.table.last_note("0"))
        if batch > 1:
            existing_df = self.read() if within is None else self.read().filter(within)
            new_ids = filter_new_rows(new_ids, existing_df, self.source_id)
        # Source IDs increase over time, so numbering them in order would leak the real dates.
        randomized_df = new_ids.sortWithinPartitions(
            hashed_sort_key(F.col(self.source_id), self._key)
        )
        with ScratchSpace(df.sparkSession) as scratch:
            numbered = number_rows(randomized_df, "index", n_assigned, scratch.keep)
            if batch == 1 or numbered.n_rows:
                self._issue(batch, numbered, source_ids)

    def record_old_batches(self) -> None:
        """Backfill success markers for legacy batches so that no pseudonym is assigned twice."""
        split_names = (name.partition("=") for name in self.table.location.names())
        n_assigned = 0
        for batch_id in sorted(
            int(value) for prefix, _, value in split_names if prefix == "batch"
        ):
            batch = self.table.batch(batch_id)
            n_assigned += batch.read().count()
            if not batch.exists():
                (batch.location / SUCCESS_MARKER).write_text(str(n_assigned))

    @abstractmethod
    def _issue(self, batch: int, new_ids: NumberedRows, source_ids: DataFrame) -> None:
        """Write pseudonyms for ``new_ids``, whose ``index`` continues from the previous batch."""


class SequenceCrosswalk(Crosswalk):
    """A crosswalk that assigns consecutive pseudonyms starting at ``start_id``."""

    def __init__(
        self, table: BatchTable, source_table: str, key: SecretKey, start_id: int
    ) -> None:
        super().__init__(table, source_table, key)
        self._first = start_id

    def _issue(self, batch: int, new_ids: NumberedRows, source_ids: DataFrame) -> None:
        mappings_df = new_ids.rows.withColumn(
            self.pseudonym, F.col("index") + self._first
        )
        self.table.append(batch, mappings_df, note=str(new_ids.next_number))


class PatientCrosswalk(Crosswalk):
    """A crosswalk of collision-free pseudorandom patient IDs, each with a secret date offset."""

    def __init__(self, location: Location, key: SecretKey) -> None:
        schema = {"pat_id": "string", "patid": "bigint", "date_shift": "int"}
        super().__init__(BatchTable(location, schema), "patient", key)

    def _issue(self, batch: int, new_ids: NumberedRows, source_ids: DataFrame) -> None:
        _check_capacity(new_ids.next_number)
        n_tasks = compute_task_count(
            source_ids.sparkSession, new_ids.n_rows, PATIENTS_PER_TASK
        )
        partitioned_df = (
            new_ids.rows.repartition(n_tasks, "index") if n_tasks > 1 else new_ids.rows
        )
        mappings_df = with_patid(partitioned_df, F.col("index"), self._key).withColumn(
            "date_shift", date_offset(F.col("pat_id"), self._key)
        )

        def validate(staged_df: DataFrame) -> None:
            check_one_to_one(self.read().unionByName(staged_df), source_ids)

        self.table.append(batch, mappings_df, validate, str(new_ids.next_number))


def check_one_to_one(crosswalk: DataFrame, patients: DataFrame) -> None:
    """Raise ``CrosswalkError`` unless patients and research IDs map one-to-one."""
    invalid_mappings = (
        union_all([crosswalk, patients])
        .groupBy("pat_id")
        .agg(F.count("patid").alias("n_ids"))
        .filter((F.col("n_ids") != 1) | F.isnull("pat_id"))
        .select(
            F.lit("a patient has no source id, or not exactly one research id").alias(
                "fault"
            )
        )
    )
    duplicate_ids = (
        crosswalk.groupBy("patid")
        .count()
        .filter("count > 1")
        .select(F.lit("two patients share a research id").alias("fault"))
    )
    (violation,) = invalid_mappings.union(duplicate_ids).agg(F.min("fault")).first()
    if violation:
        raise CrosswalkError(f"The patient crosswalk was not stored: {violation}.")


def _check_capacity(n_patients: int) -> None:
    if n_patients > PATID_COUNT:
        raise CrosswalkError(
            f"There are only {PATID_COUNT} ids for {n_patients} patients."
        )


class Vault:
    """A directory containing the secret key, the three crosswalks and the withdrawn patients.

    A new vault generates its own key. With ``small_batches``, new encounters are written sorted by
    source ID, so a batch can look up its encounters without a full scan.
    """

    def __init__(self, folder: Location, small_batches: bool = False) -> None:
        self.folder = folder
        key_file = folder / KEY_FILE
        if not key_file.exists():
            key_file.write_text(generate_secret())
        self.key = key = SecretKey(folder.spark, key_file.read_text())
        self.fingerprint = key.derive("fingerprint")
        encounters = BatchTable(
            folder / "encounter_crosswalk",
            {"pat_enc_csn_id": "bigint", "encounterid": "bigint"},
            sorted_by=["pat_enc_csn_id"] if small_batches else [],
        )
        providers = BatchTable(
            folder / "provider_crosswalk",
            {"visit_provider_id": "string", "providerid": "bigint"},
        )
        self.patients = PatientCrosswalk(folder / "patient_crosswalk", key)
        self.encounters = SequenceCrosswalk(
            encounters, "pat_enc", key, FIRST_ENCOUNTERID
        )
        self.providers = SequenceCrosswalk(providers, "pat_enc", key, FIRST_PROVIDERID)
        self.withdrawn = WithdrawnPatients(folder)
        if not (folder / RECORDS_FILE).exists():
            for crosswalk in self._all():
                crosswalk.record_old_batches()
            (folder / RECORDS_FILE).write_text("")

    @staticmethod
    def exists(folder: Location) -> bool:
        return (folder / KEY_FILE).exists()

    def extend(self, extract: Extract, *source_tables: str) -> None:
        """Assign pseudonyms to the new IDs in the extract's ``source_tables``."""
        run_concurrently(
            extract.spark,
            lambda crosswalk: crosswalk.extend(extract.table(crosswalk.source_table)),
            [
                crosswalk
                for crosswalk in self._all()
                if crosswalk.source_table in source_tables
            ],
        )

    def read(self) -> Pseudonyms:
        """Return the crosswalks, excluding withdrawn patients so that joins drop their rows."""
        patients = self.withdrawn.leave_out(self.patients.read(), "pat_id")
        n_providers = int(self.providers.table.last_note("0"))
        providers = broadcast_ids_if_small(self.providers.read(), n_providers)
        return Pseudonyms(patients, self.encounters.read(), providers)

    def _all(self) -> tuple[Crosswalk, ...]:
        return self.patients, self.encounters, self.providers


def patient_crosswalk(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Assign each patient a research ID and a date offset, and return the persisted crosswalk.

    IDs range from 999999 to 9999999998 and offsets from -364 to -1 days. Both are derived from the
    vault's secret key, so they cannot be inferred from patient data.
    """
    return _populate_crosswalk(
        _open_vault(spark, workspace).patients, open_extract(spark, source)
    )


def encounter_crosswalk(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Assign consecutive encounter IDs starting at 9999999 and return the persisted crosswalk."""
    return _populate_crosswalk(
        _open_vault(spark, workspace).encounters, open_extract(spark, source)
    )


def provider_crosswalk(
    spark: SparkSession, source: Source, workspace: PathLike | None = None
) -> DataFrame:
    """Assign consecutive provider IDs starting at 10000 and return the persisted crosswalk.

    Covers every provider that appears in an encounter. A null provider is also assigned an ID.
    """
    return _populate_crosswalk(
        _open_vault(spark, workspace).providers, open_extract(spark, source)
    )


def pseudonym_pool(spark: SparkSession, source: Source) -> DataFrame:
    """Generate as many unique research IDs as there are patients, numbered from 1 in ``seq``.

    Intended for sites with their own ID assignment process. The IDs are a prefix of a secret
    permutation of the full ID range, so there are no collisions or retries.
    """
    n_patients = open_extract(spark, source).stored("patient").count()
    _check_capacity(n_patients)
    sequence_df = spark.range(1, n_patients + 1).toDF("seq")
    return with_patid(
        sequence_df, F.col("seq") - 1, SecretKey(spark, generate_secret())
    )


def _open_vault(spark: SparkSession, workspace: PathLike | None) -> Vault:
    return Vault(open_workspace(spark, workspace, "crosswalk") / VAULT_FOLDER)


def _populate_crosswalk(crosswalk: Crosswalk, extract: Extract) -> DataFrame:
    crosswalk.extend(extract.table(crosswalk.source_table))
    return crosswalk.read()
