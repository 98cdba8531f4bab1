"""Pipeline that transforms an extract into the ten de-identified research tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError, TargetError
from chartveil.functions.values import total
from chartveil.operators.distinct import partial_count_distinct
from chartveil.operators.joins import union_all
from chartveil.operators.numbering import (
    Materializer,
    number_partitioned_rows,
    number_rows,
)
from chartveil.operators.salting import JoinKey, ParentTable
from chartveil.operators.scrambling import (
    randomize_row_order,
    randomize_within_partitions,
)
from chartveil.plans.identities import (
    VISIT_FIELDS,
    VISIT_LINK_COLUMNS,
    link_visits_to_source,
)
from chartveil.plans.lookups import check_encounter_types
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.plans.recipes import DEFAULT_POLICY, DEFAULT_SITE, Policy, PlanSpec
from chartveil.release.crosswalks import RELEASE_FOLDER, VAULT_FOLDER, Vault
from chartveil.session import compute_partition_count, run_concurrently
from chartveil.sources.buckets import store_bucketed
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import Location, PathLike, ScratchSpace, open_workspace
from chartveil.sources.schemas import create_literal_df
from chartveil.sources.tables import Table, ensure_manifest, read_manifest, store_once

# Tables up to and including encounter, which most others depend on. These are written first.
FIRST_STAGE_TABLES = ("demographics", "encounter")


class Release:
    """One release of an extract: research tables in ``target``, and their crosswalks in ``vault``.

    A table is complete only once committed and is never rewritten, so rerunning an interrupted
    release resumes it. To keep pseudonyms stable across releases, use a new target and the same
    vault for each. Rows are written and numbered in randomized order.
    """

    def __init__(
        self,
        extract: Extract,
        target: PathLike,
        vault: PathLike,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.spark = extract.spark
        self.extract = extract
        self.policy = policy
        self.target = Location(self.spark, target)
        self.vault = _open_vault_for_target(self.target, Location(self.spark, vault))

    def table(self, name: str) -> Table:
        return Table(self.target / name, RESEARCH_TABLES[name].schema)

    def finished(self) -> list[str]:
        committed = self.target.finished_names()
        return [name for name in RESEARCH_TABLES if name in committed]

    def run(
        self, tables: Iterable[str] = tuple(RESEARCH_TABLES), max_workers: int = 8
    ) -> list[str]:
        """Write any uncommitted ``tables`` and their dependencies. Return the names written."""
        pending = self._prepare(tables)
        with ScratchSpace(self.spark) as scratch, self._visits_place() as visits_dir:
            first_stage = [name for name in pending if name in FIRST_STAGE_TABLES]
            written_dfs = run_concurrently(
                self.spark, partial(self._write, scratch), first_stage, max_workers
            )
            encounter_df = dict(zip(first_stage, written_dfs, strict=True)).get(
                "encounter"
            )
            write = partial(
                self._write_later,
                visits=self._visits(pending, encounter_df, scratch, visits_dir),
            )
            run_concurrently(
                self.spark,
                write,
                [name for name in pending if name not in FIRST_STAGE_TABLES],
                max_workers,
            )
        return pending

    def load(self, name: str) -> DataFrame:
        """Write one table and its dependencies, and return the table's audit trail.

        The audit trail holds the released rows with source IDs and offsets. It stays in the vault.
        """
        pending = self._prepare([name])
        if name not in pending and not self._trail(name).exists():
            raise TargetError(
                f"{self.target / name} was written without an audit trail."
            )
        with ScratchSpace(self.spark) as scratch, self._visits_place() as visits_dir:
            needs_encounter = "encounter" in pending and name != "encounter"
            encounter_df = (
                self._write(scratch, "encounter") if needs_encounter else None
            )
            visits = self._visits([name], encounter_df, scratch, visits_dir)
            audit_df = self._store_trail(name, self._parts(name, visits))
        self._publish(name, audit_df)
        return audit_df

    def register(self, namespace: str) -> None:
        """Register the committed tables in a catalog namespace so they can be queried with SQL."""
        self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
        paths = {
            f"{namespace}.{name}": (self.target / name).uri for name in self.finished()
        }
        if existing := [
            table for table in paths if self.spark.catalog.tableExists(table)
        ]:
            raise TargetError(f"The catalog has a table {existing[0]} already.")
        for table, path in paths.items():
            self.spark.catalog.createTable(table, path, "parquet")

    def measure(self) -> DataFrame:
        """Count the rows, distinct patients and distinct encounters in each committed table."""
        tables = {
            name: self.table(name).read().withColumn("table_name", F.lit(name))
            for name in self.finished()
        }
        encounter_tables = [
            name for name, df in tables.items() if "encounterid" in df.columns
        ]
        metrics = dict.fromkeys(("n_rows", "n_patients", "n_encounters"), "bigint")
        zero_counts = [
            (name, 0, 0, 0 if name in encounter_tables else None) for name in tables
        ]
        # Aggregate separately, because two distinct counts in one aggregate would triple the rows.
        partial_counts = [
            create_literal_df(
                self.spark, {"table_name": "string", **metrics}, zero_counts
            ),
            union_all(df.select("table_name", "patid") for df in tables.values())
            .groupBy("table_name", "patid")
            .agg(F.count("*").alias("n_rows"), F.lit(1).alias("n_patients")),
        ]
        if encounter_tables:
            id_dfs = (
                tables[name].select("table_name", "encounterid")
                for name in encounter_tables
            )
            encounter_counts = partial_count_distinct(
                union_all(id_dfs), ["table_name"], "encounterid"
            )
            partial_counts.append(
                encounter_counts.withColumnRenamed("n_distinct", "n_encounters")
            )
        return (
            union_all(partial_counts)
            .groupBy("table_name")
            .agg(*(F.sum(c).alias(c) for c in metrics))
        )

    def _prepare(self, tables: Iterable[str]) -> list[str]:
        """Validate the inputs and assign pseudonyms for ``tables``. Return the tables to write."""
        required = set(tables)
        if self._taking(required, "encounter_table", "visits"):
            required.add("encounter")
        pending = required.difference(self.finished())
        specs = [spec for name in pending for spec in self.policy.recipes(name)]
        sources = sorted({source for spec in specs for source in spec.reads})

        self.extract.check_schemas(sources)
        checks = [partial(self.extract.check_ids, sources)]
        if "encounter" in pending:
            checks.append(partial(check_encounter_types, self.extract))
        salted_keys = {key for spec in specs for key in spec.salted}
        checks += [partial(self.extract.join_key, *key) for key in salted_keys]
        run_concurrently(self.spark, operator.call, checks, len(checks))
        inputs = {"extract": self.extract.identity(), "vault": self.vault.fingerprint}
        ensure_manifest(self.target, inputs | asdict(self.policy))
        self.vault.extend(self.extract, *sources)
        return [name for name in RESEARCH_TABLES if name in pending]

    def _taking(self, tables: Iterable[str], *arg_names: str) -> set[str]:
        """Return the subset of ``tables`` with a plan that accepts any of ``arg_names``."""
        specs = ((name, spec) for name in tables for spec in self.policy.recipes(name))
        return {
            name for name, spec in specs if not set(arg_names).isdisjoint(spec.takes)
        }

    def _write(
        self, scratch: ScratchSpace, name: str, visits: ParentTable | None = None
    ) -> DataFrame:
        """Write a table and return its rows. Encounters remain in ``scratch`` with source IDs."""
        model = RESEARCH_TABLES[name]
        if self._has_trail(name):
            df = self._store_trail(name, self._parts(name, visits))
        elif model.first_id is not None:
            df = self._numbered_unstored(name, visits)
        else:
            parts = self._parts(name, visits)
            df = model.complete(
                scratch.keep(*parts) if name == "encounter" else union_all(parts)
            )
        self._publish(name, df)
        return df

    def _publish(self, name: str, df: DataFrame) -> None:
        self.table(name).publish(df)

    def _write_later(self, name: str, visits: ParentTable | None) -> None:
        """Write a table with no downstream dependents, then clean up its temporary tables."""
        with ScratchSpace(self.spark) as scratch:
            self._write(scratch, name, visits)

    def _dealt(
        self, name: str, spec: PlanSpec, visits: ParentTable | None
    ) -> DataFrame:
        """Return a plan's rows, partitioned so that a row's partition leaks no information."""
        key = self.vault.key
        plan_args = {
            "extract": self.extract,
            "visits": visits,
            "key": key,
            **asdict(self.policy),
        }
        if "ids" in spec.takes:
            plan_args["ids"] = self.vault.read()
        if "encounter_table" in spec.takes:
            plan_args["encounter_table"] = self.table("encounter").read()
        df = spec.rows(plan_args)
        if "key" in spec.takes:
            return df
        if RESEARCH_TABLES[name].first_id is None:
            return randomize_row_order(df, key)
        n_partitions = compute_partition_count(
            self.extract.stored(spec.reads[0]).count()
        )
        return df.repartition(n_partitions, *_get_required_columns(name, spec, df))

    def _parts(self, name: str, visits: ParentTable | None) -> list[DataFrame]:
        """Return the output of each of a table's plans, with source IDs, in randomized order."""
        plan_outputs = (
            (spec, self._dealt(name, spec, visits))
            for spec in self.policy.recipes(name)
        )
        return [
            randomize_within_partitions(
                df, self.vault.key, _get_required_columns(name, spec, df), df.columns
            )
            for spec, df in plan_outputs
        ]

    def _numbered_unstored(self, name: str, visits: ParentTable | None) -> DataFrame:
        """Randomize and number a table's rows without materializing them or keeping source IDs."""
        model = RESEARCH_TABLES[name]
        specs = self.policy.recipes(name)

        def randomize_order(df: DataFrame) -> DataFrame:
            return randomize_within_partitions(df, self.vault.key, df.columns)

        plan_outputs = ((spec, self._dealt(name, spec, visits)) for spec in specs)
        parts = [
            df.select(_get_required_columns(name, spec, df))
            for spec, df in plan_outputs
        ]
        numbered = zip(
            specs,
            number_partitioned_rows(parts, model.key, model.first_id, randomize_order),
            strict=True,
        )
        return model.complete(union_all(spec.finish(df) for spec, df in numbered))

    def _visits(
        self,
        tables: Iterable[str],
        encounter_df: DataFrame | None,
        scratch: ScratchSpace,
        visits_dir: Location,
    ) -> ParentTable | None:
        """Link encounters to their source IDs and, if shared, materialize them once for reuse."""
        dependent_specs = [
            spec
            for t in tables
            for spec in self.policy.recipes(t)
            if "visits" in spec.takes
        ]
        if not dependent_specs:
            return None
        visits = self._link(encounter_df)
        if len(dependent_specs) == 1 and not visits_dir.is_finished():
            return visits
        join_column = "pat_enc_csn_id"
        fact_keys = [
            key
            for spec in dependent_specs
            for key in spec.salted
            if key[1] == join_column
        ]
        row_counts = [self.extract.join_key(*key).n_rows for key in fact_keys]
        join_key = JoinKey(
            join_column,
            n_rows=max([self.table("encounter").read().count(), *row_counts]),
        )
        return store_bucketed(
            visits_dir, visits, join_key, self.vault.key
        ) or scratch.keep(visits)

    def _visits_place(self) -> AbstractContextManager[Location]:
        """Manage the visits checkpoint, which a resumed run reuses unless more patients withdraw."""
        version = f"{read_manifest(self.target)['id']}-{self.vault.withdrawn.table.next_batch()}"
        return (self.vault.folder / f"visits-{version}").until_done()

    def _link(self, encounter_df: DataFrame | None) -> DataFrame:
        """Return visits with source IDs, reusing ``encounter_df`` if this run materialized it."""
        if encounter_df is not None:
            return encounter_df.select(*VISIT_FIELDS, *VISIT_LINK_COLUMNS)
        return link_visits_to_source(self.table("encounter").read(), self.vault.read())

    def _trail(self, name: str) -> Location:
        return (
            self.vault.folder
            / f"audit_trails/{read_manifest(self.target)['id']}/{name}"
        )

    def _has_trail(self, name: str) -> bool:
        """Check for an interrupted load's audit trail, whose row IDs the table must reuse."""
        return self._trail(name).exists()

    def _store_trail(self, name: str, parts: Sequence[DataFrame]) -> DataFrame:
        """Write ``parts`` to the audit trail unless already there, and return the table's rows."""
        model = RESEARCH_TABLES[name]
        audit_dir = self._trail(name)
        if model.first_id is None:
            df = model.complete(store_once(audit_dir, union_all(parts)))
        else:
            materializers = (
                partial(store_once, audit_dir / f"rows-{i}") for i in count()
            )
            df = self._numbered(name, parts, materializers)
        # A patient may have withdrawn since the audit trail was written.
        return self.vault.withdrawn.leave_out(df, "patid", self.vault.patients.read())

    def _numbered(
        self,
        name: str,
        parts: Sequence[DataFrame],
        materializers: Iterable[Materializer],
    ) -> DataFrame:
        """Materialize ``parts`` concurrently and union them with consecutive row IDs."""
        model, output_dfs = RESEARCH_TABLES[name], []
        jobs = [
            partial(number_rows, df, model.key, 0, materialize)
            for df, materialize in zip(parts, materializers)
        ]
        numbered = run_concurrently(self.spark, operator.call, jobs)
        next_id = model.first_id
        for spec, (df, n_rows, _) in zip(
            self.policy.recipes(name), numbered, strict=True
        ):
            output_dfs.append(
                spec.finish(df.withColumn(model.key, F.col(model.key) + next_id))
            )
            next_id += n_rows
        return model.complete(union_all(output_dfs))


def _get_required_columns(name: str, spec: PlanSpec, df: DataFrame) -> list[str]:
    """Return the columns of a plan's output that are needed to build the released table."""
    required = {*RESEARCH_TABLES[name].fields, *spec.raw}
    return [column for column in df.columns if column in required]


def require_tables(target: Location) -> None:
    """Raise ``ConfigurationError`` if ``target`` has no research tables (e.g. a mistyped path)."""
    if RESEARCH_TABLES.keys().isdisjoint(target.finished_names()):
        raise ConfigurationError(f"There is no research table in {target}.")


def _open_vault_for_target(target: Location, folder: Location) -> Vault:
    """Open the vault in ``folder``, which must match any fingerprint in the target's manifest."""
    if target.overlaps(folder):
        raise ConfigurationError("The vault must lie apart from the released tables.")
    expected_fingerprint = read_manifest(target).get("vault")
    if expected_fingerprint and not (
        Vault.exists(folder) and Vault(folder).fingerprint == expected_fingerprint
    ):
        raise TargetError(f"{folder} is not the vault with which {target} was begun.")
    return Vault(folder)


def open_release(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None,
    policy: Policy = DEFAULT_POLICY,
) -> Release:
    """Return a release backed by the release and vault subdirectories of ``workspace``."""
    folder = open_workspace(spark, workspace, "release")
    extract = open_extract(spark, source)
    return Release(extract, folder / RELEASE_FOLDER, folder / VAULT_FOLDER, policy)


def full_release(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Transform a full extract into three crosswalks and ten de-identified research tables.

    Writes the tables to ``<workspace>/release`` and the crosswalks to ``<workspace>/vault``. Returns
    one row per table with its row count, patient count and, where applicable, encounter count.
    """
    release = open_release(spark, source, workspace, Policy(site))
    release.run()
    return release.measure()


def resume_release(
    spark: SparkSession, source: Source, workspace: PathLike, site: str = DEFAULT_SITE
) -> DataFrame:
    """Resume an interrupted release and report on consistency between the two runs.

    Returns one row per table with its row count, whether it was ``reused`` from the earlier run,
    and the number of rows whose patient ID had not been assigned before the interruption.
    """
    release = open_release(spark, source, workspace, Policy(site))
    existing_patids = release.vault.patients.read().select(
        "patid", F.lit(True).alias("known")
    )
    written = release.run()
    return union_all(
        release.table(name)
        .read()
        .groupBy("patid")
        .count()
        .join(existing_patids, "patid", "left")
        .agg(
            F.lit(name).alias("table_name"),
            total("count").alias("n_rows"),
            F.lit(name not in written).alias("reused"),
            total(F.when(F.isnull("known"), F.col("count"))).alias("n_unknown_patids"),
        )
        for name in RESEARCH_TABLES
    )
