"""Incremental refresh of a full release, preserving the IDs of unchanged rows."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartveil.functions.checksums import row_checksum
from chartveil.functions.values import is_true, total
from chartveil.operators.joins import (
    FEW_IDS,
    broadcast_ids_if_small,
    join_derived,
    union_all,
)
from chartveil.operators.numbering import Materializer, number_rows
from chartveil.operators.salting import SALT
from chartveil.operators.scrambling import (
    randomize_row_order,
    randomize_within_partitions,
)
from chartveil.plans.lookups import check_encounter_types
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.plans.recipes import DEFAULT_SITE, ContentBuilder, Policy
from chartveil.release.crosswalks import VAULT_FOLDER, Vault
from chartveil.session import run_concurrently
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import Location, PathLike, ScratchSpace, open_workspace
from chartveil.sources.schemas import (
    SOURCE_TABLES,
    TIMESTAMPED_TABLES,
    create_literal_df,
)
from chartveil.sources.tables import KeyedTable, ensure_manifest

CURRENT_FOLDER = "current_release"

# Surrogate key for tables without their own row ID, since they may contain duplicate rows.
ROW_NO = "row_no"

# Duplicates of a row are written and ranked in chunks of at most 2**COPY_BITS rows.
COPY_BITS = 14


class CurrentRelease:
    """The ten research tables of a workspace, kept in sync with successive extracts."""

    reads = tuple(SOURCE_TABLES)

    def __init__(self, workspace: Location, site: str = DEFAULT_SITE) -> None:
        self.vault = Vault(workspace / VAULT_FOLDER)
        self._folder = workspace / CURRENT_FOLDER
        self._policy = Policy(site)
        ensure_manifest(
            self._folder, {"vault": self.vault.fingerprint, **asdict(self._policy)}
        )

    def table(self, name: str) -> KeyedTable:
        model = RESEARCH_TABLES[name]
        key = ROW_NO if model.first_id is None else model.key
        return KeyedTable(self._folder / name, {**model.schema, key: "bigint"}, [key])

    def read(self, name: str) -> DataFrame:
        return self.table(name).read().drop(ROW_NO)

    def merge(self, batch: int, extract: Extract) -> None:
        """Delete rows that the extract no longer produces and insert new ones.

        Each table commits the batch in a single write, so an interrupted load is safe to retry.
        """
        pending = [
            name
            for name in RESEARCH_TABLES
            if batch not in self.table(name).changes.batches()
        ]
        if not pending:
            return
        check_encounter_types(extract)
        ensure_manifest(
            self._folder / f"_loads/{batch}", {"extract": extract.identity()}
        )
        self.vault.extend(extract, "patient", "pat_enc")
        with ScratchSpace(extract.spark) as scratch:
            pseudonyms = self.vault.read()
            builder = ContentBuilder(
                extract, pseudonyms, self._policy, scratch.keep, self.vault.key
            )
            run_concurrently(
                extract.spark,
                partial(self._merge_table, batch, builder),
                pending,
                at_once=8,
            )

    def _merge_table(self, batch: int, builder: ContentBuilder, name: str) -> None:
        model = RESEARCH_TABLES[name]
        table = self.table(name)
        (key,) = table.keys
        content = F.struct(*model.content).alias("content")
        parts = [df.select(content) for df in builder.parts(name)]
        secret_key = self.vault.key
        with ScratchSpace(self._folder.spark) as scratch:
            if table.changes.batches():
                history = table.changes.read().select(content, key, "deleted")
                inserts, changes = _compute_changes(history, parts, key, scratch.keep)
                inserts = [randomize_row_order(df, secret_key) for df in inserts]
            else:
                changes = []
                inserts = [
                    (
                        randomize_within_partitions(df, secret_key, ["content"])
                        if is_partitioned
                        else randomize_row_order(_with_partition_salt(df), secret_key)
                    )
                    for df, is_partitioned in zip(
                        parts, builder.are_dealt(name), strict=True
                    )
                ]
            next_id = int(table.changes.last_note(str(model.first_id or 0)))
            for insert_df in inserts:
                numbered_df, _, next_id = number_rows(
                    insert_df, key, next_id, scratch.keep
                )
                changes.append(numbered_df.withColumn("deleted", F.lit(False)))
            changes_df = union_all(changes).select("content.*", key, "deleted")
            table.merge(batch, model.complete(changes_df), note=str(next_id))


def _with_partition_salt(df: DataFrame) -> DataFrame:
    return df.withColumn(SALT, F.spark_partition_id())


def _compute_changes(
    history: DataFrame, parts: list[DataFrame], key: str, keep: Materializer
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Diff ``parts`` against a stored table and return the inserts per part and any deletes.

    Rows are grouped by encounter ID, or by patient ID if the table has none. Rows whose group ID
    exceeds the stored high-water mark are inserted without comparison.
    """
    has_encounters = "encounterid" in history.select("content.*").columns
    group = F.col("content.encounterid" if has_encounters else "content.patid")
    (high_water_mark,) = history.agg(F.max(group)).first()
    is_new = is_true(group > F.lit(high_water_mark))
    parts = [keep(df) for df in parts]
    history, *candidate_parts = _filter_changed_groups(
        history, [df.filter(~is_new) for df in parts], group, keep
    )
    count_diffs = keep(_unequal_counts(history, candidate_parts))
    inserts = [
        union_all(
            [
                _find_rows_to_insert(count_diffs, i),
                _with_partition_salt(df.filter(is_new)),
            ]
        )
        for i, df in enumerate(parts)
    ]
    if count_diffs.filter("n_surplus > 0").isEmpty():
        return inserts, []
    current_df = history.join(
        history.filter("deleted").select(key), key, "left_anti"
    ).drop("deleted")
    return inserts, [
        _find_rows_to_delete(current_df, count_diffs, key).withColumn(
            "deleted", F.lit(True)
        )
    ]


def _filter_changed_groups(
    history: DataFrame, parts: list[DataFrame], group: Column, keep: Materializer
) -> list[DataFrame]:
    """Filter ``history`` and ``parts`` to the groups whose checksums differ between the two.

    Skips the filter if there are too many changed groups to broadcast, since comparing all rows is
    then cheaper.
    """
    dfs = [history, *parts]
    checksum = row_checksum(
        *(f"content.{name}" for name in history.select("content.*").columns)
    )
    checksum_diff = F.sum(F.when(~F.col("deleted"), -checksum).otherwise(checksum))
    group_diffs = (
        union_all(dfs)
        .groupBy(group.alias("altered"))
        .agg(checksum_diff.alias("balance"))
    )
    changed_groups = keep(group_diffs.filter("balance <> 0").select("altered"))
    if changed_groups.count() > FEW_IDS:
        return dfs
    join_condition = group.eqNullSafe(F.col("altered"))
    return [
        df.join(F.broadcast(changed_groups), join_condition, "left_semi") for df in dfs
    ]


def _unequal_counts(history: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Return the counts for each ``content`` value whose stored and incoming row counts differ.

    ``history`` is the full change log, so the stored count is its inserts minus its deletes.
    The ``wanted`` column holds the cumulative counts across ``parts``, with a leading 0.
    """
    tagged_parts = (df.withColumn("part", F.lit(i)) for i, df in enumerate(parts))
    cumulative_counts = (F.count_if(F.col("part") < i) for i in range(len(parts) + 1))
    n_stored = F.count_if(~F.col("deleted")) - F.count_if("deleted")
    return (
        union_all([history, *tagged_parts])
        .groupBy("content")
        .agg(n_stored.alias("n_stored"), F.array(*cumulative_counts).alias("wanted"))
        .withColumn("n_surplus", F.col("n_stored") - F.element_at("wanted", -1))
        .filter("n_surplus <> 0")
    )


def _find_rows_to_insert(count_diffs: DataFrame, part: int) -> DataFrame:
    """Return the rows to insert for one part, accounting for stored rows and earlier parts."""
    n_missing = F.col("wanted")[part + 1] - F.greatest(
        F.col("wanted")[part], "n_stored"
    )
    chunk_starts = F.sequence(F.lit(1), n_missing, F.lit(2**COPY_BITS))
    copy_indices = F.sequence(SALT, F.least(F.col(SALT) + 2**COPY_BITS - 1, n_missing))
    chunks_df = count_diffs.filter(n_missing > 0).withColumn(
        SALT, F.explode(chunk_starts)
    )
    return chunks_df.select(
        "content", SALT, F.explode(copy_indices).alias("copy")
    ).drop("copy")


def _find_rows_to_delete(
    current_df: DataFrame, count_diffs: DataFrame, key: str
) -> DataFrame:
    """Return the ``n_surplus`` most recently inserted rows for each ``content`` value.

    Duplicates are ranked within ID blocks to avoid skew from sending them all to a single task.
    """
    candidates_df = join_derived(
        current_df, count_diffs.filter("n_surplus > 0"), "content"
    )
    blocks_df = candidates_df.withColumn("block", F.shiftright(key, COPY_BITS))
    running_count = F.sum("count").over(
        Window.partitionBy("content").orderBy(F.desc("block"))
    )
    block_offsets = (
        blocks_df.groupBy("content", "block")
        .count()
        .withColumn("newer", running_count - F.col("count"))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("content", "block").orderBy(F.desc(key))
    )
    ranked_df = blocks_df.withColumn("place", rank_in_block).join(
        block_offsets, ["content", "block"]
    )
    return ranked_df.filter("newer + place <= n_surplus").select("content", key)


def release_refresh(
    spark: SparkSession,
    source: Source,
    workspace: PathLike | None = None,
    cutoffs: str = "2022-01-01,2023-01-01",
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Incrementally refresh all ten release tables over several loads, keeping row IDs stable.

    Each load reads the rows that arrived before its cutoff, and a final load reads all rows. Returns
    one row per load and table with the insert, delete and resulting row counts, the last assigned
    ID, and the number of rows deleted and reinserted under a new ID, which should be zero.
    """
    extract = open_extract(spark, source)
    snapshots = [
        extract.split_at(cutoff, *TIMESTAMPED_TABLES)[0]
        for cutoff in cutoffs.split(",")
    ]
    extract.check(CurrentRelease.reads)
    folder = open_workspace(spark, workspace, "refresh")
    ensure_manifest(folder, {"extract": extract.identity(), "cutoffs": cutoffs})
    release = CurrentRelease(folder, site)
    for load_no, snapshot in enumerate([*snapshots, extract], 1):
        release.merge(load_no, snapshot)
    return _build_load_report(release, len(snapshots) + 1)


def _build_load_report(release: CurrentRelease, n_loads: int) -> DataFrame:
    key_schema = {"load_no": "int", "table_name": "string"}
    n_inserted = F.count_if(~F.col("deleted"))
    n_deleted = F.count_if("deleted")

    def count_changes(name: str) -> DataFrame:
        model = RESEARCH_TABLES[name]
        row_id = F.lit(None) if model.first_id is None else F.col(model.key)
        changes_df = (
            release.table(name)
            .changes.read()
            .select(
                F.col("batch").alias("load_no"),
                F.lit(name).alias("table_name"),
                F.xxhash64(*model.content, *map(F.isnull, model.content)).alias(
                    "content"
                ),
                row_id.cast("bigint").alias("row_id"),
                "deleted",
            )
        )
        change_counts = changes_df.groupBy(*key_schema).agg(
            n_inserted.alias("n_inserted"),
            n_deleted.alias("n_deleted"),
            F.max("row_id").alias("row_id"),
        )
        deleted_df = changes_df.filter("deleted").select("content")
        if not (n_total_deleted := deleted_df.count()):
            return change_counts
        renumbered_counts = (
            changes_df.join(
                broadcast_ids_if_small(deleted_df, n_total_deleted),
                "content",
                "left_semi",
            )
            .groupBy(*key_schema, "content")
            .agg(F.least(n_inserted, n_deleted).alias("n_renumbered"))
        )
        return union_all([change_counts, renumbered_counts])

    spark = release.vault.folder.spark
    report_keys = [
        (load_no, name) for load_no in range(1, n_loads + 1) for name in RESEARCH_TABLES
    ]
    spine_df = create_literal_df(spark, key_schema, report_keys).withColumn(
        "n_renumbered", F.lit(0)
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("load_no")
    return (
        union_all([*run_concurrently(spark, count_changes, RESEARCH_TABLES), spine_df])
        .groupBy(*key_schema)
        .agg(
            total("n_inserted").alias("n_inserted"),
            total("n_deleted").alias("n_deleted"),
            F.max("row_id").alias("row_id"),
            total("n_renumbered").alias("n_renumbered"),
        )
        .select(
            *key_schema,
            "n_inserted",
            "n_deleted",
            F.sum(F.col("n_inserted") - F.col("n_deleted"))
            .over(cumulative_window)
            .alias("n_rows"),
            F.max("row_id").over(cumulative_window).alias("last_row_id"),
            "n_renumbered",
        )
    )
