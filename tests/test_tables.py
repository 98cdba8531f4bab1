"""Tests for persisted tables, scratch tables and the shared folder."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from chartveil.errors import ConfigurationError, TargetError
from chartveil.session import (
    apply_defaults,
    restoring_settings,
    run_concurrently,
    get_shared_folder,
)
from chartveil.sources.locations import Location, ScratchSpace
from chartveil.sources.schemas import create_literal_df
from chartveil.sources.tables import BatchTable, KeyedTable, Table, ensure_manifest

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


def test_publish_writes_once_with_only_declared_columns(spark, folder):
    table = Table(folder / "numbers", {"id": "int"})
    assert table.publish(spark.range(3).selectExpr("'private' AS name", "id"))
    assert not table.publish(spark.range(9))
    written_df = spark.read.parquet(table.location.path)
    assert (written_df.dtypes, written_df.count()) == ([("id", "int")], 3)


def test_failed_validation_leaves_no_files(spark, folder):
    with pytest.raises(ZeroDivisionError):
        Table(folder / "numbers", {"id": "int"}).publish(
            spark.range(3), lambda staged: 1 / 0
        )
    assert folder.names() == []


def test_partially_copied_batch_is_treated_as_missing(spark, folder, monkeypatch):
    def fail_after_partial_copy(staging, target):
        Path(target).mkdir()
        staging_dir = Path(staging.path.removeprefix("file:"))
        for file in (staging_dir / "_SUCCESS", min(staging_dir.glob("part-*"))):
            shutil.copy(file, Path(target))
        raise OSError("The job was killed.")

    table = BatchTable(folder, {"id": "bigint"})
    df = spark.range(0, 10, numPartitions=2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Location, "move_to", fail_after_partial_copy)
        table.append(1, df)
    assert folder.names() == ["batch=1"]
    assert not table.batch(1).exists() and table.read().isEmpty()
    with pytest.raises(TargetError, match="finished first"):
        table.append(2, df)
    assert table.append(1, df, note="second attempt")
    assert (table.read().count(), table.last_note("")) == (10, "second attempt")


def test_batch_append_is_idempotent(spark, folder):
    table = BatchTable(folder, {"id": "bigint"})
    assert table.read().count() == 0
    assert [table.append(batch, spark.range(2)) for batch in (2, 10, 2)] == [
        True,
        True,
        False,
    ]
    assert (table.batches(), table.next_batch(), table.read().count()) == (
        [2, 10],
        11,
        4,
    )


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_merge_applies_upserts_and_deletes_by_key(spark, folder, snapshot_every):
    table, expected = (
        KeyedTable(folder, SCHEMA, ["key"], snapshot_every=snapshot_every),
        {},
    )
    batches = [
        {"a": 1, "b": 2, None: 3},
        {"a": None, None: 4},
        {},
        {"c": None},
        {"a": 5, "b": 0},
    ]
    for batch, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        assert table.merge(
            batch, create_literal_df(spark, {**SCHEMA, "deleted": "boolean"}, rows)
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )


def test_small_merges_do_not_snapshot_large_keyed_table(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], snapshot_every=1)
    for batch, n_rows in enumerate([20_000, 1, 1, 20_000]):
        table.merge(
            batch, spark.range(n_rows).selectExpr("id AS key", f"{batch} AS value")
        )
    assert sorted((folder / "snapshots").names()) == ["batch=0", "batch=3"]
    assert table.read().groupBy("value").count().collect() == [(3, 20_000)]


def test_merge_skips_duplicate_batch_and_rejects_out_of_order_batch(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"])
    first_df, second_df = (
        create_literal_df(spark, SCHEMA, [("a", value)]) for value in (1, 2)
    )
    table.merge(5, first_df)
    assert not table.merge(5, second_df)
    with pytest.raises(TargetError, match="after 4"):
        table.merge(4, second_df)
    assert table.read().collect() == first_df.collect()


def test_ensure_manifest_rejects_changed_inputs(folder):
    ensure_manifest(folder, {"site": "A", "cutoff": None})
    ensure_manifest(folder, {"site": "A", "cutoff": None})
    with pytest.raises(TargetError, match="other inputs: site"):
        ensure_manifest(folder, {"site": "B", "cutoff": None})


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        (file,) = scratch.keep(spark.range(0, 3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parents[1].exists()


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_configured_shared_folder(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_defaults_preserve_explicit_settings_and_config_is_restored(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with restoring_settings(spark, [explicit_key, unset_key]):
        apply_defaults(spark, {explicit_key: "1", unset_key: "5"})
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "5")
        spark.conf.set(explicit_key, "2")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_skips_pending_jobs_after_failure(spark):
    started = []

    def job(number):
        started.append(number)
        return 1 / number

    assert run_concurrently(spark, job, [1, 2]) == [1, 0.5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 3], at_once=1)
    assert 3 not in started
