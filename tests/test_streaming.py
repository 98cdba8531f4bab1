"""Tests for streaming job output, crash recovery and out-of-order data."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from chartveil.jobs import JOBS, STREAMS
from chartveil.sources.extract import Extract
from chartveil.sources.tables import BatchTable
from chartveil.streaming.feeds import STREAM_DEFAULTS
from tests.support.extracts import (
    parse_timestamp,
    make_edge_case_tables,
    read_table,
    write_extract,
    write_table,
)
from tests.support.releases import assert_table_matches_sql
from tests.support.results import (
    assert_one_to_one,
    assert_same_rows,
    get_file_mtimes,
    select_columns,
    collect_rows,
    run_statement,
    unshift_dates,
    drop_columns,
)

PSEUDONYMS = {
    "pat_enc_csn_id": "encounterid",
    "pat_id": "patid",
    "visit_provider_id": "providerid",
}


def assert_encounters_are_released(source, rows, workspace):
    columns = (*PSEUDONYMS, "admit_date", "admit_time", "enc_type")
    assert_same_rows(
        select_columns(unshift_dates(rows), *columns),
        select_columns(run_statement(source, "encounter_rows"), *columns),
    )
    for source_id, pseudonym in PSEUDONYMS.items():
        assert_one_to_one(rows, source_id, pseudonym)
    assert (workspace / "release").exists() == bool(rows)
    if rows:
        assert_table_matches_sql(source, workspace, "encounter")


def assert_lab_results_are_released(source, rows, workspace):
    crosswalk = read_table(workspace / "vault/patient_crosswalk")
    source_ids = {entry["patid"]: entry["pat_id"] for entry in crosswalk}
    reidentified_rows = [
        {**row, "pat_id": source_ids[row["patid"]]} for row in unshift_dates(rows)
    ]
    assert_same_rows(
        drop_columns(reidentified_rows, "patid", "date_shift"),
        run_statement(source, "coded_lab_reports"),
    )
    assert (workspace / "release").exists() == bool(rows)
    if rows:
        written_rows = drop_columns(
            read_table(workspace / "release/lab_result"), "batch"
        )
        assert_same_rows(
            written_rows, drop_columns(rows, "order_proc_id", "line_no", "date_shift")
        )


@pytest.mark.job("stream_encounter_load")
def test_replay_releases_pseudonymized_encounters(source, run):
    assert_encounters_are_released(source, *run)


@pytest.mark.job("stream_lab_results")
def test_replay_releases_pseudonymized_lab_results(source, run):
    assert_lab_results_are_released(source, *run)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_after_crash_between_write_and_commit(
    spark, awkward, tmp_path, monkeypatch, name
):
    def write_landing_files(batch_index):
        for table in STREAMS[name].feeds:
            rows = read_table(awkward / f"{table}.parquet")
            random.Random(0).shuffle(rows)
            write_table(
                tmp_path / f"landing/{table}/{batch_index}.parquet",
                table,
                rows[batch_index::2],
            )

    def create_job():
        return STREAMS[name](Extract(spark, awkward), tmp_path / "landing", tmp_path)

    original_append = BatchTable.append

    def crash_after_writing(table, *args, **kwargs):
        written = original_append(table, *args, **kwargs)
        if Path(table.location).name.endswith("_crosswalk"):
            return written
        raise OSError("The file system has gone away.")

    write_landing_files(0)
    create_job().catch_up()
    write_landing_files(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="gone away"
    ):
        patch.setattr(BatchTable, "append", crash_after_writing)
        create_job().catch_up()
    job = create_job()
    job.catch_up()

    rows = collect_rows(job.result())
    if name == "encounter_load":
        assert_encounters_are_released(awkward, rows, tmp_path)
    elif name == "lab_results":
        assert_lab_results_are_released(awkward, rows, tmp_path)
    else:
        assert_same_rows(rows, run_statement(awkward, f"stream_{name}"))


@pytest.mark.parametrize(
    ("name", "assert_released"),
    [
        ("encounter_load", assert_encounters_are_released),
        ("lab_results", assert_lab_results_are_released),
    ],
)
def test_pending_rows_are_released_when_late_parents_arrive(
    spark, awkward, tmp_path, name, assert_released
):
    tables, (feed,) = make_edge_case_tables(), STREAMS[name].feeds
    write_table(tmp_path / f"landing/{feed}/all.parquet", feed, tables[feed])

    def run_stream(extract):
        job = STREAMS[name](Extract(spark, extract), tmp_path / "landing", tmp_path)
        job.catch_up()
        return collect_rows(job.result()), job.waiting().count()

    def write_extract_as_of(day):
        parent_tables = {"patient", "pat_enc", "order_proc"}
        snapshots = {
            t: [row for row in tables[t] if row["loaded_at"] < parse_timestamp(day)]
            for t in parent_tables
        }
        partial_mapping = {"code_mapping": tables["code_mapping"][1:]}
        return write_extract(tmp_path / day, **tables | snapshots | partial_mapping)

    (first_rows, n_pending_before), (second_rows, _) = run_stream(
        write_extract_as_of("2020-06-01")
    ), run_stream(write_extract_as_of("2022-01-01"))
    if name == "encounter_load":
        write_table(
            tmp_path / f"landing/{feed}/again.parquet", feed, tables[feed][::2] * 2
        )
    final_rows, n_pending_after = run_stream(awkward)
    assert (
        0 < len(first_rows) < len(second_rows) < len(final_rows)
        and n_pending_after < n_pending_before
    )
    assert_released(awkward, final_rows, tmp_path)

    mtimes_before = get_file_mtimes(tmp_path / "vault")
    assert_same_rows(run_stream(awkward)[0], final_rows)
    assert get_file_mtimes(tmp_path / "vault") == mtimes_before


def test_running_stream_ingests_new_files_regardless_of_mtime(spark, awkward, tmp_path):
    charges = read_table(awkward / "tdl_tran.parquet")
    job = STREAMS["charge_dedupe"](
        Extract(spark, awkward), tmp_path / "landing", tmp_path
    )
    query = job.start(every="200 milliseconds")
    try:
        for batch_index, age in enumerate([timedelta(0), timedelta(days=400)]):
            file, mtime = (
                tmp_path / f"{batch_index}.parquet",
                (datetime.now() - age).timestamp(),
            )
            write_table(file, "tdl_tran", charges[batch_index::2])
            os.utime(file, (mtime, mtime))
            file.rename(tmp_path / "landing/tdl_tran" / file.name)
            # The first call may return after a file listing that started before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), run_statement(awkward, "stream_charge_dedupe"))


def test_replay_runs_multiple_micro_batches_without_leaking_config(
    spark, awkward, tmp_path
):
    JOBS["stream_enrollment"](spark, awkward, tmp_path, state_partitions=2)
    assert {path.name for path in tmp_path.glob("checkpoint/commits/[0-9]")} == {
        "0",
        "1",
        "2",
    }
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert {path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")} == {
        "0",
        "1",
    }
    assert all(spark.conf.get(name, None) is None for name in STREAM_DEFAULTS)
