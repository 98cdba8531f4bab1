"""Tests for release maintenance: cataloging, incremental loads and patient withdrawals."""

from collections import Counter

import pytest

from chartveil.cli import DONE, main
from chartveil.plans.model import RESEARCH_TABLES
from chartveil.release import refresh
from chartveil.release.catalog import catalog_release
from chartveil.release.pipeline import Release, full_release, open_release
from chartveil.release.refresh import CurrentRelease, release_refresh
from chartveil.sources.extract import Extract
from chartveil.sources.locations import Location
from chartveil.sources.schemas import TIMESTAMPED_TABLES
from chartveil.sources.tables import KeyedTable, Table
from tests.support.extracts import read_table, make_encounter, write_extract
from tests.support.releases import FIRST_IDS, count_by_content
from tests.support.results import (
    assert_same_rows,
    column,
    collect_rows,
)

WITHDRAWN = {"P0", "P1 ", "P3", "unregistered"}


def test_resumed_incremental_refresh_matches_full_release(
    spark, awkward, tmp_path, monkeypatch
):
    original_merge = KeyedTable.merge

    def fail_on_vitals(table, batch, rows, note):
        if batch == 2 and table.keys == ["vitalid"]:
            raise OSError("The job was killed.")
        return original_merge(table, batch, rows, note)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(KeyedTable, "merge", fail_on_vitals)
        release_refresh(spark, awkward, tmp_path, cutoffs="2022-01-01")
    report = release_refresh(spark, awkward, tmp_path, cutoffs="2022-01-01").collect()

    initial_extract, _ = Extract(spark, awkward).split_at(
        "2022-01-01", *TIMESTAMPED_TABLES
    )
    current = CurrentRelease(Location(spark, tmp_path))
    expected = []
    with monkeypatch.context() as patch:
        for crosswalk in (current.vault.patients, current.vault.encounters):
            patch.setattr(crosswalk.table, "batches", lambda: [1])
        release = Release(initial_extract, tmp_path / "earlier", tmp_path / "vault")
        release.vault = current.vault
        release.run()
    full_release(spark, awkward, tmp_path)
    for name in RESEARCH_TABLES:
        tables = (
            read_table(tmp_path / subdir / name) for subdir in ("earlier", "release")
        )
        old_counts, new_counts = (count_by_content(name, rows) for rows in tables)
        assert count_by_content(name, collect_rows(current.read(name))) == new_counts
        n_assigned_ids = 0
        for load_no, before, after in (
            (1, Counter(), old_counts),
            (2, old_counts, new_counts),
        ):
            n_assigned_ids += (after - before).total()
            last_id = (
                FIRST_IDS[name] + n_assigned_ids - 1 if name in FIRST_IDS else None
            )
            row_counts = (
                (after - before).total(),
                (before - after).total(),
                after.total(),
            )
            expected.append((load_no, name, *row_counts, last_id, 0))
    assert sorted(report) == sorted(expected)
    assert any(row.n_deleted for row in report)


def test_merge_deletes_only_excess_duplicates_and_never_reuses_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "COPY_BITS", 1)
    monkeypatch.setattr(
        refresh, "RESEARCH_TABLES", {"diagnosis": RESEARCH_TABLES["diagnosis"]}
    )
    release = CurrentRelease(Location(spark, tmp_path))
    ids_by_batch = []
    for batch, n_copies in enumerate([7, 2, 3]):
        extract = write_extract(
            tmp_path / f"extract-{batch}",
            patient=[{"pat_id": "a"}],
            pat_enc=[make_encounter(1, "a", None)],
            pat_enc_dx=[{"pat_enc_csn_id": 1}] * n_copies,
        )
        release.merge(batch, Extract(spark, extract))
        stored_ids = column(collect_rows(release.read("diagnosis")), "diagnosisid")
        ids_by_batch.append(
            sorted(row_id - FIRST_IDS["diagnosis"] for row_id in stored_ids)
        )
    assert ids_by_batch == [[*range(7)], [0, 1], [0, 1, 7]]


def test_interrupted_withdrawal_resumes_and_preserves_other_rows(
    spark, awkward, tmp_path, monkeypatch
):
    open_release(spark, awkward, tmp_path).run(["diagnosis"])
    crosswalk = read_table(tmp_path / "vault/patient_crosswalk")
    withdrawn_patids = {row["patid"] for row in crosswalk if row["pat_id"] in WITHDRAWN}
    original_rows = read_table(tmp_path / "release/diagnosis")
    path_args = ["--source", str(awkward), "--vault", str(tmp_path / "vault")]
    argv = [
        "withdraw",
        "--effective-before",
        "2024-01-01",
        *path_args,
        str(tmp_path / "release"),
    ]
    original_publish = Table.publish

    def fail_on_diagnosis(table, *args, **kwargs):
        if table.location.path.endswith("diagnosis"):
            raise OSError("The job was killed.")
        return original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Table, "publish", fail_on_diagnosis)
        main(argv)
    assert main(argv) == DONE
    expected_rows = [
        row for row in original_rows if row["patid"] not in withdrawn_patids
    ]
    assert_same_rows(read_table(tmp_path / "release/diagnosis"), expected_rows)
    assert len(expected_rows) < len(original_rows)
    assert read_table(tmp_path / "vault/patient_crosswalk") == crosswalk
