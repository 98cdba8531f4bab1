"""Tests that incremental loads diff only changed encounters and rank rows only for deletes."""

import pytest

from chartveil.plans.model import RESEARCH_TABLES
from chartveil.release import refresh
from chartveil.sources.extract import Extract
from chartveil.sources.locations import Location
from chartveil.sources.tables import KeyedTable
from tests.support.extracts import make_encounter, write_extract


def test_insert_only_load_does_not_rank_existing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        refresh, "RESEARCH_TABLES", {"diagnosis": RESEARCH_TABLES["diagnosis"]}
    )
    release = refresh.CurrentRelease(Location(spark, tmp_path))
    for batch, n_copies in enumerate([2, 5]):
        extract = write_extract(
            tmp_path / f"extract-{batch}",
            patient=[{"pat_id": "a"}],
            pat_enc=[make_encounter(1, "a", None)],
            pat_enc_dx=[{"pat_enc_csn_id": 1}] * n_copies,
        )
        with monkeypatch.context() as patch:
            patch.delattr(KeyedTable, "newest")
            release.merge(batch, Extract(spark, extract))
        assert release.read("diagnosis").count() == n_copies


def test_only_changed_encounters_are_compared_row_by_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        refresh, "RESEARCH_TABLES", {"diagnosis": RESEARCH_TABLES["diagnosis"]}
    )
    release = refresh.CurrentRelease(Location(spark, tmp_path))
    original_unequal_counts = refresh._unequal_counts
    compared_codes = []

    def spy_unequal_counts(history_df, source_dfs):
        compared_codes.extend(
            row.content.dx for df in (history_df, *source_dfs) for row in df.collect()
        )
        return original_unequal_counts(history_df, source_dfs)

    monkeypatch.setattr(refresh, "_unequal_counts", spy_unequal_counts)
    for batch, codes in enumerate([["same", "old"], ["same", "altered", "new"]], 1):
        extract = write_extract(
            tmp_path / f"extract-{batch}",
            patient=[{"pat_id": "a"}],
            pat_enc=[make_encounter(csn, "a", None) for csn in range(len(codes))],
            pat_enc_dx=[
                {"pat_enc_csn_id": csn, "icd9_code": dx} for csn, dx in enumerate(codes)
            ],
        )
        release.merge(batch, Extract(spark, extract))
    assert compared_codes == ["old", "altered"]
    assert sorted(row.dx for row in release.read("diagnosis").collect()) == sorted(
        codes
    )
    report_df = refresh._build_load_report(release, 2).drop("table_name", "last_row_id")
    assert sorted(report_df.collect()) == [(1, 2, 0, 2, 0), (2, 2, 1, 3, 0)]


@pytest.mark.parametrize("few_ids", [0, 10])
def test_computed_changes_are_independent_of_changed_group_threshold(
    spark, scratch, monkeypatch, few_ids
):
    monkeypatch.setattr(refresh, "FEW_IDS", few_ids)
    history_df = spark.sql("""
        SELECT struct(patid, code) AS content, id, deleted FROM VALUES (1, 'a', 1, false),
        (1, 'a', 2, false), (1, 'a', 2, true), (3, 'b', 3, false) AS t(patid, code, id, deleted)
    """)
    source_df = spark.sql("""
        SELECT struct(patid, code) AS content
        FROM VALUES (2, 'c'), (3, 'b'), (4, 'd'), (NULL, 'e') AS t(patid, code)
    """)
    (inserts_df,), (deletes_df,) = refresh._compute_changes(
        history_df, [source_df], "id", scratch.keep
    )
    assert sorted(row.content.code for row in inserts_df.collect()) == ["c", "d", "e"]
    assert [row.id for row in deletes_df.collect()] == [1]
