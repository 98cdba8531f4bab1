"""Tests that a resumed release reuses the linked encounters from the interrupted run."""

import pytest

from chartveil.release.pipeline import Release, open_release
from chartveil.sources.locations import Location, ScratchSpace
from tests.support.extracts import read_table, make_encounter, write_extract
from tests.support.releases import assert_table_matches_sql
from tests.support.results import column

TABLES = ["diagnosis", "vital"]


@pytest.fixture
def extract(tmp_path):
    return write_extract(
        tmp_path / "extract",
        patient=[{"pat_id": "a"}, {"pat_id": "b"}],
        pat_enc=[
            make_encounter(1, "a", "2020-01-01"),
            make_encounter(2, "b", "2020-01-02"),
        ],
        pat_enc_dx=[{"pat_enc_csn_id": csn, "icd9_code": f"25{csn}"} for csn in (1, 2)],
    )


@pytest.fixture
def stopped(spark, extract, tmp_path, monkeypatch):
    def fail_write(release, name, visits):
        raise OSError("The job was killed.")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Release, "_write_later", fail_write)
        open_release(spark, extract, tmp_path).run(TABLES)
    return open_release(spark, extract, tmp_path)


def test_resume_does_not_rewrite_encounters(stopped, extract, tmp_path, monkeypatch):
    written = []
    original_publishing = Location.publishing
    original_keep = ScratchSpace.keep

    def record_table_name(location, *args):
        written.append(location.path.rpartition("/")[2])
        return original_publishing(location, *args)

    def record_encounter_write(scratch, df):
        written.extend({"encounterid"}.intersection(df.columns))
        return original_keep(scratch, df)

    monkeypatch.setattr(Location, "publishing", record_table_name)
    monkeypatch.setattr(ScratchSpace, "keep", record_encounter_write)
    assert stopped.run(TABLES) == sorted(written) == TABLES
    for name in TABLES:
        assert_table_matches_sql(extract, tmp_path, name)


def test_patient_withdrawn_before_resume_is_excluded(spark, stopped, tmp_path):
    stopped.vault.withdrawn.add(spark.sql("SELECT 'a' AS pat_id"))
    stopped.run(TABLES)
    assert column(read_table(tmp_path / "release/diagnosis"), "dx") == ["252"]


def test_uninterrupted_run_cleans_up_linked_encounters(spark, extract, tmp_path):
    open_release(spark, extract, tmp_path).run(TABLES)
    assert not list(tmp_path.glob("vault/visits-*"))
