"""Test that the date audit shuffles individual dates only for patients with mismatched rows."""

from pyspark.sql import functions as F

from chartveil.plans import orders
from chartveil.quality import date_audit
from chartveil.release.pipeline import open_release
from chartveil.sources import stores
from chartveil.sources.extract import Extract
from tests.support.extracts import parse_timestamp, write_extract
from tests.support.results import assert_same_rows, collect_rows


def test_audits_individual_dates_only_for_mismatched_patients(
    spark, tmp_path, monkeypatch
):
    patients = [
        {"pat_id": pat_id, "death_date": parse_timestamp("2020-01-01")}
        for pat_id in "abc"
    ]
    release = open_release(
        spark, write_extract(tmp_path / "extract", patient=patients), tmp_path
    )
    leaked_date = F.expr("if(pat_id = 'a', TIMESTAMP_NTZ '2020-01-01', death_date)")
    leaky_df = release.load("death").select("patid", leaked_date.alias("death_date"))
    original_judge = date_audit._judge
    input_counts = []

    def spy_judge(released_df, source_df):
        input_counts.append((released_df.count(), source_df.count()))
        return original_judge(released_df, source_df)

    monkeypatch.setattr(date_audit, "_judge", spy_judge)
    audit = date_audit.audit_date_shifts(
        {"death": leaky_df}, release.extract, release.vault.read()
    )
    assert audit.collect() == [("death", "death_date", 3, 2, 1, 0, 1, 0)]
    assert input_counts == [(1, 1)]


def test_lab_reports_join_small_code_mapping_after_shuffle(spark, awkward, monkeypatch):
    extract = Extract(spark, awkward)
    join_dealt = orders.join_dealt
    has_loinc_per_call = []
    id_exprs = (
        "pat_enc_csn_id",
        "pat_enc_csn_id AS encounterid",
        "1 AS patid",
        "-1 AS date_shift",
    )
    encounters = extract.table("pat_enc").selectExpr(*id_exprs)

    def spy_join(reports, *args):
        has_loinc_per_call.append("loinc_name" in reports.columns)
        return join_dealt(reports, *args)

    monkeypatch.setattr(orders, "join_dealt", spy_join)
    small_mapping_result = collect_rows(orders.lab_reports(extract, encounters))
    monkeypatch.setattr(stores, "SMALL_BYTES", 0)
    assert_same_rows(orders.lab_reports(extract, encounters), small_mapping_result)
    assert small_mapping_result and has_loinc_per_call == [False, True]
