"""Tests that tables share one encounter shuffle and lab reports shuffle without shared columns."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chartveil.functions.pseudonyms import SecretKey
from chartveil.operators.salting import JoinKey, find_hot_keys, join_dealt
from chartveil.operators.shorthand import DictionaryEncoder
from chartveil.plans import orders
from chartveil.release.catalog import CatalogRelease
from chartveil.release.pipeline import open_release
from chartveil.sources import buckets
from chartveil.sources.extract import Extract
from chartveil.sources.locations import Location
from tests.support.releases import assert_table_matches_sql
from tests.support.results import assert_same_rows, collect_rows


@pytest.mark.parametrize(("n_planned", "n_shuffles"), [(20_000, 1), (900, 2)])
def test_bucketed_parents_are_reshuffled_only_with_too_few_buckets(
    spark, tmp_path, capsys, n_planned, n_shuffles
):
    secret_key = SecretKey(spark, "made up for the test")
    parent_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN -1 WHEN 3 THEN id % 1000 END"
    facts_df = spark.range(20_000).selectExpr(f"{parent_expr} AS parent", "id AS fact")
    parents_df = spark.range(900).selectExpr(
        "id AS parent", "nullif(id % 5, 1) AS label"
    )
    location = Location(spark, tmp_path / "it's here")
    join_key = JoinKey("parent", n_rows=n_planned)
    bucketed_parents = buckets.store_bucketed(
        location, parents_df, join_key, secret_key
    )
    joined_df = join_dealt(
        facts_df, [bucketed_parents], find_hot_keys(facts_df, "parent"), secret_key
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == n_shuffles
    assert_same_rows(joined_df, collect_rows(facts_df.join(parents_df, "parent")))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert not spark.catalog.listTables("default", "chartveil_work_*")


def test_catalog_release_does_not_reshuffle_encounters_per_table(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    original_store_trail = CatalogRelease._store_trail

    def explain_and_store(release, name, parts):
        if name == "diagnosis":
            parts[0].explain()
        return original_store_trail(release, name, parts)

    monkeypatch.setattr(CatalogRelease, "_store_trail", explain_and_store)
    monkeypatch.setattr("chartveil.session.FEWEST_ROWS_PER_PARTITION", 1)
    release = CatalogRelease(
        Extract(spark, awkward), "dealt_once", Location(spark, tmp_path)
    )
    release.run(["procedures"])
    release.run(["diagnosis"])
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_table_matches_sql(awkward, tmp_path, "diagnosis")


def test_release_succeeds_when_catalog_denies_table_creation(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_permission_denied(session):
        raise AnalysisException("Permission denied.")

    monkeypatch.setattr(buckets, "_passing_name", raise_permission_denied)
    open_release(spark, awkward, tmp_path).run(["procedures"])
    assert_table_matches_sql(awkward, tmp_path, "procedures")


def test_dictionary_encoder_encodes_repeated_values_and_is_lossless(spark):
    unit_expr = "CASE WHEN id < 10 THEN string(id) WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN 'g' END"
    df = spark.range(100).selectExpr(
        "id", f"{unit_expr} AS unit", "nullif(id % 2, 0) AS flag"
    )
    encoder = DictionaryEncoder(df, ["unit", "flag"], 100)
    encoded_df = encoder.shorten(df)
    assert encoded_df.filter(F.isnotnull("longhand")).count() == 10
    assert_same_rows(encoder.spell_out(encoded_df), collect_rows(df))
    no_repeats_encoder = DictionaryEncoder(df.filter("id < 10"), ["unit", "flag"], 10)
    assert_same_rows(
        no_repeats_encoder.spell_out(no_repeats_encoder.shorten(df)), collect_rows(df)
    )


def test_large_lab_report_shuffle_excludes_shared_columns(
    spark, awkward, tmp_path, monkeypatch
):
    shuffled_columns = set()

    def record_columns(facts_df, *args):
        shuffled_columns.update(facts_df.columns)
        return join_dealt(facts_df, *args)

    monkeypatch.setattr(orders, "join_dealt", record_columns)
    monkeypatch.setattr(orders, "MANY_REPORTS", 1)
    open_release(spark, awkward, tmp_path).run(["lab_result", "diagnosis"])
    assert "ord_num_value" in shuffled_columns and shuffled_columns.isdisjoint(
        orders.SHARED_REPORT_COLUMNS
    )
    assert_table_matches_sql(awkward, tmp_path, "lab_result")
