"""Test that a catalog table backfill diffs rows only when IDs can't identify the missing ones."""

import pytest

from chartveil.release.catalog import CatalogTable
from chartveil.sources.locations import Location


@pytest.mark.parametrize(
    ("inserted", "n_comparisons"), [("id < 6", 0), ("id IN (2, 7)", 1)]
)
def test_backfill_compares_rows_only_when_ids_have_gaps(
    spark, tmp_path, monkeypatch, inserted, n_comparisons
):
    df, calls = spark.range(10), []
    except_all = type(df).exceptAll

    def spy_except_all(left, right):
        calls.append(left)
        return except_all(left, right)

    monkeypatch.setattr(type(df), "exceptAll", spy_except_all)
    table = CatalogTable(
        f"filled_{n_comparisons}", Location(spark, tmp_path), {"id": "bigint"}
    )
    table.create()
    table.insert(df.filter(inserted))
    table.fill_up(df, "id")
    assert (
        sorted(table.read().collect()) == df.collect() and len(calls) == n_comparisons
    )
