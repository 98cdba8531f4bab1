"""Tests that the duplicate ID check scales its task count with the number of IDs in an extract."""

import re

import pytest

from chartveil.errors import ExtractError
from chartveil.sources.extract import Extract


@pytest.mark.parametrize(("n_ids", "n_tasks"), [(1000, 10), (3000, 30)])
def test_duplicate_check_limits_ids_per_task(
    spark, empty, monkeypatch, capsys, n_ids, n_tasks
):
    ids_df = spark.range(n_ids).selectExpr("greatest(id, 2) AS pat_enc_csn_id")
    original_count = type(ids_df).count

    def explain_and_count(df):
        df.groupBy().count().explain()
        return original_count(df)

    monkeypatch.setattr(type(ids_df), "count", explain_and_count)
    monkeypatch.setattr("chartveil.session.ROWS_PER_PARTITION", 100)
    with pytest.raises(ExtractError, match="repeats in 2 row"):
        Extract(spark, empty).replacing(pat_enc=ids_df).check_ids(["pat_enc"])
    _, pre_shuffle_plan = re.split(
        rf"hashpartitioning\(id#\w+, {n_tasks}\)", capsys.readouterr().out
    )
    assert "Aggregate" not in pre_shuffle_plan
