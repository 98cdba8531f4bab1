"""Test that row-level comparison runs only for encounters modified between two releases."""

from chartveil.quality import comparison


def test_only_modified_encounters_are_compared_row_by_row(spark, scratch):
    earlier = [(1, "a", None), (1, "b", None), (2, "c", None), (2, "d", None)]
    later = [(1, "a", None), (1, "b", None), (3, "e", None), (3, "f", None)]
    earlier += [(None, "g", None), (None, "h", None), (None, "h", None)]
    later += [(None, None, "g"), (None, "h", None), (None, "h", None)]
    combined_df = spark.createDataFrame(
        [(7, *row, rows is later) for rows in (earlier, later) for row in rows],
        "patid long, encounterid long, code string, unit string, is_later boolean",
    )
    counts_df = comparison._count_matching_rows(
        combined_df, combined_df.columns[:-1], scratch.keep
    ).fillna(0)
    assert sorted(counts_df.select("encounterid", "before", "after").collect()) == [
        *((0, 0, 1), (0, 1, 0), (0, 2, 2)),
        *((1, 2, 2), (2, 2, 0), (3, 0, 2)),
    ]
