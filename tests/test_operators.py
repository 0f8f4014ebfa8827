"""Smaller generic operators on hand-made rows."""

import pytest

from reelbase.operators import cleaning, nested, profiling
from reelbase.operators.checks import require_numbers, require_rows
from tests.bundles import bronze, credits, movie


def test_require_numbers_lists_all_wrong(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    require_numbers(df, "a")
    with pytest.raises(ValueError, match=r"b \(string\), c \(absent\)"):
        require_numbers(df, "a", "b", "c")


def test_require_rows(spark):
    with pytest.raises(ValueError, match="somewhere"):
        require_rows(spark.createDataFrame([], "a int"), "somewhere")


def test_text_numbers_zeros_and_unvoted_ratings(spark):
    rows = nested.movie_columns(bronze(spark, [
        ("a", movie(id=1, budget=7, revenue=0, runtime=0, release_date="2019-02-30"), None, 1),
        ("b", movie(id=2, budget=-3, vote_count=0), credits(cast=("X",)), 1),
        ("c", movie(id=3, vote_count=None), None, 1)])).collect()
    one, two, three = sorted(rows, key=lambda r: r["id"])
    assert one["budget_musd"] == 7e-6 and one["revenue_musd"] is None and one["runtime"] is None
    assert one["release_date"] is None and one["cast"] is None
    assert two["budget"] == -3.0 and two["vote_average"] is None and two["cast"] == "X"
    assert three["vote_average"] == 7.0


def test_latest_version_per_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (1, 20, "c"), (2, None, "d")],
                               "id long, fetched_at long, file_name string")
    got = {r["id"]: r["file_name"] for r in cleaning.latest_per_key(df).collect()}
    assert got == {1: "c", 2: "d"}


def test_value_counts_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), (None,), ("c",)],
                               "v string")
    got = [tuple(r) for r in profiling.value_counts(df, "v", top_n=3).collect()]
    assert got == [("a", 2), ("b", 2), (None, 2)]
    got = [tuple(r) for r in profiling.value_counts(df, "v", None, drop_nulls=True).collect()]
    assert got == [("a", 2), ("b", 2), ("c", 1)]
