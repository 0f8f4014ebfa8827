"""Properties: partition independence, idempotent cleaning, pipe-string round trips."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbase.functions.columns import join_field, split_tokens
from reelbase.plans import gold, history, silver
from tests.helpers import rows


@pytest.mark.parametrize("job", [silver.kpi, gold.genre_pair_counts, gold.top_movies_per_genre,
                                 history.bundle_version_history, gold.revenue_box_stats])
def test_results_do_not_depend_on_partitioning(spark, sf01, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ["1", "7", "32"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(repr, rows(job(spark, sf01).toPandas()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]


def test_repeated_bundles_do_not_change_silver(spark, sf01):
    once = spark.read.parquet(f"{sf01}/film_bundles.parquet")
    results = [sorted(map(repr, silver.silver_from_bronze(b).collect())) for b in (once, once.unionByName(once))]
    assert results[0] == results[1]


names = st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(
    blacklist_characters="|", blacklist_categories=("Cs",)), max_size=6)), max_size=6)


@settings(max_examples=40, deadline=None)
@given(names)
def test_join_then_split_keeps_non_null_names(spark, values):
    df = spark.createDataFrame([([{"name": v} for v in values],)], "a array<struct<name string>>")
    r = df.select(join_field("a").alias("j"), split_tokens(join_field("a")).alias("t")).first()
    kept = [v for v in values if v is not None]
    joined = "|".join(kept)
    if joined.strip(" ") == "":
        assert r["j"] is None and r["t"] == []
    else:
        assert r["j"] == joined and r["t"] == kept
