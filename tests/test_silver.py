"""Silver and KPI rules: hand-written edge cases and a DuckDB statement of the rules."""

import pytest
from pyspark.sql import functions as F

from reelbase.operators.nested import credit_columns, movie_columns
from reelbase.plans import silver as S
from tests.bundles import bronze, credits, movie
from tests.helpers import assert_same


def silver_rows(spark, rows):
    return {r["id"]: r for r in S.silver_from_bronze(bronze(spark, rows)).collect()}


def test_director_rules(spark):
    cases = [
        ((("P", "Producer"),), None),
        ((("P", "Producer"), ("D1", "Director"), ("D2", "Director")), "D1"),
        ((("x", "director"),), None),
        ((("x", "Co-Director"),), None),
        ((("  ", "Director"), ("D2", "Director")), None),
    ]
    rows = [(f"f{i}", movie(id=i), credits(crew=crew), 1) for i, (crew, _) in enumerate(cases)]
    df = bronze(spark, rows).select(F.col("movie.id").alias("id"),
                                    *credit_columns(F.col("credits")))
    got = {r["id"]: r["director"] for r in df.collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_missing_and_empty_credits(spark):
    rows = [("a", movie(id=1), None, 1), ("b", movie(id=2), credits(cast=[]), 1)]
    df = bronze(spark, rows).select(F.col("movie.id").alias("id"),
                                    *credit_columns(F.col("credits")))
    got = {r["id"]: r.asDict() for r in df.collect()}
    assert got[1]["director"] is None and got[1]["cast_size"] is None
    assert got[1]["crew_size"] is None and got[1]["cast"] is None
    assert got[2]["cast"] is None and got[2]["cast_size"] == 0


def test_cast_truncated_by_position(spark):
    names = [f"N{i}" for i in range(35)]
    df = bronze(spark, [("a", movie(), credits(cast=names), 1)])
    r = df.select(*credit_columns(F.col("credits"))).first()
    assert r["cast"].split("|") == names[:30] and r["cast_size"] == 35


def test_column_rules(spark):
    rows = [
        ("a", movie(id=1, budget=0, revenue=5_000_000, release_date="2019-02-30",
                    tagline="TBD", vote_count=0, vote_average=7.0), credits(), 1),
        ("b", movie(id=2, tagline="Unknown soldier", release_date="", vote_count=None,
                    vote_average=7.0), credits(), 1),
    ]
    got = {r["id"]: r for r in movie_columns(bronze(spark, rows)).collect()}
    assert got[1]["budget_musd"] is None and got[1]["revenue_musd"] == 5.0
    assert got[1]["release_date"] is None and got[1]["tagline"] is None
    assert got[1]["vote_average"] is None
    assert got[2]["tagline"] == "Unknown soldier" and got[2]["vote_average"] == 7.0
    kpi = {r["id"]: r for r in S.kpi_from_silver(
        S.silver_from_bronze(bronze(spark, rows))).collect()}
    assert kpi[1]["profit_musd"] is None and kpi[1]["roi"] is None


def test_row_rules(spark):
    sparse = movie(id=5, genres=None, collection=None, tagline=None, overview=None, budget=0,
                   revenue=0, runtime=0, vote_count=None, vote_average=None, popularity=None,
                   release_date=None, languages=(), countries=(), companies=(),
                   poster_path=None, original_language=None)
    rows = [
        ("k1", movie(id=1, title="  "), credits(), 1),        # blank title: dropped
        ("k2", movie(id=2, title="\t"), credits(), 1),        # tab title: kept
        ("k3", movie(id=0, title="Zero"), credits(), 1),      # id 0 is valid
        ("k4", movie(id=4, status="released"), credits(), 1),  # wrong case: dropped
        ("k5", sparse, None, 1),                               # too sparse: dropped
        ("k6", movie(id=6, title="old"), credits(), 10),       # superseded by an unreleased
        ("k7", movie(id=6, title="new", status="Rumored"), credits(), 20),
        ("k8", None, None, None),                              # corrupt file
    ]
    got = silver_rows(spark, rows)
    assert sorted(got) == [0, 2]
    assert got[2]["title"] == "\t"


def test_completeness_threshold(spark):
    # Non-NULL counted columns: id, title, original_language, popularity, status,
    # cast, cast_size, director, crew_size = 9; a runtime makes it 10.
    base = dict(genres=None, collection=None, tagline=None, overview=None, budget=0, revenue=0,
                vote_count=None, vote_average=None, release_date=None, languages=(),
                countries=(), companies=(), poster_path=None)
    rows = [("nine", movie(id=9, runtime=0, **base), credits(cast=("A",)), 1),
            ("ten", movie(id=10, runtime=100, **base), credits(cast=("A",)), 1)]
    counts = {r["id"]: r["n"] for r in movie_columns(bronze(spark, rows)).select(
        "id", S.non_null_count(S.COMPLETENESS_COLUMNS).alias("n")).collect()}
    assert counts == {9: 9, 10: 10}
    assert sorted(silver_rows(spark, rows)) == [10]


def test_latest_version_wins_and_late_rows_lose(spark):
    rows = [
        ("a", movie(id=1, title="v2"), credits(), 200),
        ("b", movie(id=1, title="v1"), credits(), 100),   # landed late, older fetch
        ("c", movie(id=1, title="v0"), credits(), None),
    ]
    assert silver_rows(spark, rows)[1]["title"] == "v2"


def test_silver_matches_sql(spark, sf01):
    sp = assert_same(S.silver(spark, sf01), S.BUILD_SILVER_SQL, sf01)
    assert sp["id"].is_unique


def test_kpi_matches_sql_on_odd_rows(spark, odd):
    assert_same(S.kpi(spark, odd), S.BUILD_KPI_SQL, odd)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_same_result_with_and_without_ansi(spark, sf01, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert_same(S.kpi(spark, sf01), S.BUILD_KPI_SQL, sf01)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_quarantine_partitions_bronze(spark, sf01):
    q = S.quarantine_from_bronze(spark.read.parquet(f"{sf01}/film_bundles.parquet"))
    n_bronze = spark.read.parquet(f"{sf01}/film_bundles.parquet").count()
    n_silver = S.silver(spark, sf01).count()
    reasons = {r["reason"] for r in q.select("reason").distinct().collect()}
    assert q.count() + n_silver == n_bronze
    assert reasons <= {"corrupt", "missing_key", "superseded", "sparse", "not_released"}


def test_null_profile_and_key_profile(spark, sf01):
    prof = S.null_profile(spark, sf01).first().asDict()
    assert set(prof) == set(S.COMPLETENESS_COLUMNS)
    kp = {r["stage"]: r for r in S.key_profile(spark, sf01).collect()}
    assert kp["silver"]["n_rows"] == kp["silver"]["n_distinct_keys"]
    assert kp["bronze"]["n_rows"] >= kp["bronze"]["n_distinct_keys"]
