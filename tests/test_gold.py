"""Gold jobs against DuckDB statements of the same results."""

import pytest

from reelbase.plans import gold, gold_sql
from tests.helpers import assert_same

ORDERED = {
    "highest_revenue", "highest_budget", "highest_profit", "lowest_profit", "highest_roi",
    "lowest_roi", "most_voted", "highest_rated", "lowest_rated", "most_popular",
    "profit_top_ten", "search_genres_actor", "search_actor_director", "title_search",
    "actor_filmography", "collection_value_counts", "genre_combo_counts", "genre_counts",
    "spoken_language_combo_counts", "country_combo_counts", "company_combo_counts",
    "original_language_counts",
    "spoken_language_counts", "country_counts", "company_counts", "franchise_leaderboard",
    "director_leaderboard", "roi_by_primary_genre", "yearly_revenue", "revenue_box_stats",
    "director_total_revenue", "director_mean_revenue", "company_leaderboard",
    "actor_director_pairs", "genre_pair_counts", "genre_year_revenue", "country_year_counts",
    "franchise_timeline", "top_movies_per_genre", "decade_genre_share",
    "runtime_rating_buckets", "language_summary", "director_career", "actor_leaderboard",
}
UNORDERED = {"below_revenue_multiple", "chart_frame", "budget_revenue_points",
             "rating_popularity_points", "guide_line_extent", "revenue_budget_fit"}


@pytest.mark.parametrize("name", sorted(ORDERED | UNORDERED))
def test_gold_matches_sql(spark, sf01, name):
    sql = getattr(gold_sql, name.upper() + "_SQL")
    job = getattr(gold, name)
    # Sums of doubles can differ in the last digits between engines, which may
    # reorder exact ties in money sorts; order is asserted where keys are exact.
    ordered = name in ORDERED and name not in {"actor_leaderboard", "company_leaderboard",
                                               "franchise_leaderboard", "director_leaderboard",
                                               "director_mean_revenue", "roi_by_primary_genre"}
    assert_same(job(spark, sf01), sql, sf01, ordered=ordered)


@pytest.mark.parametrize("name", ["highest_roi", "franchise_leaderboard", "genre_counts",
                                  "revenue_box_stats", "top_movies_per_genre"])
def test_gold_on_odd_rows(spark, odd, name):
    assert_same(getattr(gold, name)(spark, odd), getattr(gold_sql, name.upper() + "_SQL"), odd)


def test_franchise_comparison_median_is_a_member(spark, sf01):
    from reelbase.plans.silver import kpi
    from pyspark.sql import functions as F
    got = {r["is_franchise"]: r for r in gold.franchise_comparison(spark, sf01).collect()}
    k = kpi(spark, sf01)
    for flag, row in got.items():
        vals = sorted(r[0] for r in k.where(F.col("belongs_to_collection").isNotNull() == flag)
                      .where(F.col("roi").isNotNull()).select("roi").collect())
        if vals:
            mid = -(-len(vals) // 2)
            assert row["median_roi"] in vals[max(0, mid - 2):mid + 1]
    assert list(got)[0] is True or len(got) == 1


def test_approx_roi_quantiles_within_one_percent(spark, sf01):
    import math
    from pyspark.sql import functions as F
    from reelbase.operators.profiling import distinct_tokens
    from reelbase.plans.silver import kpi
    got = gold.approx_roi_quantiles_by_genre(spark, sf01).collect()
    k = (kpi(spark, sf01).where(F.col("roi").isNotNull() & F.col("genres").isNotNull())
         .select(F.explode(distinct_tokens("genres")).alias("g"), "roi").toPandas())
    for r in got:
        vals = sorted(k[k.g == r["genre"]].roi)
        n = len(vals)
        assert n == r["n"]
        tol = max(1, math.ceil(0.01 * n))
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert r[col] in vals[lo - 1:hi]


def test_gold_over_stored_kpi_matches(spark, sf01, tmp_path):
    from reelbase.plans.silver import build_kpi, use_stored_kpi
    stored = build_kpi(spark, sf01, str(tmp_path / "kpi"))
    use_stored_kpi(spark, sf01, str(tmp_path / "kpi"))
    try:
        for name in ["highest_roi", "genre_counts", "franchise_leaderboard"]:
            assert_same(getattr(gold, name)(spark, sf01),
                        getattr(gold_sql, name.upper() + "_SQL"), sf01)
        p = gold.highest_roi(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        schema = p.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
        assert "overview" not in schema and "roi" in schema
    finally:
        use_stored_kpi(spark, sf01, None)
    assert stored.count() > 0
