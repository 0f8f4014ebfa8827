"""Physical plans: JVM-side expressions, top-k, pruned scans, one shuffle for Silver."""

from reelbase.plans import gold, silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_is_top_k(spark, sf01):
    p = plan(gold.highest_roi(spark, sf01))
    assert "TakeOrderedAndProject" in p


def test_no_python_udf_anywhere(spark, sf01):
    for job in [gold.highest_roi, gold.genre_counts, gold.franchise_timeline,
                gold.revenue_box_stats, gold.search_genres_actor]:
        p = plan(job(spark, sf01))
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_silver_scan_is_pruned_and_has_one_shuffle(spark, sf01):
    p = plan(silver.silver(spark, sf01))
    schema = p.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "imdb_id" not in schema and "homepage" not in schema and "adult" not in schema
    assert p.count("Exchange hashpartitioning") == 1
    assert "Join" not in p


def test_rankings_shuffle_only_their_columns(spark, sf01):
    from reelbase.plans import gold
    plan = gold.highest_roi(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    picked = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "revenue_musd" in picked
    assert not any(name in picked for name in ("overview", "cast#", "production_companies"))
