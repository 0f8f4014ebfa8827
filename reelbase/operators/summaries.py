"""Group summaries and chart tables over the KPI table.

All aggregates are Spark built-ins, partially aggregated before the shuffle,
so a group holding a large share of the rows (one collection, one prolific
director, the stand-alone movies) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbase.operators.profiling import distinct_tokens
from reelbase.operators.quantiles import exact_quantiles
from reelbase.session import cut_lineage


def sum_or_zero(c: str) -> Column:
    """Sum skipping NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def franchise_comparison(kpi: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Franchise against stand-alone movies; franchise row first.

    ``median_roi`` is an approximate median (an actual ROI value whose rank
    is within ``1/accuracy`` of the middle); the rest is exact.
    """
    return (kpi.groupBy(F.col("belongs_to_collection").isNotNull().alias("is_franchise"))
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.avg("revenue_musd").alias("mean_revenue_musd"),
                 F.percentile_approx("roi", 0.5, accuracy).alias("median_roi"),
                 F.avg("budget_musd").alias("mean_budget_musd"),
                 F.avg("popularity").alias("mean_popularity"),
                 F.avg("vote_average").alias("mean_rating"))
            .orderBy(F.col("is_franchise").desc()))


def franchise_leaderboard(kpi: DataFrame, min_movies: int = 2) -> DataFrame:
    """Collections with at least ``min_movies`` movies by total revenue."""
    return (kpi.where(F.col("belongs_to_collection").isNotNull())
            .groupBy("belongs_to_collection")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.sum("budget_musd").alias("total_budget_musd"),
                 F.avg("budget_musd").alias("mean_budget_musd"),
                 F.sum("revenue_musd").alias("total_revenue_musd"),
                 F.avg("revenue_musd").alias("mean_revenue_musd"),
                 F.avg("vote_average").alias("mean_rating"))
            .where(F.col("n_movies") >= min_movies)
            .orderBy(F.col("total_revenue_musd").desc_nulls_last(),
                     F.col("belongs_to_collection").asc()))


def director_leaderboard(kpi: DataFrame, min_movies: int = 2) -> DataFrame:
    """Directors with at least ``min_movies`` movies by total revenue."""
    return (kpi.where(F.col("director").isNotNull())
            .groupBy("director")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.sum("revenue_musd").alias("total_revenue_musd"),
                 F.avg("roi").alias("mean_roi"),
                 F.avg("vote_average").alias("mean_rating"))
            .where(F.col("n_movies") >= min_movies)
            .orderBy(F.col("total_revenue_musd").desc_nulls_last(), F.col("director").asc()))


def roi_by_primary_genre(kpi: DataFrame) -> DataFrame:
    """Mean ROI by first-listed genre, ascending."""
    return (kpi.where(F.col("roi").isNotNull() & F.col("genres").isNotNull())
            .groupBy(F.substring_index("genres", "|", 1).alias("primary_genre"))
            .agg(F.avg("roi").alias("mean_roi"))
            .orderBy(F.col("mean_roi").asc(), F.col("primary_genre").asc()))


def yearly_revenue(kpi: DataFrame) -> DataFrame:
    """Total revenue per release year (0 when all unknown), by year."""
    return (kpi.where(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").alias("year"))
            .agg(sum_or_zero("revenue_musd").alias("total_revenue_musd"))
            .orderBy("year"))


def revenue_box_stats(kpi: DataFrame) -> DataFrame:
    """Box-plot statistics of revenue for franchise and stand-alone movies.

    Quartiles interpolate between order statistics; whiskers are the
    furthest values within 1.5 IQR of the box; outliers lie beyond them.
    """
    # Read by the quartile and the whisker passes: materialise the two columns once.
    flagged = cut_lineage(
        kpi.select(F.col("belongs_to_collection").isNotNull().alias("is_franchise"),
                   "revenue_musd").where(F.col("revenue_musd").isNotNull()))
    quart = exact_quantiles(flagged, "is_franchise", "revenue_musd", [0.25, 0.5, 0.75])
    quart = quart.select("is_franchise", "n", F.col("q0").alias("q1"),
                         F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("is_franchise", (F.col("q1") - 1.5 * iqr).alias("_lo_fence"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi_fence"))
    # The flag has at most two values, so the fence table is broadcast.
    # Values below the lower whisker are exactly those below the lower fence
    # (and likewise above), so whiskers and outliers come from one pass.
    x = F.col("revenue_musd")
    beyond = (flagged.join(F.broadcast(fences), "is_franchise")
              .groupBy("is_franchise")
              .agg(F.min(F.when(x >= F.col("_lo_fence"), x)).alias("whisker_low"),
                   F.max(F.when(x <= F.col("_hi_fence"), x)).alias("whisker_high"),
                   F.count_if((x < F.col("_lo_fence")) | (x > F.col("_hi_fence")))
                   .alias("n_outliers")))
    return (quart.join(beyond, "is_franchise")
            .select("is_franchise", "n", "q1", "median", "q3", "whisker_low",
                    "whisker_high", "n_outliers")
            .orderBy(F.col("is_franchise").desc()))


def director_total_revenue(kpi: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` directors with the highest total revenue (0 when unknown)."""
    return (kpi.where(F.col("director").isNotNull())
            .groupBy("director").agg(sum_or_zero("revenue_musd").alias("total_revenue_musd"))
            .orderBy(F.col("total_revenue_musd").desc(), F.col("director").asc())
            .limit(n))


def director_mean_revenue(kpi: DataFrame) -> DataFrame:
    """Mean revenue of every director, lowest first, unknown last."""
    return (kpi.where(F.col("director").isNotNull())
            .groupBy("director").agg(F.avg("revenue_musd").alias("mean_revenue_musd"))
            .orderBy(F.col("mean_revenue_musd").asc_nulls_last(), F.col("director").asc()))


def guide_line_extent(kpi: DataFrame, multiple: float = 5.0, pad: int = 499) -> DataFrame:
    """End points of the ``multiple`` x budget guide line of the budget chart."""
    mx = F.max("budget_musd")
    whole = F.when(mx >= 0, F.floor(mx)).otherwise(F.ceil(mx))  # toward zero
    x_end = whole.cast("double") + pad
    return kpi.agg(mx.alias("max_budget_musd"),
                   F.lit(0.0).alias("x_start"), F.lit(0.0).alias("y_start"),
                   x_end.alias("x_end"), (x_end * multiple).alias("y_end"))


def chart_frame(kpi: DataFrame) -> DataFrame:
    """The eleven KPI columns every chart draws on, keyed by id; no collect."""
    return kpi.select("id", "title", "release_date", "budget_musd", "revenue_musd", "roi",
                      "profit_musd", "popularity", "vote_average", "genres",
                      "belongs_to_collection", "director")


def budget_revenue_points(kpi: DataFrame, multiple: float = 5.0) -> DataFrame:
    """Budget against revenue with the guide value; rows missing a coordinate dropped."""
    return (kpi.where(F.col("budget_musd").isNotNull() & F.col("revenue_musd").isNotNull())
            .select("id", "title", "budget_musd", "revenue_musd",
                    (F.lit(multiple) * F.col("budget_musd")).alias("guide_revenue_musd")))


def rating_popularity_points(kpi: DataFrame, scale: float = 0.15) -> DataFrame:
    """Rating against popularity with bubble size from revenue."""
    return (kpi.where(F.col("vote_average").isNotNull() & F.col("popularity").isNotNull())
            .select("id", "title", "vote_average", "popularity", "revenue_musd",
                    (F.lit(scale) * F.col("revenue_musd")).alias("bubble_size")))


def token_leaderboard(kpi: DataFrame, col: str, out_col: str, min_movies: int = 1,
                      with_roi: bool = False, with_rating: bool = False) -> DataFrame:
    """Per distinct non-empty token of a pipe-string column: movies and revenue.

    A token repeated within one movie counts once for it.
    """
    aggs = [F.count(F.lit(1)).alias("n_movies"),
            F.sum("revenue_musd").alias("total_revenue_musd")]
    if with_roi:
        aggs.append(F.avg("roi").alias("mean_roi"))
    if with_rating:
        aggs.append(F.avg("vote_average").alias("mean_rating"))
    return (kpi.select(F.explode(distinct_tokens(col, non_empty=True)).alias(out_col),
                       "revenue_musd", "roi", "vote_average")
            .groupBy(out_col).agg(*aggs)
            .where(F.col("n_movies") >= min_movies)
            .orderBy(F.col("total_revenue_musd").desc_nulls_last(), F.col(out_col).asc()))


def actor_director_pairs(kpi: DataFrame, min_movies: int = 2) -> DataFrame:
    """Repeated actor-director collaborations with their year range."""
    return (kpi.where(F.col("director").isNotNull() & F.col("cast").isNotNull())
            .select(F.explode(distinct_tokens("cast", non_empty=True)).alias("actor"),
                    "director", F.year("release_date").alias("_y"))
            .groupBy("actor", "director")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.min("_y").alias("first_year"),
                 F.max("_y").alias("last_year"))
            .where(F.col("n_movies") >= min_movies)
            .orderBy(F.col("n_movies").desc(), "actor", "director"))


def genre_pair_counts(silver: DataFrame) -> DataFrame:
    """Movies per unordered pair of distinct genres listed together.

    Pairs are formed inside one movie's own genre list, which is short, so
    no pair expansion across movies happens.
    """
    toks = distinct_tokens("genres")
    pairs = F.flatten(F.transform(
        toks, lambda a: F.transform(F.filter(toks, lambda b: a < b),
                                    lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (silver.where(F.col("genres").isNotNull())
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("n_movies"))
            .orderBy(F.col("n_movies").desc(), "genre_a", "genre_b"))


def genre_year_revenue(kpi: DataFrame) -> DataFrame:
    """Movies, revenue and mean ROI per release year and genre."""
    return (kpi.where(F.col("release_date").isNotNull() & F.col("genres").isNotNull())
            .select(F.year("release_date").alias("year"),
                    F.explode(distinct_tokens("genres")).alias("genre"), "revenue_musd", "roi")
            .groupBy("year", "genre")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 sum_or_zero("revenue_musd").alias("total_revenue_musd"),
                 F.avg("roi").alias("mean_roi"))
            .orderBy("year", "genre"))


def country_year_counts(silver: DataFrame) -> DataFrame:
    """Movies per production country and release year."""
    return (silver.where(F.col("release_date").isNotNull()
                         & F.col("production_countries").isNotNull())
            .select(F.explode(distinct_tokens("production_countries")).alias("country"),
                    F.year("release_date").alias("year"))
            .groupBy("country", "year").agg(F.count(F.lit(1)).alias("n_movies"))
            .orderBy("country", "year"))


def franchise_timeline(kpi: DataFrame) -> DataFrame:
    """Span, output and top-grossing title of each collection."""
    best = F.max_by(F.when(F.col("revenue_musd").isNotNull(), F.col("title")),
                    F.when(F.col("revenue_musd").isNotNull(),
                           F.struct(F.col("revenue_musd"), -F.col("id"))))
    return (kpi.where(F.col("belongs_to_collection").isNotNull())
            .groupBy("belongs_to_collection")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.min("release_date").alias("first_release"),
                 F.max("release_date").alias("last_release"),
                 F.sum("revenue_musd").alias("total_revenue_musd"),
                 best.alias("best_title"))
            .select("belongs_to_collection", "n_movies", "first_release", "last_release",
                    (F.year("last_release") - F.year("first_release")).alias("span_years"),
                    "total_revenue_musd", "best_title")
            .orderBy(F.col("n_movies").desc(), "belongs_to_collection"))


def decade_genre_share(silver: DataFrame) -> DataFrame:
    """Share of each genre among the movies of each release decade."""
    # Read by both counts below: materialise the two narrow columns once.
    dated = cut_lineage(silver.where(F.col("release_date").isNotNull()).select(
        (F.year("release_date") - F.year("release_date") % 10).alias("decade"), "genres"))
    per_decade = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("n_decade"))
    per_genre = (dated.select("decade", F.explode(distinct_tokens("genres")).alias("genre"))
                 .groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("n_movies")))
    return (per_genre.join(per_decade, "decade")
            .select("decade", "genre", "n_movies",
                    (F.col("n_movies") / F.col("n_decade")).alias("share"))
            .orderBy("decade", F.col("share").desc(), "genre"))


def runtime_rating_buckets(kpi: DataFrame, width: int = 15) -> DataFrame:
    """Mean rating and revenue per runtime band of ``width`` minutes."""
    return (kpi.where(F.col("runtime").isNotNull())
            .groupBy((F.floor(F.col("runtime") / width) * width).cast("int").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.avg("vote_average").alias("mean_rating"),
                 F.avg("revenue_musd").alias("mean_revenue_musd"))
            .orderBy("bucket_start"))


def language_summary(kpi: DataFrame) -> DataFrame:
    """Movies, ratings and return by original language (NULL is a group)."""
    return (kpi.groupBy("original_language")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.count("roi").alias("n_with_roi"),
                 F.avg("roi").alias("mean_roi"),
                 F.avg("vote_average").alias("mean_rating"),
                 sum_or_zero("revenue_musd").alias("total_revenue_musd"))
            .orderBy(F.col("n_movies").desc(), F.col("original_language").asc_nulls_last()))


def director_career(kpi: DataFrame, min_votes: int = 10) -> DataFrame:
    """Career span and best-rated qualifying movie of every director."""
    qualifies = (F.col("vote_count") >= min_votes) & F.col("vote_average").isNotNull()
    best = F.max_by(F.when(qualifies, F.struct("title", "vote_average")),
                    F.when(qualifies, F.struct(F.col("vote_average"), -F.col("id"))))
    return (kpi.where(F.col("director").isNotNull())
            .groupBy("director")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.min(F.year("release_date")).alias("first_year"),
                 F.max(F.year("release_date")).alias("last_year"),
                 best.alias("_best"))
            .select("director", "n_movies", "first_year", "last_year",
                    F.col("_best.title").alias("best_title"),
                    F.col("_best.vote_average").alias("best_rating"))
            .orderBy("director"))


def approx_quantiles_by_token(kpi: DataFrame, col: str, value: str, out_col: str,
                              probs=(0.1, 0.5, 0.9), accuracy: int = 1_000) -> DataFrame:
    """Approximate quantiles of ``value`` per distinct token (sketch per group)."""
    names = [f"p{int(round(p * 100))}" for p in probs]
    return (kpi.where(F.col(value).isNotNull() & F.col(col).isNotNull())
            .select(F.explode(distinct_tokens(col)).alias(out_col), value)
            .groupBy(out_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(value, list(probs), accuracy).alias("_q"))
            .select(out_col, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
            .orderBy(out_col))


def log_log_fit(kpi: DataFrame, x: str = "budget_musd", y: str = "revenue_musd") -> DataFrame:
    """Least-squares line of ln(y) on ln(x) over rows with both positive."""
    pos = kpi.where((F.col(x) > 0) & (F.col(y) > 0)).select(
        F.ln(x).alias("lx"), F.ln(y).alias("ly"))
    n = F.count(F.lit(1))
    sxx = F.var_pop("lx")
    ok = (n >= 2) & (sxx > 0)
    r2 = F.regr_r2("ly", "lx")
    return pos.agg(n.alias("n"),
                   F.when(ok, F.regr_slope("ly", "lx")).alias("slope"),
                   F.when(ok, F.regr_intercept("ly", "lx")).alias("intercept"),
                   F.when(ok, r2).alias("r2"))
