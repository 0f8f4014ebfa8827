"""Gold results: rankings, searches, leaderboards and chart tables.

Every job reads the stored Bronze table, derives the KPI table lazily and
answers one question. Catalyst prunes each job's scan to the nested fields it
needs. Search terms and thresholds are parameters with the report's
defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators import ranking, search, summaries
from reelbase.operators.history import sequence
from reelbase.operators.profiling import distinct_tokens, token_counts, value_counts
from reelbase.plans.silver import kpi, silver

# --- rankings -------------------------------------------------------------

# Preset rankings of the KPI table:
# name -> (metric, descending?, n, filter column and minimum, extra columns, CSV folder)
RANKING_PRESETS = {
    "highest_revenue": ("revenue_musd", True, 20, None, ["budget_musd", "profit_musd"],
                        "top_revenue"),
    "highest_budget": ("budget_musd", True, 20, None, ["revenue_musd", "profit_musd"],
                       "top_budget"),
    "highest_profit": ("profit_musd", True, 3, None, ["revenue_musd", "budget_musd"],
                       "top_profit"),
    "lowest_profit": ("profit_musd", False, 1, None, ["revenue_musd", "budget_musd"],
                      "low_profit"),
    "highest_roi": ("roi", True, 3, ("budget_musd", 10),
                    ["revenue_musd", "budget_musd", "profit_musd"], "top_roi"),
    "lowest_roi": ("roi", False, 1, ("budget_musd", 10),
                   ["revenue_musd", "budget_musd", "profit_musd"], "low_roi"),
    "most_voted": ("vote_count", True, 5, None, ["vote_average"], "votes"),
    "highest_rated": ("vote_average", True, 10, ("vote_count", 10), ["vote_count"],
                      "Rates/top_rates"),
    "lowest_rated": ("vote_average", False, 1, ("vote_count", 10), ["vote_count"],
                     "Rates/least_rated_movie"),
    "most_popular": ("popularity", True, 5, None, ["vote_average", "vote_count"],
                     "popularity"),
}


def preset_ranking(kpi_df: DataFrame, name: str) -> DataFrame:
    """One preset ranking: title, the metric, then the preset's extra columns."""
    metric, desc, n, floor, extra, _ = RANKING_PRESETS[name]
    known = kpi_df.where(F.col(metric).isNotNull())
    eligible = known.where(F.col(floor[0]) >= floor[1]) if floor else known
    best = ranking.leading_rows(eligible, F.desc(metric) if desc else F.asc(metric), n)
    return best.select("title", metric, *extra)


def highest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-grossing movies with budget and profit."""
    return preset_ranking(kpi(spark, data_dir), "highest_revenue")


def highest_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most expensive movies with revenue and profit."""
    return preset_ranking(kpi(spark, data_dir), "highest_budget")


def highest_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 most profitable movies."""
    return preset_ranking(kpi(spark, data_dir), "highest_profit")


def lowest_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie with the largest loss."""
    return preset_ranking(kpi(spark, data_dir), "lowest_profit")


def highest_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 best returns among budgets of at least 10 million."""
    return preset_ranking(kpi(spark, data_dir), "highest_roi")


def lowest_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst return among budgets of at least 10 million."""
    return preset_ranking(kpi(spark, data_dir), "lowest_roi")


def most_voted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most voted movies with their rating."""
    return preset_ranking(kpi(spark, data_dir), "most_voted")


def highest_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best-rated movies with at least 10 votes."""
    return preset_ranking(kpi(spark, data_dir), "highest_rated")


def lowest_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst-rated movie with at least 10 votes."""
    return preset_ranking(kpi(spark, data_dir), "lowest_rated")


def most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most popular movies with rating and votes."""
    return preset_ranking(kpi(spark, data_dir), "most_popular")


def profit_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most profitable movies for the profit bar chart."""
    profitable = kpi(spark, data_dir).where(F.col("profit_musd").isNotNull())
    return ranking.leading_rows(profitable, F.desc("profit_musd"), 10).select("title", "profit_musd")


# --- searches -------------------------------------------------------------

def search_genres_actor(spark: SparkSession, data_dir: str,
                        genres=("Science Fiction", "Action"), actor: str = "Rowan Vale",
                        min_votes: int | None = None) -> DataFrame:
    """Movies with all ``genres`` and ``actor`` in the cast, best rated first."""
    return search.search_genres_actor(kpi(spark, data_dir), genres, actor, min_votes)


def search_actor_director(spark: SparkSession, data_dir: str, actor: str = "Ines Marlowe",
                          director_text: str = "Tobias Wrenfield") -> DataFrame:
    """Movies with ``actor`` whose director contains ``director_text``, shortest first."""
    return search.search_actor_director(kpi(spark, data_dir), actor, director_text)


def title_search(spark: SparkSession, data_dir: str, text: str = "lantern") -> DataFrame:
    """Movies whose title contains ``text``, ignoring case."""
    return search.title_search(kpi(spark, data_dir), text)


def actor_filmography(spark: SparkSession, data_dir: str, actor: str = "Rowan Vale") -> DataFrame:
    """Movies in which ``actor`` is among the top cast names."""
    return search.actor_filmography(kpi(spark, data_dir), actor)


def below_revenue_multiple(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Movies whose revenue stays below ``k`` times their budget."""
    return search.below_multiple(kpi(spark, data_dir), k)


# --- counts ---------------------------------------------------------------

def collection_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent collections of Silver, stand-alone (NULL) included."""
    return value_counts(silver(spark, data_dir), "belongs_to_collection", 20)


def genre_combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent exact genre lists of Silver."""
    return value_counts(silver(spark, data_dir), "genres", 20)


def spoken_language_combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent whole spoken language lists of Silver, NULL included."""
    return value_counts(silver(spark, data_dir), "spoken_languages", 20)


def country_combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent whole production country lists of Silver, NULL included."""
    return value_counts(silver(spark, data_dir), "production_countries", 20)


def company_combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent whole production company lists of Silver, NULL included."""
    return value_counts(silver(spark, data_dir), "production_companies", 20)


def original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent original languages of Silver, NULL included."""
    return value_counts(silver(spark, data_dir), "original_language", 20)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each genre across Silver movies."""
    return token_counts(silver(spark, data_dir), "genres", "genre")


def spoken_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each spoken language (English name) across Silver movies."""
    return token_counts(silver(spark, data_dir), "spoken_languages", "language")


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each production country across Silver movies."""
    return token_counts(silver(spark, data_dir), "production_countries", "country")


def company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each production company across Silver movies."""
    return token_counts(silver(spark, data_dir), "production_companies", "company")


# --- summaries ------------------------------------------------------------

def franchise_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Franchise against stand-alone movies."""
    return summaries.franchise_comparison(kpi(spark, data_dir))


def franchise_leaderboard(spark: SparkSession, data_dir: str, min_movies: int = 2) -> DataFrame:
    """Collections with at least ``min_movies`` movies by total revenue."""
    return summaries.franchise_leaderboard(kpi(spark, data_dir), min_movies)


def director_leaderboard(spark: SparkSession, data_dir: str, min_movies: int = 2) -> DataFrame:
    """Directors with at least ``min_movies`` movies by total revenue."""
    return summaries.director_leaderboard(kpi(spark, data_dir), min_movies)


def roi_by_primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROI by first-listed genre."""
    return summaries.roi_by_primary_genre(kpi(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per release year."""
    return summaries.yearly_revenue(kpi(spark, data_dir))


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of revenue for franchise and stand-alone movies."""
    return summaries.revenue_box_stats(kpi(spark, data_dir))


def director_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directors with the highest total revenue."""
    return summaries.director_total_revenue(kpi(spark, data_dir))


def director_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue of every director, lowest first."""
    return summaries.director_mean_revenue(kpi(spark, data_dir))


def guide_line_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """End points of the five-times-budget guide line."""
    return summaries.guide_line_extent(kpi(spark, data_dir))


def chart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven chart columns of every KPI movie."""
    return summaries.chart_frame(kpi(spark, data_dir))


def budget_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget against revenue with the guide value."""
    return summaries.budget_revenue_points(kpi(spark, data_dir))


def rating_popularity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating against popularity with revenue bubbles."""
    return summaries.rating_popularity_points(kpi(spark, data_dir))


def actor_leaderboard(spark: SparkSession, data_dir: str, min_movies: int = 3) -> DataFrame:
    """Actors by total revenue of their Silver movies."""
    return summaries.token_leaderboard(kpi(spark, data_dir), "cast", "actor", min_movies,
                                       with_rating=True)


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production companies by total revenue of their Silver movies."""
    k = kpi(spark, data_dir).where(F.col("production_companies").isNotNull())
    return summaries.token_leaderboard(k, "production_companies", "company", 1, with_roi=True)


def actor_director_pairs(spark: SparkSession, data_dir: str, min_movies: int = 2) -> DataFrame:
    """Repeated actor-director collaborations."""
    return summaries.actor_director_pairs(kpi(spark, data_dir), min_movies)


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per pair of genres listed together."""
    return summaries.genre_pair_counts(silver(spark, data_dir))


def genre_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, revenue and ROI per genre and year."""
    return summaries.genre_year_revenue(kpi(spark, data_dir))


def country_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per production country and year."""
    return summaries.country_year_counts(silver(spark, data_dir))


def franchise_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and output of each collection."""
    return summaries.franchise_timeline(kpi(spark, data_dir))


def collection_member_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years between consecutive releases of each collection, which show the dormant ones."""
    dated = (silver(spark, data_dir).select("belongs_to_collection", "id", "release_date")
             .where(F.col("belongs_to_collection").isNotNull() & F.col("release_date").isNotNull()))
    pairs = sequence(dated, "belongs_to_collection", ["release_date", "id"], ["id", "release_date"])
    return pairs.where(F.col("next_id").isNotNull()).select(
        "belongs_to_collection", F.col("next_id").alias("id"), F.col("next_release_date").alias("release_date"),
        F.col("id").alias("previous_id"), F.col("release_date").alias("previous_release_date"),
        (F.year("next_release_date") - F.year("release_date")).alias("gap_years"))


def top_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue movies of each genre."""
    movies = (kpi(spark, data_dir)
              .where(F.col("revenue_musd").isNotNull() & F.col("genres").isNotNull())
              .select(F.explode(distinct_tokens("genres")).alias("genre"),
                      "id", "title", "revenue_musd"))
    top = ranking.top_n_per_group(movies, "genre",
                                  [F.col("revenue_musd").desc(), F.col("id").asc()], n)
    return top.select("genre", "rank", "id", "title", "revenue_musd").orderBy("genre", "rank")


def decade_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each genre among each decade's movies."""
    return summaries.decade_genre_share(silver(spark, data_dir))


def runtime_rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and revenue per 15-minute runtime band."""
    return summaries.runtime_rating_buckets(kpi(spark, data_dir))


def language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, ratings and return by original language."""
    return summaries.language_summary(kpi(spark, data_dir))


def director_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career span and best-rated movie of every director."""
    return summaries.director_career(kpi(spark, data_dir))


def approx_roi_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th ROI percentiles per genre."""
    return summaries.approx_quantiles_by_token(kpi(spark, data_dir), "genres", "roi", "genre")


def revenue_budget_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log least-squares fit of revenue against budget."""
    return summaries.log_log_fit(kpi(spark, data_dir))


# --- export ---------------------------------------------------------------

def export_rankings_to(spark: SparkSession, kpi_df: DataFrame, root: str) -> DataFrame:
    """Write the ten preset rankings as CSV folders under ``root``.

    Returns one row per folder: its path relative to ``root`` and the number
    of data rows read back from it.
    """
    from reelbase.sources.sinks import read_csv, write_csv
    counts = []
    for name, preset in RANKING_PRESETS.items():
        rel = preset[-1]
        write_csv(preset_ranking(kpi_df, name), f"{root.rstrip('/')}/{rel}")
        counts.append(read_csv(spark, f"{root.rstrip('/')}/{rel}")
                      .agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(rel).alias("path"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_rankings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the KPI table once, then export the ten rankings from it.

    Everything goes under ``root``, by default a fresh folder; running again
    over the same root replaces the files.
    """
    from reelbase.plans.silver import build_kpi
    from reelbase.session import work_dir
    root = root or work_dir(spark, "rankings")
    stored = build_kpi(spark, data_dir, f"{root}/kpi")
    return export_rankings_to(spark, stored, f"{root}/csv")


def similar_movies_of(silver_df: DataFrame, k: int = 5,
                      max_light_df: int | None = None) -> DataFrame:
    """The ``k`` most similar movies by Jaccard over genre and cast tokens."""
    from reelbase.operators.similarity import top_k_jaccard
    genres = F.transform(distinct_tokens("genres", non_empty=True), lambda t: F.concat(F.lit("g:"), t))
    cast = F.transform(distinct_tokens("cast", non_empty=True), lambda t: F.concat(F.lit("c:"), t))
    items = silver_df.select("id", F.concat(genres, cast).alias("tokens"))
    return top_k_jaccard(items, "id", "tokens", k, max_light_df)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Silver movie, the five most similar others by shared genres and cast."""
    return similar_movies_of(silver(spark, data_dir))
