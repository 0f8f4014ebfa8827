"""Searches over the KPI table by genre, cast, director and title."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import split_tokens, text_match, token_match


def search_genres_actor(kpi: DataFrame, genres: Sequence[str], actor: str,
                        min_votes: int | None = None) -> DataFrame:
    """Movies listing every genre in ``genres`` and ``actor`` in the top cast.

    Tokens match whole and ignoring case (spaces significant). Ordered by
    rating, then votes, both descending with NULL last, then id.
    """
    cond = token_match(split_tokens("cast"), actor)
    for g in genres:
        cond = cond & token_match(split_tokens("genres"), g)
    if min_votes is not None:
        cond = cond & (F.col("vote_count") >= min_votes)
    return (kpi.where(cond)
            .orderBy(F.col("vote_average").desc_nulls_last(),
                     F.col("vote_count").desc_nulls_last(), F.col("id").asc())
            .select("title", "release_date", "genres", "cast", "vote_average",
                    "vote_count", "popularity"))


def search_actor_director(kpi: DataFrame, actor: str, director_text: str) -> DataFrame:
    """Movies with ``actor`` in the cast and a director containing ``director_text``.

    Shortest first (NULL runtime first), then id.
    """
    cond = token_match(split_tokens("cast"), actor) & text_match("director", director_text)
    return (kpi.where(cond)
            .orderBy(F.col("runtime").asc_nulls_first(), F.col("id").asc())
            .select("title", "release_date", "runtime", "director", "cast",
                    "vote_average", "vote_count"))


def title_search(kpi: DataFrame, text: str) -> DataFrame:
    """Movies whose title contains ``text`` ignoring case, by title then id."""
    return (kpi.where(text_match("title", text))
            .orderBy(F.col("title").asc(), F.col("id").asc())
            .select("id", "title", "release_date", "vote_average"))


def actor_filmography(kpi: DataFrame, actor: str) -> DataFrame:
    """Movies with ``actor`` among the top cast names, oldest first (no date last)."""
    return (kpi.where(token_match(split_tokens("cast"), actor))
            .orderBy(F.col("release_date").asc_nulls_last(), F.col("id").asc())
            .select("id", "title", "release_date", "director", "vote_average", "revenue_musd"))


def below_multiple(kpi: DataFrame, k: float = 5.0) -> DataFrame:
    """Movies whose revenue is strictly below ``k`` times their budget."""
    return (kpi.where(F.col("revenue_musd") < F.lit(k) * F.col("budget_musd"))
            .select("title", "budget_musd", "revenue_musd", "profit_musd", "roi"))
