"""Flattening of the nested Bronze bundle into flat movie columns.

Every function here is a narrow projection (no shuffle). Field access into
structs and arrays is pruned down to the Parquet scan, so a Silver build reads
only the nested leaves it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import blank_to_null, join_field
from reelbase.schemas import TEXT_PLACEHOLDERS

DEFAULT_CAST_TOP_N = 30


def director(crew: Column, job: str = "Director") -> Column:
    """Name of the first crew entry whose job is exactly ``job``.

    Co-directors and other spellings do not count. No such entry, a NULL
    crew, or a blank name gives NULL.
    """
    first = F.get(F.filter(crew, lambda e: e.getField("job") == F.lit(job)), 0)
    return blank_to_null(first.getField("name"))


def top_cast(cast: Column, n: int = DEFAULT_CAST_TOP_N) -> Column:
    """Names of the first ``n`` cast entries by array position as a pipe string."""
    return join_field(F.slice(cast, 1, n), "name")


def credit_columns(credits: Column, cast_top_n: int = DEFAULT_CAST_TOP_N) -> list[Column]:
    """``director``, ``cast``, ``cast_size`` and ``crew_size`` of a credits struct.

    Sizes count the full arrays; they are NULL when credits (or the array) is
    NULL and 0 for an empty array.
    """
    cast = credits.getField("cast")
    crew = credits.getField("crew")
    return [
        director(crew).alias("director"),
        top_cast(cast, cast_top_n).alias("cast"),
        F.array_size(cast).alias("cast_size"),
        F.array_size(crew).alias("crew_size"),
    ]


def credit_features(bronze: DataFrame, cast_top_n: int = DEFAULT_CAST_TOP_N) -> DataFrame:
    """Per Bronze row with a movie id: file name, id and the credit columns."""
    return (bronze
            .where(F.col("movie.id").isNotNull())
            .select("file_name", F.col("movie.id").alias("id"),
                    *credit_columns(F.col("credits"), cast_top_n)))


# The column rules below are written as SQL expressions over the bundle's
# nested fields: the whole Silver projection is then handed to Spark in one
# call, which keeps building the plan cheap (each Python-built Column is a
# round trip to the JVM). The expressions are the same built-ins as in
# ``reelbase.functions``.

_PLACEHOLDER_LIST = ", ".join("'" + w + "'" for w in TEXT_PLACEHOLDERS)


def _blank_to_null_sql(e: str) -> str:
    return f"CASE WHEN trim({e}) != '' THEN {e} END"


def _join_sql(arr: str, field: str) -> str:
    return _blank_to_null_sql(f"array_join({arr}.{field}, '|')")


def _placeholder_sql(e: str) -> str:
    return f"CASE WHEN lower(trim({e})) IN ({_PLACEHOLDER_LIST}) THEN NULL ELSE {e} END"


def _zero_to_null_sql(e: str) -> str:
    return f"CASE WHEN {e} != 0 THEN {e} END"


def movie_column_exprs(cast_top_n: int = DEFAULT_CAST_TOP_N) -> list[str]:
    """SQL expressions of the Silver column rules over a Bronze row."""
    budget = _zero_to_null_sql("try_cast(movie.budget AS DOUBLE)")
    revenue = _zero_to_null_sql("try_cast(movie.revenue AS DOUBLE)")
    runtime = _zero_to_null_sql("try_cast(movie.runtime AS DOUBLE)")
    votes = "try_cast(movie.vote_count AS BIGINT)"
    director_name = "get(filter(credits.crew, e -> e.job = 'Director'), 0).name"
    return [
        "try_cast(movie.id AS BIGINT) AS id",
        "movie.title AS title",
        f"{_placeholder_sql('movie.tagline')} AS tagline",
        "try_to_date(movie.release_date, 'yyyy-MM-dd') AS release_date",
        f"{_join_sql('movie.genres', 'name')} AS genres",
        f"{_blank_to_null_sql('movie.belongs_to_collection.name')} AS belongs_to_collection",
        "movie.original_language AS original_language",
        f"{budget} / 1000000.0 AS budget_musd",
        f"{revenue} / 1000000.0 AS revenue_musd",
        f"{_join_sql('movie.production_companies', 'name')} AS production_companies",
        f"{_join_sql('movie.production_countries', 'name')} AS production_countries",
        f"{votes} AS vote_count",
        f"CASE WHEN {votes} = 0 THEN NULL ELSE try_cast(movie.vote_average AS DOUBLE) END"
        " AS vote_average",
        "try_cast(movie.popularity AS DOUBLE) AS popularity",
        f"{runtime} AS runtime",
        f"{_placeholder_sql('movie.overview')} AS overview",
        f"{_join_sql('movie.spoken_languages', 'english_name')} AS spoken_languages",
        "movie.poster_path AS poster_path",
        f"{_join_sql(f'slice(credits.`cast`, 1, {int(cast_top_n)})', 'name')} AS `cast`",
        "array_size(credits.`cast`) AS cast_size",
        f"{_blank_to_null_sql(director_name)} AS director",
        "array_size(credits.crew) AS crew_size",
        "movie.status AS status",
        f"{budget} AS budget",
        f"{revenue} AS revenue",
        "file_name",
        "fetched_at",
    ]


def movie_columns(bronze: DataFrame, cast_top_n: int = DEFAULT_CAST_TOP_N,
                  keep: Sequence[Column | str] = ()) -> DataFrame:
    """All column rules of the Silver build applied to each Bronze row.

    Output: the 22 Silver columns plus ``status``, the raw ``budget`` and
    ``revenue`` (zero already NULL), and ``file_name``/``fetched_at`` for
    version selection, plus any ``keep`` columns. No row is removed; a
    corrupt row is all NULL.

    Rules: numbers are cast with ``try_cast`` (unparseable text is NULL);
    dates must be ``yyyy-MM-dd``; zero budget, revenue and runtime mean
    unknown; money is also given in millions; a rating with zero votes is
    NULL; placeholder overviews and taglines are NULL; arrays of named
    structs become pipe strings; credits give director, top cast and sizes.
    """
    if keep:
        return bronze.select(*[F.expr(e) for e in movie_column_exprs(cast_top_n)], *keep)
    return bronze.selectExpr(*movie_column_exprs(cast_top_n))
