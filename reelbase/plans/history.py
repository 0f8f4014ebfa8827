"""Jobs over the Bronze history: versions, freshness and per-credit indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators import history
from reelbase.operators.nested import credit_features as credit_features_of
from reelbase.plans.silver import write_table
from reelbase.session import cut_lineage, work_dir
from reelbase.sources import tables


def _versions(bronze: DataFrame) -> DataFrame:
    return bronze.select(F.col("movie.id").alias("movie_id"), "file_name", "fetched_at",
                         F.col("movie.vote_count").alias("vote_count"),
                         F.col("movie.popularity").alias("popularity"),
                         F.col("movie.status").alias("status"))


def latest_bundle_per_movie_of(bronze: DataFrame) -> DataFrame:
    """Newest version of each movie id: greatest fetch time, then file name."""
    return (bronze.where(F.col("movie.id").isNotNull())
            .groupBy(F.col("movie.id").alias("movie_id"))
            .agg(F.max_by(F.struct("file_name", "fetched_at"),
                          F.struct("fetched_at", "file_name")).alias("_l"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select("movie_id", "_l.file_name", "_l.fetched_at", "n_versions"))


def latest_bundle_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed version of each movie with its number of versions."""
    return latest_bundle_per_movie_of(tables.bronze(spark, data_dir))


def stale_movies(spark: SparkSession, data_dir: str, max_age_days: int = 180) -> DataFrame:
    """Movies whose newest fetch is at least ``max_age_days`` older than the newest fetch."""
    bronze = tables.bronze(spark, data_dir)
    now = bronze.agg(F.max("fetched_at")).first()[0]
    if now is None:
        return spark.createDataFrame([], "movie_id bigint, last_fetched_at bigint, age_days bigint")
    last = (bronze.where(F.col("movie.id").isNotNull() & F.col("fetched_at").isNotNull())
            .groupBy(F.col("movie.id").alias("movie_id"))
            .agg(F.max("fetched_at").alias("last_fetched_at")))
    return (last.where(F.col("last_fetched_at") <= F.lit(now) - F.lit(max_age_days * 86400))
            .select("movie_id", "last_fetched_at",
                    F.floor((F.lit(now) - F.col("last_fetched_at")) / 86400)
                    .cast("bigint").alias("age_days")))


def bundle_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every fetched version of every movie."""
    v = (_versions(tables.bronze(spark, data_dir))
         .where(F.col("movie_id").isNotNull() & F.col("fetched_at").isNotNull()))
    seq = history.sequence(v, "movie_id", ["fetched_at", "file_name"], ["fetched_at"])
    return seq.select("movie_id", "version", F.col("fetched_at").alias("valid_from"),
                      F.col("next_fetched_at").alias("valid_to"), "vote_count", "popularity",
                      "status")


def movie_vote_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of votes, popularity and status between first and latest fetch."""
    v = (_versions(tables.bronze(spark, data_dir))
         .where(F.col("movie_id").isNotNull() & F.col("fetched_at").isNotNull()))
    fl = history.first_and_last(v, "movie_id", "fetched_at", "file_name",
                                ["fetched_at", "vote_count", "popularity", "status"])
    first, last = F.col("first"), F.col("last")
    fp = first.getField("popularity")
    return (fl.where(F.col("n_rows") >= 2)
            .select("movie_id",
                    first.getField("fetched_at").alias("first_fetched_at"),
                    last.getField("fetched_at").alias("last_fetched_at"),
                    (last.getField("vote_count") - first.getField("vote_count")).alias("vote_gain"),
                    F.when(fp != 0, last.getField("popularity") / fp).alias("popularity_ratio"),
                    (~first.getField("status").eqNullSafe(last.getField("status")))
                    .alias("status_changed")))


def credit_features(spark: SparkSession, data_dir: str, cast_top_n: int = 30) -> DataFrame:
    """Director, top cast and credit sizes of every landed bundle."""
    return credit_features_of(tables.bronze(spark, data_dir), cast_top_n)


def person_credits_of(bronze: DataFrame) -> DataFrame:
    """One row per cast or crew entry of each movie's latest bundle."""
    latest = (bronze.where(F.col("movie.id").isNotNull())
              .groupBy(F.col("movie.id").alias("movie_id"))
              .agg(F.max_by("credits", F.struct("fetched_at", "file_name")).alias("credits"))
              .where(F.col("credits").isNotNull()))

    def entries(role: str, job: Column | None) -> Column:
        """The entries of one list in the shape of the result; an absent list has none."""
        def entry(e: Column, i: Column) -> Column:
            is_cast = role == "cast"
            return F.struct(F.lit(role).alias("role"), i.cast("int").alias("position"), e["id"].alias("person_id"), e["name"].alias("name"),
                            (e["job"] if job is None else job).alias("job"),
                            (e["character"] if is_cast else F.lit(None).cast("string")).alias("character"),
                            (e["order"] if is_cast else F.lit(None)).cast("int").alias("cast_order"))
        return F.coalesce(F.transform(F.col("credits")[role], entry), F.array())

    both = F.concat(entries("cast", F.lit("Actor")), entries("crew", None))
    return latest.select("movie_id", F.inline(both))


def person_credit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-credit index of the latest bundles, stored clustered by person id.

    Range partitioning on (person_id, movie_id) clusters each person's
    credits while splitting a very frequent person over several files.
    """
    # Stored first: range partitioning reads its input twice, to find the ranges and to deal the rows.
    credits = cut_lineage(person_credits_of(tables.bronze(spark, data_dir)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = (credits.repartitionByRange(n, "person_id", "movie_id")
                 .sortWithinPartitions("person_id", "movie_id"))
    return write_table(clustered, work_dir(spark, "person_credit_index"))


# DuckDB statements of the history results.
LATEST_BUNDLE_PER_MOVIE_SQL = """
SELECT movie.id AS movie_id, arg_max(file_name, (fetched_at IS NOT NULL, fetched_at, file_name))
    AS file_name,
  arg_max(fetched_at, (fetched_at IS NOT NULL, fetched_at, file_name)) AS fetched_at,
  count(*) AS n_versions
FROM film_bundles WHERE movie.id IS NOT NULL GROUP BY 1"""

STALE_MOVIES_SQL = """
WITH now AS (SELECT max(fetched_at) AS t FROM film_bundles)
SELECT movie.id AS movie_id, max(fetched_at) AS last_fetched_at,
  CAST(floor((any_value(now.t) - max(fetched_at)) / 86400) AS BIGINT) AS age_days
FROM film_bundles, now WHERE movie.id IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY 1 HAVING max(fetched_at) <= any_value(now.t) - 180 * 86400"""

BUNDLE_VERSION_HISTORY_SQL = """
SELECT movie.id AS movie_id,
  CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from,
  lead(fetched_at) OVER w AS valid_to, movie.vote_count AS vote_count,
  movie.popularity AS popularity, movie.status AS status
FROM film_bundles WHERE movie.id IS NOT NULL AND fetched_at IS NOT NULL
WINDOW w AS (PARTITION BY movie.id ORDER BY fetched_at, file_name)"""

MOVIE_VOTE_GROWTH_SQL = """
WITH v AS (SELECT movie.id AS movie_id, * FROM film_bundles
           WHERE movie.id IS NOT NULL AND fetched_at IS NOT NULL),
g AS (
  SELECT movie_id, count(*) AS n,
    list(fetched_at ORDER BY fetched_at, file_name) AS t,
    list(movie.vote_count ORDER BY fetched_at, file_name) AS vc,
    list(movie.popularity ORDER BY fetched_at, file_name) AS p,
    list(movie.status ORDER BY fetched_at, file_name) AS s
  FROM v GROUP BY 1)
SELECT movie_id, t[1] AS first_fetched_at, t[-1] AS last_fetched_at, vc[-1] - vc[1] AS vote_gain,
  CASE WHEN p[1] <> 0 THEN p[-1] / p[1] END AS popularity_ratio,
  s[1] IS DISTINCT FROM s[-1] AS status_changed
FROM g WHERE n >= 2"""

CREDIT_FEATURES_SQL = """
SELECT file_name, movie.id AS id,
  CASE WHEN trim(list_filter(credits.crew, lambda x: x.job = 'Director')[1].name, ' ') <> ''
    THEN list_filter(credits.crew, lambda x: x.job = 'Director')[1].name END AS director,
  CASE WHEN trim(array_to_string(list_filter(list_transform(credits."cast"[1:30],
      lambda x: x.name), lambda x: x IS NOT NULL), '|'), ' ') <> ''
    THEN array_to_string(list_filter(list_transform(credits."cast"[1:30], lambda x: x.name),
      lambda x: x IS NOT NULL), '|') END AS "cast",
  CAST(len(credits."cast") AS INTEGER) AS cast_size,
  CAST(len(credits.crew) AS INTEGER) AS crew_size
FROM film_bundles WHERE movie.id IS NOT NULL"""

PERSON_CREDIT_INDEX_SQL = """
WITH latest AS (
  SELECT movie.id AS movie_id, credits FROM film_bundles WHERE movie.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie.id
                             ORDER BY fetched_at DESC NULLS LAST, file_name DESC) = 1
), c AS (
  SELECT movie_id, unnest(credits."cast") AS e,
    CAST(generate_subscripts(credits."cast", 1) - 1 AS INTEGER) AS position
  FROM latest WHERE credits IS NOT NULL
), r AS (
  SELECT movie_id, unnest(credits.crew) AS e,
    CAST(generate_subscripts(credits.crew, 1) - 1 AS INTEGER) AS position
  FROM latest WHERE credits IS NOT NULL
)
SELECT movie_id, 'cast' AS role, position, e.id AS person_id, e.name AS name, 'Actor' AS job,
  e."character" AS "character", e."order" AS cast_order FROM c
UNION ALL
SELECT movie_id, 'crew', position, e.id, e.name, e.job, NULL, NULL FROM r"""
