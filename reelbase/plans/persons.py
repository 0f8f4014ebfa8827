"""Person-level jobs: distinct persons, frequent cast members and the co-cast graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators import graph
from reelbase.session import cut_lineage
from reelbase.sources import tables


def cast_incidence(bronze: DataFrame) -> DataFrame:
    """(movie_id, person_id): the distinct non-NULL cast ids of each movie's latest credits.

    Only the cast ids travel through the version pick, not whole credits.
    """
    latest = (bronze.where(F.col("movie.id").isNotNull() & F.col("credits").isNotNull())
              .groupBy(F.col("movie.id").alias("movie_id"))
              .agg(F.max_by(F.col("credits.cast.id"), F.struct("fetched_at", "file_name"))
                   .alias("ids")))
    return (latest.select("movie_id", F.explode(F.array_distinct("ids")).alias("person_id"))
            .where(F.col("person_id").isNotNull()))


def approx_distinct_persons_of(bronze: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """Estimated distinct person ids in all credits (all versions), and in casts only.

    HyperLogLog sketches are merged across partitions, so repeated versions
    cost nothing extra and nothing is shuffled but the sketches.
    """
    cast_ids = F.coalesce(F.col("credits.cast.id"), F.array().cast("array<bigint>"))
    crew_ids = F.coalesce(F.col("credits.crew.id"), F.array().cast("array<bigint>"))
    people = (bronze.where(F.col("credits").isNotNull())
              .select(F.posexplode(F.concat(cast_ids, crew_ids)).alias("pos", "id"),
                      F.array_size(cast_ids).alias("n_cast")))
    return people.agg(
        F.approx_count_distinct("id", rsd).alias("n_persons"),
        F.approx_count_distinct(F.when(F.col("pos") < F.col("n_cast"), F.col("id")), rsd)
        .alias("n_cast_persons"))


def top_cast_appearances_of(bronze: DataFrame, n: int = 20, min_share: float = 0.01
                            ) -> DataFrame:
    """Persons with more than ``min_share`` of all cast entries, most frequent first.

    Counts are exact: a grouped count is partially aggregated per partition,
    so a frequent person costs one row per partition in the shuffle, the
    same as a frequency sketch would.
    """
    entries = (bronze.where(F.col("credits").isNotNull())
               .select(F.explode("credits.cast.id").alias("person_id"))
               .where(F.col("person_id").isNotNull()))
    # One pass over Bronze: counts per person, then
    # the total from that small table.
    counts = cut_lineage(entries.groupBy("person_id").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return (counts.where(F.col("est_count") > F.lit(min_share * total))
            .orderBy(F.col("est_count").desc(), "person_id").limit(n))


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct persons in all landed credits."""
    return approx_distinct_persons_of(tables.bronze(spark, data_dir))


def approx_top_cast_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent cast members across all landed bundles."""
    return top_cast_appearances_of(tables.bronze(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the co-cast graph."""
    return graph.connected_components(cast_incidence(tables.bronze(spark, data_dir)))


def degrees_from_person(spark: SparkSession, data_dir: str, source: int = 900000) -> DataFrame:
    """Co-cast distance from ``source`` to every reachable person."""
    return graph.hops_from(cast_incidence(tables.bronze(spark, data_dir)), source)


def person_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of persons in the weighted co-cast graph."""
    return graph.pagerank(cast_incidence(tables.bronze(spark, data_dir)))


# DuckDB statement of the frequent cast members (exact counts).
APPROX_TOP_CAST_APPEARANCES_SQL = """
WITH e AS (SELECT unnest(credits."cast").id AS person_id FROM film_bundles
           WHERE credits IS NOT NULL),
t AS (SELECT count(person_id) AS total FROM e)
SELECT person_id, count(*) AS est_count FROM e, t WHERE person_id IS NOT NULL
GROUP BY person_id HAVING count(*) > 0.01 * any_value(t.total)
ORDER BY est_count DESC, person_id LIMIT 20"""


def person_directory_of(bronze: DataFrame) -> DataFrame:
    """One row per person id in the latest credits: usual name, number of spellings, movies and span of work.

    Each movie gives its distinct cast and crew members once and their names as often as they are written,
    so movies are counted by sums. Counts per person and name come first, which leaves a
    person with credits everywhere with few rows.
    """
    latest = (bronze.where(F.col("movie.id").isNotNull())
              .groupBy(F.col("movie.id").alias("movie_id"))
              .agg(F.max_by(F.struct(F.col("movie.release_date").alias("released"), F.col("credits.cast.id").alias("cast"),
                                     F.col("credits.crew.id").alias("crew"), F.col("credits.cast.name").alias("cast_names"),
                                     F.col("credits.crew.name").alias("crew_names")),
                            F.struct("fetched_at", "file_name")).alias("v")).select("v.*"))
    rows = latest.selectExpr("try_to_date(released, 'yyyy-MM-dd') AS released", """inline(concat(
        coalesce(transform(arrays_zip(cast, cast_names), e -> struct(e.cast AS person_id, e.cast_names AS name, 0 AS in_cast, 0 AS in_crew)), array()),
        coalesce(transform(arrays_zip(crew, crew_names), e -> struct(e.crew AS person_id, e.crew_names AS name, 0 AS in_cast, 0 AS in_crew)), array()),
        coalesce(transform(array_distinct(cast), p -> struct(p AS person_id, CAST(NULL AS STRING) AS name, 1 AS in_cast, 0 AS in_crew)), array()),
        coalesce(transform(array_distinct(crew), p -> struct(p AS person_id, CAST(NULL AS STRING) AS name, 0 AS in_cast, 1 AS in_crew)), array())))""")
    name = F.when(F.trim("name") != "", F.col("name"))
    by_name = (rows.where(F.col("person_id").isNotNull()).groupBy("person_id", name.alias("name"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("in_cast").alias("in_cast"), F.sum("in_crew").alias("in_crew"),
                    F.min("released").alias("first"), F.max("released").alias("last")))
    usual = F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("name").alias("name")))
    return by_name.groupBy("person_id").agg(
        F.min(usual)["name"].alias("name"), F.count("name").alias("n_names"), F.sum("in_cast").alias("n_cast_movies"),
        F.sum("in_crew").alias("n_crew_movies"), F.min("first").alias("first_release"), F.max("last").alias("last_release"))


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone in the latest credits, namesakes kept apart by id."""
    return person_directory_of(tables.bronze(spark, data_dir))


PERSON_DIRECTORY_SQL = """
WITH latest AS (
  SELECT movie.id AS movie_id, credits,
    TRY_CAST(TRY_STRPTIME(movie.release_date, '%Y-%m-%d') AS DATE) AS released
  FROM film_bundles WHERE movie.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie.id ORDER BY fetched_at DESC NULLS LAST, file_name DESC) = 1
), e AS (
  SELECT movie_id, released, 'cast' AS role, c.id AS person_id, c.name AS name
  FROM (SELECT movie_id, released, unnest(credits."cast") AS c FROM latest)
  UNION ALL
  SELECT movie_id, released, 'crew', c.id, c.name FROM (SELECT movie_id, released, unnest(credits.crew) AS c FROM latest)
), usual AS (
  SELECT person_id, name FROM e WHERE trim(name, ' ') <> '' GROUP BY person_id, name
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, name) = 1
)
SELECT e.person_id, any_value(usual.name) AS name,
  count(DISTINCT e.name) FILTER (WHERE trim(e.name, ' ') <> '') AS n_names,
  count(DISTINCT movie_id) FILTER (WHERE role = 'cast') AS n_cast_movies,
  count(DISTINCT movie_id) FILTER (WHERE role = 'crew') AS n_crew_movies,
  min(released) AS first_release, max(released) AS last_release
FROM e LEFT JOIN usual USING (person_id) WHERE e.person_id IS NOT NULL GROUP BY 1"""
