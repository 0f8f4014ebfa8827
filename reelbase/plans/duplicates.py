"""Films that the catalog holds under more than one movie id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.cleaning import drop_invalid_keys, latest_per_key, non_null_count
from reelbase.operators.graph import edge_components
from reelbase.operators.history import sequence
from reelbase.operators.nested import movie_columns
from reelbase.plans.silver import MIN_NON_NULL, SILVER_SQL
from reelbase.schemas import COMPLETENESS_COLUMNS
from reelbase.session import cut_lineage
from reelbase.sources import tables


def movies_with_persons(bronze: DataFrame) -> DataFrame:
    """(id, title, release_date, persons) of every Silver movie, with the distinct persons of the same bundle."""
    persons = F.expr("array_distinct(filter(concat(coalesce(credits.`cast`.id, array()), coalesce(credits.crew.id, array())),"
                     " p -> p IS NOT NULL))").alias("persons")
    in_silver = (non_null_count(COMPLETENESS_COLUMNS) >= MIN_NON_NULL) & (F.col("status") == "Released")
    rows = drop_invalid_keys(movie_columns(bronze, keep=[persons])).select(
        "id", "title", "release_date", "persons", "fetched_at", "file_name", F.coalesce(in_silver, F.lit(False)).alias("counts"))
    return latest_per_key(rows).where("counts").select("id", "title", "release_date", "persons")


def duplicates_among(movies: DataFrame) -> DataFrame:
    """Movies that match another one, with the smallest id of their film and the number of its ids.

    Two movies match when their titles agree but for case, spaces and punctuation, their release years
    differ by at most one, and they share a person; matches carry over. Among the movies of one title and
    person, in order of their years, linking neighbours connects the same movies as all matching pairs would.
    """
    title = F.regexp_replace(F.lower("title"), r"[^\p{L}\p{M}\p{N}]", "")
    known = movies.where(F.col("release_date").isNotNull()).select(
        "id", title.alias("title"), F.year("release_date").alias("year"), F.explode("persons").alias("person"))
    rows = known.where("title != ''").select(F.struct("title", "person").alias("film"), "id", "year")
    links = sequence(rows, "film", ["year", "id"], ["id", "year"]).where(F.col("next_year") - F.col("year") <= 1)
    films = cut_lineage(edge_components(links.select(F.col("id").alias("a"), F.col("next_id").alias("b")).distinct()))
    sizes = films.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    return (films.join(sizes, "component").withColumnRenamed("node", "id").join(movies, "id")
            .select("id", "title", "release_date", F.col("component").alias("film_id"), "n_ids"))


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films recorded under several ids, which count more than once in totals and rankings."""
    return duplicates_among(cut_lineage(movies_with_persons(tables.bronze(spark, data_dir))))


DUPLICATE_MOVIES_SQL = SILVER_SQL.replace("WITH cols", "WITH RECURSIVE cols", 1) + """
, behind AS (
  SELECT movie.id AS id, list_concat(coalesce(list_transform(credits."cast", lambda x: x.id), []),
                                     coalesce(list_transform(credits.crew, lambda x: x.id), [])) AS persons
  FROM film_bundles WHERE file_name IN (SELECT file_name FROM latest)
), m AS (
  SELECT DISTINCT id, regexp_replace(lower(title), '[^\\pL\\pM\\pN]', '', 'g') AS t, year(release_date) AS y,
    unnest(persons) AS p
  FROM kpi JOIN behind USING (id) WHERE release_date IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM m a JOIN m b
  ON a.t = b.t AND a.p = b.p AND a.id <> b.id AND abs(a.y - b.y) <= 1 WHERE a.t <> ''
), reached AS (
  SELECT a AS id, a AS other FROM pairs
  UNION
  SELECT reached.id, pairs.b FROM reached JOIN pairs ON reached.other = pairs.a
)
SELECT id, any_value(title) AS title, any_value(release_date) AS release_date, min(other) AS film_id, count(*) AS n_ids
FROM reached JOIN kpi USING (id) GROUP BY id"""
