"""The catalog as linked flat tables, for reporting tools that can't read nested bundles.

``movies`` has a row for each movie, ``entities`` one for each genre, collection, company, country, language and
person, and ``links`` one for each entity that a movie lists. Entities and links lie in one folder for each kind.
Entities are told apart by their keys, so each has one name everywhere and namesakes stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.checks import require_matches
from reelbase.operators.cleaning import drop_invalid_keys, latest_per_key, non_null_count
from reelbase.operators.nested import movie_columns
from reelbase.plans.silver import MIN_NON_NULL, SILVER_SQL
from reelbase.schemas import COMPLETENESS_COLUMNS
from reelbase.session import cut_lineage, work_dir
from reelbase.sources import tables

PERSON = "person"  # cast and crew link to the same persons

MOVIE_TABLE_COLUMNS = ["id", "title", "tagline", "release_date", "original_language", "budget_musd", "revenue_musd",
                       "vote_count", "vote_average", "popularity", "runtime", "overview", "poster_path"]

# Kind of link, the list in the bundle, and the fields holding the entity's key and name.
_LISTS = [
    ("genre", "movie.genres", "id", "name"),
    ("collection", "array(movie.belongs_to_collection)", "id", "name"),
    ("company", "movie.production_companies", "id", "name"),
    ("country", "movie.production_countries", "iso_3166_1", "name"),
    ("language", "movie.spoken_languages", "iso_639_1", "english_name"),
    ("cast", "credits.`cast`", "id", "name"),
    ("crew", "credits.crew", "id", "name"),
]


def listed_entities() -> Column:
    """All entries of a bundle's lists as one array: kind, entity_key, position, name."""
    parts = [f"coalesce(transform({entries}, (e, i) -> named_struct('kind', '{kind}', 'entity_key', string(e.{key}), "
             f"'position', i, 'name', e.{name})), array())" for kind, entries, key, name in _LISTS]
    return F.expr(f"concat({', '.join(parts)})")


def entity_kind() -> Column:
    """The kind of entity that a link of some kind leads to."""
    return F.when(F.col("kind").isin("cast", "crew"), PERSON).otherwise(F.col("kind"))


def usual_names(entries: DataFrame) -> DataFrame:
    """One row per kind and key with the name given most often (ties: the smallest; blank ones don't count)."""
    name = F.when(F.trim("name") != "", F.col("name"))
    counted = entries.groupBy(entity_kind().alias("kind"), "entity_key", name.alias("name")).agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("name").isNull(), -F.col("n"), F.col("name"))
    return counted.groupBy("kind", "entity_key").agg(F.min_by("name", order).alias("name"))


def write_catalog_tables(bronze: DataFrame, root: str) -> None:
    """Write ``movies``, ``entities`` and ``links`` of the released movies under ``root`` and check the links."""
    spark = bronze.sparkSession
    keep = (non_null_count(COMPLETENESS_COLUMNS) >= MIN_NON_NULL) & (F.col("status") == "Released")
    versions = drop_invalid_keys(movie_columns(bronze, keep=[listed_entities().alias("entries")])).select(
        *MOVIE_TABLE_COLUMNS, "entries", "fetched_at", "file_name", F.coalesce(keep, F.lit(False)).alias("counts"))
    latest = cut_lineage(latest_per_key(versions).where("counts"))
    latest.select(*MOVIE_TABLE_COLUMNS).write.mode("overwrite").parquet(f"{root}/movies")
    entries = latest.select(F.col("id").alias("movie_id"), F.inline("entries")).where(F.trim("entity_key") != "")
    usual_names(entries).write.mode("overwrite").partitionBy("kind").parquet(f"{root}/entities")
    links = entries.groupBy("movie_id", "kind", "entity_key").agg(F.min("position").alias("position"))
    links.write.mode("overwrite").partitionBy("kind").parquet(f"{root}/links")
    links, entities = read_links(spark, root), read_entities(spark, root)
    require_matches(links, spark.read.parquet(f"{root}/movies").select(F.col("id").alias("movie_id")), ["movie_id"])
    require_matches(links.withColumn("kind", entity_kind()), entities, ["kind", "entity_key"])


def read_entities(spark: SparkSession, root: str) -> DataFrame:
    """kind, entity_key, name of every entity under ``root``."""
    return spark.read.schema("entity_key string, name string, kind string").parquet(f"{root}/entities")


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """movie_id, kind, entity_key, position of every link under ``root``."""
    return spark.read.schema("movie_id bigint, entity_key string, position int, kind string").parquet(f"{root}/links")


def catalog_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the linked tables under ``root`` and return every link with its entity's name."""
    root = (root or work_dir(spark, "catalog-tables")).rstrip("/")
    write_catalog_tables(tables.bronze(spark, data_dir), root)
    names = read_entities(spark, root).withColumnRenamed("kind", "entity_kind")
    links = read_links(spark, root).withColumn("entity_kind", entity_kind())
    return links.join(names, ["entity_kind", "entity_key"]).select("movie_id", "kind", "entity_key", "position", "name")


CATALOG_TABLES_SQL = SILVER_SQL + """
, behind AS (SELECT * FROM film_bundles WHERE file_name IN (SELECT file_name FROM latest) AND movie.id IN (SELECT id FROM kpi)),
entries AS (
""" + "\nUNION ALL\n".join(
    f"SELECT movie.id AS movie_id, '{kind}' AS kind, e.{key}::text AS entity_key, i - 1 AS position, e.{name} AS name "
    f"FROM (SELECT movie, unnest({at}) AS e, generate_subscripts({at}, 1) AS i FROM behind)"
    for kind, at, key, name in [(k, a.replace("`", '"').replace("array(movie.belongs_to_collection)", "[movie.belongs_to_collection]"),
                                 x, n) for k, a, x, n in _LISTS]) + """
), kept AS (SELECT *, CASE WHEN kind IN ('cast', 'crew') THEN 'person' ELSE kind END AS sort FROM entries WHERE trim(entity_key) <> ''),
names AS (
  SELECT sort, entity_key, name, row_number() OVER (PARTITION BY sort, entity_key ORDER BY count(*) DESC, name) AS place
  FROM kept WHERE trim(name) <> '' GROUP BY sort, entity_key, name)
SELECT movie_id, kind, kept.entity_key, min(position)::int AS position, any_value(names.name) AS name
FROM kept LEFT JOIN names ON kept.sort = names.sort AND kept.entity_key = names.entity_key AND place = 1
GROUP BY movie_id, kind, kept.entity_key"""
