"""Bronze to Silver to KPI: the cleaned tables every Gold result reads.

Silver has one row per released movie id with 22 flat columns. The build is
one scan and one shuffle: all column rules are a single projection, the latest
version per id is picked by a grouped ``max_by`` (partially aggregated before
the shuffle), and the completeness and status rules are filters after it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.cleaning import (
    drop_invalid_keys,
    has_valid_key,
    latest_per_key,
    non_null_count,
)
from reelbase.operators.metrics import profit_roi
from reelbase.operators.nested import DEFAULT_CAST_TOP_N, movie_columns
from reelbase.schemas import COMPLETENESS_COLUMNS, KPI_COLUMNS, SILVER_COLUMNS
from reelbase.session import cut_lineage, work_dir
from reelbase.sources import tables

log = logging.getLogger(__name__)

MIN_NON_NULL = 10


def null_counts(df: DataFrame, cols=tuple(COMPLETENESS_COLUMNS)) -> list:
    """Aggregate expressions counting NULLs per column, named after it."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in cols]


def silver_from_bronze(bronze: DataFrame, cast_top_n: int = DEFAULT_CAST_TOP_N,
                       profile: Observation | None = None, whole: bool = True) -> DataFrame:
    """Clean Bronze bundles into the 22-column Silver table.

    Row rules, in order: drop rows without an id or a non-blank title; keep
    the latest fetch per id (greatest ``fetched_at``, then ``file_name``);
    keep rows with at least 10 non-NULL among the Silver columns plus status,
    budget and revenue; keep status exactly ``Released``.

    ``profile``, when given, collects the NULL count of every counted column
    over all Bronze rows before any row is removed, in the same pass. Callers
    that use a few columns only say so with ``whole=False``.
    """
    cols = movie_columns(bronze, cast_top_n)
    if profile is not None:
        cols = cols.observe(profile, *null_counts(cols), F.count(F.lit(1)).alias("n_rows"))
    # The completeness and status rules apply to the latest version, but both are
    # properties of a single row: evaluating them before the shuffle lets the
    # version pick carry one flag instead of the three raw rule columns.
    keep = (non_null_count(COMPLETENESS_COLUMNS) >= MIN_NON_NULL) & (F.col("status") == "Released")
    flagged = drop_invalid_keys(cols).select(
        *SILVER_COLUMNS, "fetched_at", "file_name", F.coalesce(keep, F.lit(False)).alias("_keep"))
    return latest_per_key(flagged, together=whole).where(F.col("_keep")).select(*SILVER_COLUMNS)


def kpi_from_silver(silver: DataFrame) -> DataFrame:
    """Silver plus ``profit_musd`` and ``roi``: the table Gold results read."""
    return profit_roi(silver).select(*KPI_COLUMNS)


# Session setting naming a stored KPI table (written by ``build_kpi``), by the
# data folder that it was built from. Jobs over that folder read it instead of
# rebuilding from Bronze, so each scans only the Parquet columns it needs.
STORED_KPI_CONF = "spark.reelbase.storedKpi."


def use_stored_kpi(spark: SparkSession, data_dir: str, path: str | None) -> None:
    """Let Gold jobs over ``data_dir`` read a stored KPI table (``None``: rebuild again)."""
    if path:
        spark.conf.set(STORED_KPI_CONF + data_dir.rstrip("/"), path)
    else:
        spark.conf.unset(STORED_KPI_CONF + data_dir.rstrip("/"))


def _stored_kpi(spark: SparkSession, data_dir: str) -> DataFrame | None:
    path = spark.conf.get(STORED_KPI_CONF + data_dir.rstrip("/"), None)
    return spark.read.parquet(path).select(*KPI_COLUMNS) if path else None


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over the stored Bronze table (lazy), or the stored KPI table's Silver columns."""
    stored = _stored_kpi(spark, data_dir)
    if stored is not None:
        return stored.select(*SILVER_COLUMNS)
    return silver_from_bronze(tables.bronze(spark, data_dir), whole=False)


def kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table over the stored Bronze table (lazy), or the stored KPI table."""
    stored = _stored_kpi(spark, data_dir)
    return stored if stored is not None else kpi_from_silver(silver(spark, data_dir))


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_silver(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build Silver from Bronze, store it as Parquet and return the stored table.

    The NULL profile of the unfiltered movie table is gathered during the
    same pass and logged with the table (see ``null_profile`` for the query).
    """
    path = out_path or work_dir(spark, "silver")
    profile = Observation("silver_null_profile")
    stored = write_table(silver_from_bronze(tables.bronze(spark, data_dir), profile=profile),
                         path)
    log.info("Silver written to %s; NULL profile of Bronze rows: %s", path, profile.get)
    return stored


def build_kpi(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the KPI table, store it for reuse by Gold results and return it."""
    path = out_path or work_dir(spark, "kpi")
    built = kpi_from_silver(silver_from_bronze(tables.bronze(spark, data_dir)))
    return write_table(built, path)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per counted column over every Bronze row after the column rules."""
    cols = movie_columns(tables.bronze(spark, data_dir))
    return cols.agg(*null_counts(cols))


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct movie ids, in Bronze and in Silver.

    NULL ids count as one distinct value in Bronze.
    """
    b = tables.bronze(spark, data_dir)
    bronze_counts = b.agg(
        F.lit("bronze").alias("stage"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct(F.col("movie.id"))
         + F.max(F.col("movie.id").isNull().cast("int"))).cast("bigint").alias("n_distinct_keys"))
    s = silver(spark, data_dir)
    silver_counts = s.agg(F.lit("silver").alias("stage"),
                          F.count(F.lit(1)).alias("n_rows"),
                          F.count_distinct("id").alias("n_distinct_keys"))
    return bronze_counts.unionByName(silver_counts)


def quarantine_from_bronze(bronze: DataFrame) -> DataFrame:
    """Every Bronze row that never reaches Silver, with the first rule that removed it.

    Reasons: ``corrupt`` (no movie), ``missing_key``, ``superseded`` (a later
    version of the id passed the key rule), ``sparse`` and ``not_released``.
    Latest versions are found with the same partial ``max_by`` aggregate as
    Silver; rows are matched back to them on the unique file name, so a hot
    movie id never concentrates a join partition.
    """
    cols = movie_columns(bronze, keep=[F.col("movie").isNull().alias("_corrupt")])
    # Every rule is decided per row first, so only narrow flags travel; the
    # flags are materialised because both the version pick and the match
    # below read them.
    flags = cut_lineage(cols.select(
        "file_name", "id", "fetched_at", "_corrupt",
        F.coalesce(has_valid_key(), F.lit(False)).alias("_valid"),
        (non_null_count(COMPLETENESS_COLUMNS) >= MIN_NON_NULL).alias("_dense"),
        F.coalesce(F.col("status") == "Released", F.lit(False)).alias("_released")))
    winners = (flags.where(F.col("_valid")).groupBy("id")
               .agg(F.max_by("file_name", F.struct("fetched_at", "file_name"))
                    .alias("file_name"))
               .select("file_name", F.lit(True).alias("_latest")))
    marked = flags.join(winners, "file_name", "left")
    reason = (F.when(F.col("_corrupt"), "corrupt")
              .when(~F.col("_valid"), "missing_key")
              .when(F.col("_latest").isNull(), "superseded")
              .when(~F.col("_dense"), "sparse")
              .when(~F.col("_released"), "not_released"))
    return (marked.select("file_name", F.col("id").alias("movie_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined Bronze rows, written to their own table and read back."""
    path = work_dir(spark, "quarantine")
    return write_table(quarantine_from_bronze(tables.bronze(spark, data_dir)), path)


# DuckDB statement of the Silver rules over the stored Bronze table, used by
# the tests as an independent check of the Spark plan.
SILVER_SQL = """
WITH cols AS (
  SELECT
    file_name, fetched_at,
    movie.id AS id,
    movie.title AS title,
    CASE WHEN lower(trim(movie.tagline, ' ')) IN
      ('', 'no data', 'n/a', 'na', 'none', 'null', 'tbd', 'unknown') THEN NULL
      ELSE movie.tagline END AS tagline,
    TRY_CAST(TRY_STRPTIME(movie.release_date, '%Y-%m-%d') AS DATE) AS release_date,
    list_filter(list_transform(movie.genres, lambda x: x.name), lambda x: x IS NOT NULL) AS g_l,
    movie.belongs_to_collection.name AS coll_raw,
    movie.original_language AS original_language,
    NULLIF(CAST(movie.budget AS DOUBLE), 0) AS budget,
    NULLIF(CAST(movie.revenue AS DOUBLE), 0) AS revenue,
    list_filter(list_transform(movie.production_companies, lambda x: x.name),
                lambda x: x IS NOT NULL) AS pc_l,
    list_filter(list_transform(movie.production_countries, lambda x: x.name),
                lambda x: x IS NOT NULL) AS pn_l,
    movie.vote_count AS vote_count,
    CASE WHEN movie.vote_count = 0 THEN NULL ELSE movie.vote_average END AS vote_average,
    movie.popularity AS popularity,
    NULLIF(CAST(movie.runtime AS DOUBLE), 0) AS runtime,
    CASE WHEN lower(trim(movie.overview, ' ')) IN
      ('', 'no data', 'n/a', 'na', 'none', 'null', 'tbd', 'unknown') THEN NULL
      ELSE movie.overview END AS overview,
    list_filter(list_transform(movie.spoken_languages, lambda x: x.english_name),
                lambda x: x IS NOT NULL) AS sl_l,
    movie.poster_path AS poster_path,
    list_filter(list_transform(credits."cast"[1:30], lambda x: x.name), lambda x: x IS NOT NULL) AS c_l,
    CAST(len(credits."cast") AS INTEGER) AS cast_size,
    list_filter(credits.crew, lambda x: x.job = 'Director')[1].name AS dir_raw,
    CAST(len(credits.crew) AS INTEGER) AS crew_size,
    movie.status AS status,
    movie IS NULL AS corrupt
  FROM film_bundles
), flat AS (
  SELECT file_name, fetched_at, id, title, tagline, release_date,
    CASE WHEN trim(array_to_string(g_l, '|'), ' ') <> '' THEN array_to_string(g_l, '|') END
      AS genres,
    CASE WHEN trim(coll_raw, ' ') <> '' THEN coll_raw END AS belongs_to_collection,
    original_language,
    budget / 1000000.0 AS budget_musd, revenue / 1000000.0 AS revenue_musd,
    CASE WHEN trim(array_to_string(pc_l, '|'), ' ') <> '' THEN array_to_string(pc_l, '|') END
      AS production_companies,
    CASE WHEN trim(array_to_string(pn_l, '|'), ' ') <> '' THEN array_to_string(pn_l, '|') END
      AS production_countries,
    vote_count, vote_average, popularity, runtime, overview,
    CASE WHEN trim(array_to_string(sl_l, '|'), ' ') <> '' THEN array_to_string(sl_l, '|') END
      AS spoken_languages,
    poster_path,
    CASE WHEN trim(array_to_string(c_l, '|'), ' ') <> '' THEN array_to_string(c_l, '|') END
      AS "cast",
    cast_size,
    CASE WHEN trim(dir_raw, ' ') <> '' THEN dir_raw END AS director,
    crew_size, status, budget, revenue, corrupt
  FROM cols
), scored AS (
  SELECT *,
    coalesce(id IS NOT NULL AND title IS NOT NULL AND trim(title, ' ') <> '', false) AS valid,
    ((id IS NOT NULL)::INT + (title IS NOT NULL)::INT + (tagline IS NOT NULL)::INT
      + (release_date IS NOT NULL)::INT + (genres IS NOT NULL)::INT
      + (belongs_to_collection IS NOT NULL)::INT + (original_language IS NOT NULL)::INT
      + (budget_musd IS NOT NULL)::INT + (revenue_musd IS NOT NULL)::INT
      + (production_companies IS NOT NULL)::INT + (production_countries IS NOT NULL)::INT
      + (vote_count IS NOT NULL)::INT + (vote_average IS NOT NULL)::INT
      + (popularity IS NOT NULL)::INT + (runtime IS NOT NULL)::INT
      + (overview IS NOT NULL)::INT + (spoken_languages IS NOT NULL)::INT
      + (poster_path IS NOT NULL)::INT + ("cast" IS NOT NULL)::INT
      + (cast_size IS NOT NULL)::INT + (director IS NOT NULL)::INT
      + (crew_size IS NOT NULL)::INT + (status IS NOT NULL)::INT
      + (budget IS NOT NULL)::INT + (revenue IS NOT NULL)::INT) AS nn
  FROM flat
), latest AS (
  SELECT * FROM scored WHERE valid
  QUALIFY row_number() OVER (PARTITION BY id
                             ORDER BY fetched_at DESC NULLS LAST, file_name DESC) = 1
), silver AS (
  SELECT id, title, tagline, release_date, genres, belongs_to_collection, original_language,
    budget_musd, revenue_musd, production_companies, production_countries, vote_count,
    vote_average, popularity, runtime, overview, spoken_languages, poster_path, "cast",
    cast_size, director, crew_size
  FROM latest
  WHERE status = 'Released' AND nn >= 10
), kpi AS (
  SELECT *, revenue_musd - budget_musd AS profit_musd,
    CASE WHEN budget_musd <> 0 THEN revenue_musd / budget_musd END AS roi
  FROM silver
)
"""

BUILD_SILVER_SQL = SILVER_SQL + "SELECT * EXCLUDE (profit_musd, roi) FROM kpi"

NULL_PROFILE_SQL = SILVER_SQL + "SELECT " + ", ".join(
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in COMPLETENESS_COLUMNS) + " FROM flat"

KEY_PROFILE_SQL = SILVER_SQL + """
SELECT 'bronze' AS stage, count(*) AS n_rows,
  count(DISTINCT movie.id) + max((movie.id IS NULL)::INT) AS n_distinct_keys FROM film_bundles
UNION ALL
SELECT 'silver', count(*), count(DISTINCT id) FROM kpi"""

QUARANTINE_BUNDLES_SQL = SILVER_SQL + """
, winners AS (SELECT file_name FROM latest)
SELECT file_name, id AS movie_id, CASE
    WHEN corrupt THEN 'corrupt'
    WHEN NOT valid THEN 'missing_key'
    WHEN file_name NOT IN (SELECT file_name FROM winners) THEN 'superseded'
    WHEN nn < 10 THEN 'sparse'
    ELSE 'not_released' END AS reason
FROM scored
WHERE corrupt OR NOT valid OR file_name NOT IN (SELECT file_name FROM winners) OR nn < 10
  OR status IS DISTINCT FROM 'Released'"""
BUILD_KPI_SQL = SILVER_SQL + "SELECT * FROM kpi"
