"""Keyword search over movies, answered from a stored word index.

The index has ``words`` (word, id, n: how often a movie uses a word), sorted by word so that a search reads only
its words' row groups, and ``movies`` (id, title, n_words). Scores are BM25.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.plans.silver import SILVER_SQL, silver
from reelbase.session import cut_lineage, work_dir

SEARCH_TEXT = "Secret lantern, HARBOR"
ROWS_A_FILE = 1 << 20  # of the word table; each file is sorted by one task
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters, marks and numbers. Accents count."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def write_word_index(movies: DataFrame, root: str) -> None:
    """Index title, tagline and overview of ``movies``, one row for each id, under ``root``."""
    text = F.concat_ws(" ", "title", "tagline", "overview")
    words = movies.select("id", "title", F.array_sort(words_of(text)).alias("words"))
    # A movie's words stand in its row, sorted, so they are counted there: by where each run of a word begins.
    begins = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                      lambda i: (i >= 0) & ~F.get("words", i).eqNullSafe(F.get("words", i - 1)))
    words = cut_lineage(words.select("id", "title", "words", F.when(F.size("words") > 0, begins).alias("begins")))
    words.select("id", "title", F.size("words").alias("n_words")).write.mode("overwrite").parquet(f"{root}/movies")
    ends = F.transform("begins", lambda at, i: F.coalesce(F.get("begins", i + 1), F.size("words")))
    total = words.agg(F.sum(F.array_size("begins"))).first()[0] or 0
    (words.select("id", F.explode(F.arrays_zip("begins", ends.alias("ends"))).alias("run"), "words")
     .select(F.get("words", F.col("run.begins")).alias("word"), "id",
             (F.col("run.ends") - F.col("run.begins")).cast("long").alias("n"))
     .repartitionByRange(total // ROWS_A_FILE + 1, "word", "id").sortWithinPartitions("word", "id")  # frequent words span files
     .write.mode("overwrite").parquet(f"{root}/words"))


def search_words(spark: SparkSession, root: str, text: str) -> DataFrame:
    """Movies of the index under ``root`` with a word of ``text``: id, title, n_matched, score; best first.

    A text without words finds nothing.
    """
    wanted = spark.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    movies = spark.read.parquet(f"{root}/movies")
    found = spark.read.parquet(f"{root}/words").where(F.col("word").isin(wanted))
    total, mean = movies.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    holders = found.groupBy("word").count().collect()  # a row for each word searched for
    weight = F.lit(0.0)
    for word, n in holders:
        weight = F.when(F.col("word") == word, math.log(1 + (total - n + 0.5) / (n + 0.5))).otherwise(weight)
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.lit(mean)
    score = weight * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)
    return (found.join(movies, "id").groupBy("id", "title")
            .agg(F.count(F.lit(1)).cast("int").alias("n_matched"), F.sum(score).alias("score"))
            .orderBy(F.desc("score"), "id"))


def keyword_search(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT, root: str | None = None) -> DataFrame:
    """Index the Silver movies under ``root`` and search them for ``text``."""
    root = (root or work_dir(spark, "word-index")).rstrip("/")
    write_word_index(silver(spark, data_dir), root)
    return search_words(spark, root, text)


KEYWORD_SEARCH_SQL = SILVER_SQL + r"""
, words AS (
  SELECT id, title, unnest(regexp_extract_all(concat_ws(' ', title, tagline, overview), '[\p{L}\p{M}\p{N}]+')) AS w FROM kpi),
counts AS (SELECT id, title, lower(w) AS w, count(*) AS f FROM words GROUP BY ALL),
lengths AS (SELECT id, count(*) AS l FROM words GROUP BY id),
totals AS (SELECT count(*) AS n, (SELECT count(*) FROM words) / count(*) AS a FROM kpi),
found AS (SELECT *, count(*) OVER (PARTITION BY w) AS d FROM counts WHERE w IN ('secret', 'lantern', 'harbor'))
SELECT id, title, count(*)::int AS n_matched,
       sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)) AS score
FROM found JOIN lengths USING (id), totals GROUP BY id, title ORDER BY score DESC, id
"""
