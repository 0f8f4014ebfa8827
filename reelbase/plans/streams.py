"""Streaming jobs over the stored tables, each run to completion.

Each job starts a Structured Streaming query over a stored table as its
source (``availableNow``: all data present, in as many micro-batches as the
source yields), waits for it, and returns the table the stream maintains.
State and sink live under ``root``, where a later call goes on with what is new;
by default that is a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbase.plans.incremental import SilverTable
from reelbase.session import work_dir
from reelbase.sources import tables
from reelbase.streaming.silver_stream import bronze_stream, run_silver_stream


def stream_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver maintained from Bronze read as a stream."""
    root = root or work_dir(spark, "stream_silver")
    silver = SilverTable(spark, root)
    source = bronze_stream(spark, tables.table_path(data_dir, tables.BRONZE))
    run_silver_stream(spark, source, silver, f"{root}/checkpoint").awaitTermination()
    return silver.read()


def stream_ingest_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Download status maintained while replies stream in."""
    from reelbase.streaming.silver_stream import parquet_stream
    from reelbase.streaming.status_stream import StatusTracker, run_status_stream
    root = root or work_dir(spark, "stream_ingest_status")
    tracker = StatusTracker(spark, root, tables.requests(spark, data_dir),
                            tables.bronze(spark, data_dir))
    tracker.start()
    replies = tables.responses(spark, data_dir)
    source = parquet_stream(spark, tables.table_path(data_dir, tables.RESPONSES), replies.schema)
    run_status_stream(source, tracker, f"{root}/checkpoint").awaitTermination()
    return tracker.read()


def stream_hourly_fetches(spark: SparkSession, data_dir: str, hot_id: int = 4242,
                          root: str | None = None) -> DataFrame:
    """Fetches per hour of fetch time from Bronze read as a stream."""
    from reelbase.sources.keyed import KeyedTable
    from reelbase.streaming.hourly_stream import (
        hourly_counts_stream,
        hourly_summary,
        run_hourly_stream,
    )
    root = root or work_dir(spark, "stream_hourly_fetches")
    sink = KeyedTable(spark, f"{root}/hour_movie_counts", ["window_start", "movie_id"],
                      schema="window_start timestamp, movie_id bigint, n bigint")
    counts = hourly_counts_stream(bronze_stream(spark, tables.table_path(data_dir, tables.BRONZE)))
    run_hourly_stream(counts, sink, f"{root}/checkpoint").awaitTermination()
    return hourly_summary(sink.read(), hot_id)


STREAM_HOURLY_FETCHES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, to_timestamp(fetched_at))::TIMESTAMP AS window_start,
  count(*) AS n_fetches, count(DISTINCT movie.id) AS n_movies,
  count(*) FILTER (WHERE movie.id = 4242) AS n_hot
FROM film_bundles WHERE fetched_at IS NOT NULL GROUP BY 1 ORDER BY 1"""
