"""Fetches per hour of fetch time, counted from Bronze read as a stream.

The stream keeps one count per (hour, movie id) in watermarked state and
upserts each updated count into a keyed sink; the hourly figures (rows,
distinct movies, rows of one watched movie) are then a cheap aggregate of the
sink. Counting per movie in state keeps distinct-movie counts exact, which a
streaming distinct aggregate cannot do. Rows up to ``late_days`` behind the
newest fetch time seen are still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.sources.keyed import KeyedTable


def hourly_counts_stream(bronze: DataFrame, late_days: int = 45, hot_id: int = 4242
                         ) -> DataFrame:
    """Streaming per-(hour, movie) counts with a watermark of ``late_days`` plus a day."""
    rows = (bronze.where(F.col("fetched_at").isNotNull())
            .select(F.timestamp_seconds("fetched_at").alias("ts"),
                    F.col("movie.id").alias("movie_id")))
    return (rows.withWatermark("ts", f"{late_days + 1} days")
            .groupBy(F.window("ts", "1 hour").alias("w"), "movie_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "movie_id", "n"))


def run_hourly_stream(counts: DataFrame, sink: KeyedTable, checkpoint: str,
                      available_now: bool = True):
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, _epoch: sink.merge(batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_summary(sink_rows: DataFrame, hot_id: int = 4242) -> DataFrame:
    """Per hour: rows, distinct non-NULL movie ids and rows of ``hot_id``."""
    return (sink_rows.groupBy("window_start")
            .agg(F.sum("n").cast("bigint").alias("n_fetches"),
                 F.count("movie_id").alias("n_movies"),
                 F.coalesce(F.sum(F.when(F.col("movie_id") == hot_id, F.col("n"))),
                            F.lit(0)).cast("bigint").alias("n_hot"))
            .orderBy("window_start"))
