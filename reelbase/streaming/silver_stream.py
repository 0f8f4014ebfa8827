"""Silver maintained continuously from Bronze read as a stream.

Each micro-batch of Bronze rows is merged into the stored Silver table with
``SilverTable.merge_bronze``. The merge is idempotent and keeps the latest
fetch per id, so a batch replayed after a failure, or late rows with older
fetch times, never corrupt the result. Progress is tracked in the query's
checkpoint, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbase.plans.incremental import SilverTable
from pyspark.sql.types import StructType

from reelbase.schemas import BRONZE_SCHEMA
from reelbase.sources.files import is_file


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Bronze Parquet files as a stream (new files are picked up as they land).

    ``path`` is the Bronze folder; a single-file dataset is streamed from its
    folder, restricted to that file name.
    """
    return parquet_stream(spark, path, BRONZE_SCHEMA, max_files_per_trigger)


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet dataset (folder, or one file) as a file stream source."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_silver_stream(spark: SparkSession, source: DataFrame, silver: SilverTable,
                      checkpoint: str, available_now: bool = True):
    """Start (or resume) the stream that merges Bronze into ``silver``."""
    writer = (source.writeStream
              .foreachBatch(lambda batch, _epoch: silver.merge_bronze(batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
