"""Silver kept up to date incrementally, by batch merges or from a stream.

The stored Silver table is a keyed table (see ``sources.keyed``) holding, per
movie id, the latest version that passed the key rule, with an ``in_silver``
flag. Merging new Bronze rows writes only those: a newer version replaces the
stored one, an older (late) one never does, and an id whose latest version is
unreleased or too sparse drops out of Silver (its flag is off). Merges are
idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.cleaning import drop_invalid_keys, non_null_count, version_order
from reelbase.operators.nested import movie_columns
from reelbase.plans.silver import MIN_NON_NULL
from reelbase.schemas import COMPLETENESS_COLUMNS, SILVER_COLUMNS, SILVER_DDL
from reelbase.session import cut_lineage
from reelbase.sources.files import complete_folders
from reelbase.sources.keyed import KeyedTable, latest_by


class SilverTable:
    """Stored Silver under ``root``, keyed by movie id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = KeyedTable(spark, f"{root.rstrip('/')}/silver", ["id"], version_order())
        self.log_path = f"{root.rstrip('/')}/changes"

    def _versions(self, bronze_rows: DataFrame) -> DataFrame:
        """Rows with a usable id and title, each with whether it belongs in Silver."""
        return drop_invalid_keys(movie_columns(bronze_rows)).withColumn(
            "in_silver",
            (non_null_count(COMPLETENESS_COLUMNS) >= MIN_NON_NULL)
            & F.coalesce(F.col("status") == "Released", F.lit(False)))

    def merge_bronze(self, bronze_rows: DataFrame) -> None:
        """Merge Bronze rows (file_name, movie, credits, fetched_at) into Silver."""
        # The keyed merge keeps the latest version per id among the stored row
        # and all incoming ones, so the batch needs no separate pick.
        self.table.merge(self._versions(bronze_rows))

    def merge_logged(self, bronze_rows: DataFrame, merge: str) -> DataFrame:
        """Merge rows that were fetched later than the stored ones, log what changes, and return that.

        The log has a row for each movie id that came into Silver (inserted), left it (removed) or is now taken
        from a new bundle (replaced). ``merge`` names the batch. The log is written before the merge and
        once for each name, so a merge that is repeated after a stop is neither lost nor logged twice.
        """
        new = latest_by(self._versions(bronze_rows), ["id"], version_order())
        if self.table.exists():
            old = self.table.read().select("id", F.col("fetched_at").alias("_old_time"), F.col("in_silver").alias("_old"))
            new = new.join(old, "id", "left")
        else:
            new = new.withColumns({"_old_time": F.lit(None).cast("long"), "_old": F.lit(None).cast("boolean")})
        later = F.col("_old").isNull() | F.coalesce(F.col("fetched_at") > F.col("_old_time"),
                                                    F.col("fetched_at").isNotNull() & F.col("_old_time").isNull())
        new = cut_lineage(new.where(later))
        if not self._logged(merge):
            before = F.coalesce("_old", F.lit(False))
            change = (F.when(F.col("in_silver") & before, "replaced").when(F.col("in_silver"), "inserted")
                      .when(before, "removed"))
            (new.select(F.lit(merge).alias("merge"), F.col("id").alias("movie_id"), change.alias("change"), "fetched_at")
             .where(F.col("change").isNotNull()).write.parquet(f"{self.log_path}/{merge}@{uuid.uuid4().hex[:8]}"))
        self.table.merge(new.drop("_old_time", "_old"))
        return self.changes().where(F.col("merge") == merge)

    def _logged(self, merge: str | None = None) -> list[str]:
        """Complete folders of the log, of one merge or of all."""
        return [n for n in complete_folders(self.spark, self.log_path) if merge is None or n.rpartition("@")[0] == merge]

    def changes(self) -> DataFrame:
        """The log of all merges: merge, movie_id, change, fetched_at."""
        schema = "merge string, movie_id bigint, change string, fetched_at bigint"
        folders = [f"{self.log_path}/{n}" for n in self._logged()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The current Silver rows, in the Silver column order."""
        if not self.table.exists():
            return self.spark.createDataFrame([], SILVER_DDL)
        return self.table.read().where(F.col("in_silver")).select(*SILVER_COLUMNS)
