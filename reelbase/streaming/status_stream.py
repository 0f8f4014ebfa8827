"""Download status kept up to date while replies stream in.

Every micro-batch of captured replies is folded into a keyed table holding,
per id, the deciding (latest) details reply; the statuses of the ids touched
by the batch are then recomputed and upserted into the status table. Both
merges are idempotent and order-independent (the latest fetch decides,
whatever the arrival order), so replays after a failure change nothing.
Which ids have landed is read from Bronze once per start, not per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.plans.ingest import landed_ids, requested_ids, status_from
from reelbase.session import cut_lineage
from reelbase.sources import responses as R
from reelbase.sources.keyed import KeyedTable


class StatusTracker:
    """Deciding replies and statuses under ``root`` for a fixed set of requests."""

    def __init__(self, spark: SparkSession, root: str, requests: DataFrame, bronze: DataFrame):
        self.spark = spark
        self.ids = requested_ids(requests)
        self.landed = landed_ids(bronze).select("movie_id", F.lit(True).alias("_landed"))
        self.replies = KeyedTable(
            spark, f"{root}/deciding_replies", ["movie_id"], R.reply_order(),
            schema="movie_id bigint, fetched_at bigint, http_status int, body_hash string, ok boolean, "
                   "is_empty_object boolean")
        self.status = KeyedTable(spark, f"{root}/status", ["movie_id"],
                                 schema="movie_id bigint, status string")

    def start(self) -> None:
        """Status of every requested id from the replies stored so far, none at first."""
        self.ids = cut_lineage(self.ids)
        self.landed = cut_lineage(self.landed.join(self.ids, "movie_id", "left_semi"))
        self.status.merge(status_from(self.ids, self.landed, self._deciding()))

    def _deciding(self) -> DataFrame:
        return self.replies.read().select("movie_id", "http_status", "ok", "is_empty_object")

    def merge_replies(self, batch: DataFrame) -> None:
        details = batch.where(F.col("endpoint") == R.DETAILS)
        self.replies.merge(R.latest_replies(details).select(
            "movie_id", "fetched_at", "http_status", "body_hash", "ok", "is_empty_object"))
        touched = self.ids.join(details, "movie_id", "left_semi")
        deciding = self._deciding().join(touched, "movie_id", "left_semi")
        self.status.merge(status_from(touched, self.landed, deciding))

    def read(self) -> DataFrame:
        return self.status.read().select("movie_id", "status")


def run_status_stream(source: DataFrame, tracker: StatusTracker, checkpoint: str,
                      available_now: bool = True):
    writer = (source.writeStream
              .foreachBatch(lambda batch, _epoch: tracker.merge_replies(batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
