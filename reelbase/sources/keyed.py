"""Keyed Parquet tables: merges are appended, reads keep the latest row per key.

Each merge writes only its own rows, as one new folder. The folder counts from
the moment Spark's commit marks it as complete, so a merge that stops halfway
leaves the table as it was, and no stored row is ever moved or replaced. After a
number of merges, the current rows are written out once as a full folder and
later reads start from there. Older folders stay for readers that still use them;
a retention rule of the storage may remove those before the newest ``full-`` one.

One job at a time may merge into a table; any number may read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.sources.files import complete_folders

MERGE = "_merge"  # number of the merge that brought a row


def latest_by(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Per key the row with the greatest ``order`` (partially aggregated)."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_v"))
            .select(*keys, *[F.col("_v").getField(c).alias(c) for c in others]))


class KeyedTable:
    """A Parquet table at ``path`` with one row per ``keys``.

    Per key the row with the greatest ``order`` counts, and of equal ones (or
    without an order) the one merged last, so merging rows again changes nothing.
    ``schema`` is the DDL of the rows, for reads before the first merge.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Column | None = None,
                 schema: str | None = None, merges_per_full: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = F.col(MERGE) if order is None else F.struct(order, F.col(MERGE))
        self.schema = schema
        self.merges_per_full = merges_per_full

    def _folders(self) -> list[str]:
        """Names of the folders that make up the table: the newest full one and the merges after it."""
        names = sorted(complete_folders(self.spark, self.path), key=lambda n: (_number(n), n.startswith("full-")))
        full = max((i for i, n in enumerate(names) if n.startswith("full-")), default=0)
        return names[full:]

    def _rows(self, folders: list[str]) -> DataFrame:
        stored = self.spark.read.parquet(*[f"{self.path}/{n}" for n in folders])
        if len(folders) == 1:  # each folder has one row per key
            return stored
        return latest_by(stored, self.keys, self.order)

    def exists(self) -> bool:
        return bool(self._folders())

    def read(self) -> DataFrame:
        folders = self._folders()
        if folders:
            return self._rows(folders).drop(MERGE)
        if self.schema is None:
            raise ValueError(f"keyed table {self.path} has not been written yet")
        return self.spark.createDataFrame([], self.schema)

    def merge(self, incoming: DataFrame) -> None:
        """Add the rows of ``incoming``; the cost depends on them alone, but for the full write now and then."""
        folders = self._folders()
        number = _number(folders[-1]) + 1 if folders else 1
        rows = latest_by(incoming.withColumn(MERGE, F.lit(number)), self.keys, self.order)
        self._write(rows, f"merge-{number:09d}")
        folders = self._folders()
        if len(folders) > self.merges_per_full:
            self._write(self._rows(folders), f"full-{number:09d}")

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.parquet(f"{self.path}/{name}-{uuid.uuid4().hex[:8]}")


def _number(folder: str) -> int:
    return int(folder.split("-")[1])
