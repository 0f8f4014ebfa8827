"""Version histories of keys whose rows arrive over time.

``sequence`` numbers each key's rows in order and gives every row the values
of the next one. A window partitioned by the key would put every version of
a hot key (one refetched movie can hold a large share of all rows) into one
task. Instead the rows are range-partitioned on (key, order), which splits a
hot key across balanced partitions; each piece is sequenced locally and a
small per-piece summary (one row per key and partition) supplies the offsets
and the first row of the following piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbase.session import cut_lineage


def sequence(df: DataFrame, key: str, order_cols: Sequence[str], carry: Sequence[str],
             n_partitions: int | None = None) -> DataFrame:
    """Add ``version`` (1-based position within the key) and ``next_<c>`` for ``carry``.

    ``next_<c>`` is the value of ``c`` in the key's next row (NULL for the
    last row). Ordering is by ``order_cols`` ascending.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order_cols).withColumn("_pid", F.spark_partition_id())
    # Pin the partition assignment: both branches below must see the same one.
    ranged = cut_lineage(ranged)
    w = Window.partitionBy("_pid", key).orderBy(*order_cols)
    local = ranged.withColumns({
        "_rn": F.row_number().over(w),
        "_has_next": F.lead(F.lit(True)).over(w),
        **{f"_next_{c}": F.lead(c).over(w) for c in carry},
    })
    pieces = (ranged.groupBy("_pid", key)
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.min_by(F.struct(*carry), F.struct(*order_cols)).alias("_first")))
    wk = Window.partitionBy(key).orderBy("_pid")
    pieces = pieces.select(
        "_pid", key,
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lead("_first").over(wk).alias("_following"))
    out = local.join(pieces, ["_pid", key])
    nexts = {f"next_{c}": F.when(F.col("_has_next"), F.col(f"_next_{c}"))
             .otherwise(F.col("_following").getField(c)) for c in carry}
    return (out.withColumns({"version": (F.col("_rn") + F.col("_before")).cast("int"), **nexts})
            .drop("_pid", "_rn", "_has_next", "_before", "_following",
                  *[f"_next_{c}" for c in carry]))


def first_and_last(df: DataFrame, key: str, time_col: str, tie_col: str,
                   cols: Sequence[str]) -> DataFrame:
    """Per key: row count, and ``cols`` of the first and the last row.

    First is the smallest (time, tie); last the greatest. Partially
    aggregated, so a hot key is reduced before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col(time_col), F.col(tie_col))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(payload, order).alias("first"),
        F.max_by(payload, order).alias("last"))
