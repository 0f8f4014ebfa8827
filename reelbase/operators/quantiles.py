"""Exact quantiles without buffering a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer; with few, huge groups that is one task holding a large
part of the table. Here the exact order statistics are found in two cheap
passes instead:

1. a bounded-memory sketch (``percentile_approx``) gives, per group and
   quantile, a value window ``[lo, hi]`` certain to contain the wanted order
   statistics, together with the group size;
2. one pass counts the values below ``lo`` and the occurrences of each
   distinct value inside the window (a grouped count, partially aggregated
   before the shuffle). The window spans only a small fraction of the ranks,
   so the order statistic is read off a short cumulative count.

Quantiles use linear interpolation between order statistics at 0-based
position ``p * (n - 1)``, like NumPy's default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbase.session import cut_lineage

SKETCH_ACCURACY = 10_000

# Largest bounds table (groups x quantiles) that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                    accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group: ``n`` and one column ``q<i>`` per probability in ``probs``.

    NULL values are ignored; groups without values are absent.
    """
    # The values are read twice (sketch, then selection): materialise them once.
    vals = cut_lineage(df.where(F.col(value).isNotNull()).select(group, F.col(value).alias("_x")))
    margin = 3.0 / accuracy
    lo_p = [max(0.0, p - margin) for p in probs]
    hi_p = [min(1.0, p + margin) for p in probs]
    sketch = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_x", hi_p, accuracy).alias("_hi"),
        F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    # One row per group: materialise it and count, so the bounds table is
    # broadcast only when its size is known to be small. Few, huge groups are
    # exactly the case where a shuffle join would put a group in one task.
    sketch = cut_lineage(sketch)
    small_bounds = sketch.count() * len(probs) <= BROADCAST_MAX_ROWS
    # One row per (group, quantile): the window and the two wanted positions.
    # When the group is small enough for the sketch to be exact, the window is
    # widened to the whole value range, which is still exact and cheap.
    bounds = sketch.select(
        group, "n",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(i) for i in range(len(probs))]).alias("qi"),
            F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
            F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))).alias("b"),
        "_min", "_max")
    small = F.col("n") <= F.lit(accuracy)
    bounds = bounds.select(
        group, "n", F.col("b.qi").alias("qi"), F.col("b.p").alias("p"),
        F.when(small, F.col("_min")).otherwise(F.col("b.lo")).alias("lo"),
        F.when(small, F.col("_max")).otherwise(F.col("b.hi")).alias("hi"))
    bounds = bounds.withColumns({
        "pos": F.col("p") * (F.col("n") - 1),
    }).withColumns({
        "k0": F.floor("pos").cast("bigint"),
        "k1": F.ceil("pos").cast("bigint"),
    })
    narrow = bounds.select(group, "qi", "lo", "hi")
    tagged = vals.join(F.broadcast(narrow) if small_bounds else narrow, group)
    below = (tagged.groupBy(group, "qi")
             .agg(F.count_if(F.col("_x") < F.col("lo")).alias("below")))
    window = (tagged.where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
              .groupBy(group, "qi", "_x").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy(group, "qi").orderBy("_x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (window.join(below, [group, "qi"])
           .withColumn("_end", F.col("below") + F.sum("cnt").over(w))
           .withColumn("_start", F.col("_end") - F.col("cnt")))
    picked = (cum.join(bounds, [group, "qi"])
              .groupBy(group, "qi", "n", "pos", "k0")
              .agg(F.max(F.when((F.col("_start") <= F.col("k0")) & (F.col("k0") < F.col("_end")),
                                F.col("_x"))).alias("v0"),
                   F.max(F.when((F.col("_start") <= F.col("k1")) & (F.col("k1") < F.col("_end")),
                                F.col("_x"))).alias("v1")))
    q = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("pos") - F.col("k0"))
    return (picked.groupBy(group, "n")
            .pivot("qi", list(range(len(probs))))
            .agg(F.first(q))
            .select(group, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]))
