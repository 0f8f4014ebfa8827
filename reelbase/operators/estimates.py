"""A fitted linear model whose estimate for a row never uses that row's own value."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _weighted(values: list[Column], weights) -> Column:
    return sum((v * float(w) for v, w in zip(values[1:], weights[1:])), values[0] * float(weights[0]))


def leave_one_out(df: DataFrame, features: list[Column], target: Column, ridge: float = 0.01) -> Column:
    """Least-squares estimate of ``target`` for every row of ``df``, as a column.

    The model is fitted on the rows with a target. For such a row, the estimate is that of the model
    fitted on all others; it follows from the one fit and the row's features, so no row is left out by
    really fitting again. ``features`` must have no NULLs. ``ridge`` keeps the fit stable when there
    are few rows. NULL everywhere if fewer than two rows have a target.

    One aggregation gives the sums of products that the fit needs: a single row, whose size
    depends on the number of features alone.
    """
    n = len(features)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    known = df.select(*[f.cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                      target.cast("double").alias("y")).where(F.col("y").isNotNull())
    sums = known.agg(F.count(F.lit(1)), *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs],
                     *[F.sum(F.col(f"x{i}") * F.col("y")) for i in range(n)]).first()
    if sums[0] < 2:
        return F.lit(None).cast("double")
    products = np.zeros((n, n))
    for (i, j), value in zip(pairs, sums[1:]):
        products[i, j] = products[j, i] = value
    inverse = np.linalg.inv(products + ridge * np.eye(n))
    fitted = _weighted(features, inverse @ np.array(sums[1 + len(pairs):]))
    # How much the row's own value weighs in its fitted value.
    own = _weighted([features[i] * features[j] for i, j in pairs],
                    [inverse[i, j] * (1 if i == j else 2) for i, j in pairs])
    return F.when(target.isNull(), fitted).otherwise((fitted - own * target) / (1 - own))
