"""Frequency counts and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import split_tokens


def value_counts(df: DataFrame, col: str, top_n: int | None = 20,
                 drop_nulls: bool = False) -> DataFrame:
    """The ``top_n`` most frequent values of ``col`` (NULL is a value unless dropped).

    Ordered by count descending, then value ascending with NULL last.
    """
    src = df.where(F.col(col).isNotNull()) if drop_nulls else df
    out = (src.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.col("count").desc(), F.col(col).asc_nulls_last()))
    return out.limit(top_n) if top_n is not None else out


def token_counts(df: DataFrame, col: str, out_col: str) -> DataFrame:
    """Occurrences of each token of a pipe-string column.

    NULL adds nothing, empty tokens count as ``""``, repeats within a row
    count each time. Ordered by count descending, then token.
    """
    return (df.select(F.explode(split_tokens(col)).alias(out_col))
            .groupBy(out_col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(out_col).asc()))


def distinct_tokens(col: str, non_empty: bool = False):
    """Column: the distinct tokens of a pipe-string column (optionally non-empty)."""
    toks = F.array_distinct(split_tokens(col))
    if non_empty:
        toks = F.filter(toks, lambda t: t != "")
    return toks
