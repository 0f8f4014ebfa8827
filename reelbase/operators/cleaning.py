"""Row rules of the Silver build and the version selection they rely on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_valid_key(id_col: str = "id", title_col: str = "title") -> Column:
    """A non-NULL id and a title that is neither NULL nor only spaces."""
    return (F.col(id_col).isNotNull() & F.col(title_col).isNotNull()
            & (F.trim(F.col(title_col)) != ""))


def drop_invalid_keys(df: DataFrame, id_col: str = "id", title_col: str = "title") -> DataFrame:
    """Keep rows with a usable id and title (id 0 is a valid id)."""
    return df.where(has_valid_key(id_col, title_col))


def version_order(time_col: str = "fetched_at", tie_col: str = "file_name") -> Column:
    """Ordering key of versions: later fetch wins, then the greater tie column.

    A NULL fetch time sorts below every known time.
    """
    return F.struct(F.col(time_col), F.col(tie_col))


def latest_per_key(df: DataFrame, key: str = "id", time_col: str = "fetched_at",
                   tie_col: str = "file_name", together: bool = True) -> DataFrame:
    """Keep the latest version of each key.

    With ``together`` the columns travel as one value, which suits results that
    need them all. Without, each is picked on its own, so Spark leaves out of the
    shuffle what the result doesn't use; both need ``tie_col`` to tell versions apart.

    Written as ``max_by`` in a grouped aggregate, which Spark splits into a
    partial aggregate before the shuffle and a final one after it. A hot key
    with millions of versions therefore ships at most one row per input
    partition instead of landing whole in one task, unlike a window over the
    key.
    """
    if not together:
        order = f"struct(`{time_col}`, `{tie_col}`)"
        return df.groupBy(key).agg(*[F.expr(f"max_by(`{c}`, {order})").alias(c)
                                     for c in df.columns if c not in (key, time_col, tie_col)])
    others = ", ".join(f"`{c}`" for c in df.columns if c != key)
    pick = f"max_by(struct({others}), struct(`{time_col}`, `{tie_col}`)) AS _v"
    return df.groupBy(key).agg(F.expr(pick)).selectExpr(f"`{key}`", "_v.*")


def non_null_count(cols: Sequence[str]) -> Column:
    """Number of non-NULL values among ``cols`` (NaN counts as present)."""
    return F.expr(" + ".join(f"CAST(`{c}` IS NOT NULL AS INT)" for c in cols))
