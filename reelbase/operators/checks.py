"""Guards that fail fast with a clear message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def require_numbers(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` unless every name is a numeric column; runs no Spark job."""
    kinds = {f.name: f.dataType for f in df.schema}
    wrong = [f"{n} ({kinds[n].simpleString() if n in kinds else 'absent'})" for n in names
             if not isinstance(kinds.get(n), NumericType)]
    if wrong:
        raise ValueError("numeric columns needed: " + ", ".join(wrong))


def require_rows(df: DataFrame, source: str) -> DataFrame:
    """Raise ``ValueError`` naming ``source`` when ``df`` has no rows.

    ``isEmpty`` stops at the first row found, so the check reads little.
    """
    if df.isEmpty():
        raise ValueError(f"no rows read from {source}")
    return df


def require_matches(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example when a row of ``df`` has no row in ``other`` with the same keys."""
    lost = df.join(other, list(keys), "left_anti").select(*keys).head()
    if lost is not None:
        raise ValueError(f"nothing found for {lost.asDict()}")
