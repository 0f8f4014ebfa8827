"""Derived KPI columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.operators.checks import require_numbers


def profit_roi(df: DataFrame, revenue: str = "revenue_musd",
               budget: str = "budget_musd") -> DataFrame:
    """Add ``profit_musd`` (revenue - budget) and ``roi`` (revenue / budget).

    ROI is revenue over budget, not profit over budget. It is NULL for a NULL
    or zero budget or a NULL revenue; negative values stay.
    """
    require_numbers(df, revenue, budget)
    r, b = F.col(revenue), F.col(budget)
    return df.withColumns({
        "profit_musd": r - b,
        "roi": F.when(b != 0, F.try_divide(r, b)),
    })
