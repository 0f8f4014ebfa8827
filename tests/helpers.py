import math

import pandas as pd

from tests.conftest import duck


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return float(v)
    if hasattr(v, "isoformat"):
        s = str(v)
        return s[:10] if s.endswith("00:00:00") or len(s) == 10 else s[:19]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(pdf: pd.DataFrame) -> list:
    return [tuple(_norm(x) for x in r) for r in pdf.astype(object).itertuples(index=False)]


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """Spark result equals the DuckDB statement over the same tables."""
    sp = spark_df.toPandas()
    dk = duck(data_dir).sql(sql).df()
    assert list(sp.columns) == list(dk.columns)
    a, b = rows(sp), rows(dk)
    assert len(a) == len(b)
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
    return sp


def _sort_key(row):
    return repr(tuple(float(f"{v:.4g}") if isinstance(v, float) else v for v in row))


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
            and not isinstance(x, bool) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y
