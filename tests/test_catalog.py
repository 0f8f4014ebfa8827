"""Past states, estimates, reply profiles, logged merges and the refresh of the whole catalog."""

import json
import math

import pytest
from reelbase.plans.incremental import SilverTable
from reelbase.plans.silver import BUILD_KPI_SQL, kpi, silver
from tests.bundles import bronze, credits, movie


def walk(value, path=""):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path:
        yield path, kinds.get(type(value), "number")
    for name, inner in value.items() if isinstance(value, dict) else ():
        yield from walk(inner, f"{path}.{name}" if path else name)
    for inner in value if isinstance(value, list) else ():
        yield from walk(inner, f"{path}[]")


def test_logged_merge(spark, tmp_path):
    table = SilverTable(spark, f"file://{tmp_path}/silver")
    table.merge_bronze(bronze(spark, [(f"a{i}", movie(id=i), credits(), 100) for i in range(1, 6)] + [("b", movie(id=6, status="Planned"), credits(), 1)]))
    new = bronze(spark, [("n1", movie(id=1, title="New"), credits(), 200), ("n2", movie(id=2, status="Planned"), credits(), 200),
                         ("n3", movie(id=3), credits(), 100), ("n4", movie(id=4), credits(), None), ("n6", movie(id=6), credits(), 2),
                         ("n7", movie(id=7), credits(), None), ("n8", movie(id=8, status="Planned"), credits(), 5), ("n9", None, None, None)])
    want = {(1, "replaced", 200), (2, "removed", 200), (6, "inserted", 2), (7, "inserted", None)}
    merge = table.table.merge

    def stopped(rows):
        raise RuntimeError("stopped on purpose")

    table.table.merge = stopped
    with pytest.raises(RuntimeError):
        table.merge_logged(new, "one")
    table.table.merge = merge
    for _ in range(2):
        assert {tuple(r)[1:] for r in table.merge_logged(new, "one").collect()} == want
    assert table.merge_logged(new, "two").count() == 0 and table.changes().count() == len(want)
    assert {r.id: r.title for r in table.read().collect()} == {1: "New", 3: "Film", 4: "Film", 5: "Film", 6: "Film", 7: "Film"}
