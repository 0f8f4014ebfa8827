"""Exact top-k Jaccard neighbours against brute force."""

import random

import pytest
from reelbase.plans import gold
from reelbase.plans.silver import silver


def brute(sets, k):
    out = {}
    for a, sa in sets.items():
        scored = []
        for b, sb in sets.items():
            if a != b:
                inter = len(sa & sb)
                if inter:
                    scored.append((-inter / len(sa | sb), b))
        out[a] = [(b, -s) for s, b in sorted(scored)[:k]]
    return out


def spark_result(df, id_col="id"):
    got = {}
    for r in df.orderBy(id_col, "rank").collect():
        got.setdefault(r[id_col], []).append((r["similar_id"], r["similarity"]))
    return got


def assert_same(got, want):
    assert set(got) == {a for a, v in want.items() if v}
    for a, v in want.items():
        if v:
            assert [b for b, _ in got[a]] == [b for b, _ in v]
            assert [s for _, s in got[a]] == pytest.approx([s for _, s in v])


def test_similar_movies_match_brute_force(spark, sf01):
    rows = silver(spark, sf01).select("id", "genres", "cast").collect()
    sets = {}
    for r in rows:
        s = {"g:" + t for t in (r["genres"] or "").split("|") if t} if r["genres"] else set()
        s |= {"c:" + t for t in (r["cast"] or "").split("|") if t} if r["cast"] else set()
        if s:
            sets[r["id"]] = s
    got = spark_result(gold.similar_movies(spark, sf01))
    assert_same(got, brute(sets, 5))
