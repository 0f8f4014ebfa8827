"""Person jobs against brute-force versions computed in Python."""

from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbase.operators import graph
from reelbase.plans import persons


@pytest.fixture(scope="module")
def incidence(spark, sf01):
    inc = persons.cast_incidence(spark.read.parquet(f"{sf01}/film_bundles.parquet"))
    return inc, [tuple(r) for r in inc.collect()]


def _adjacency(pairs):
    casts = defaultdict(set)
    for m, p in pairs:
        casts[m].add(p)
    adj = defaultdict(lambda: defaultdict(int))
    people = set()
    for cast in casts.values():
        people |= cast
        for a in cast:
            for b in cast:
                if a != b:
                    adj[a][b] += 1
    return people, adj


def test_components_match_union_find(spark, incidence):
    df, pairs = incidence
    people, adj = _adjacency(pairs)
    parent = {p: p for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a in adj:
        for b in adj[a]:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in people:
        groups[find(p)].append(p)
    want = {p: min(g) for g in groups.values() for p in g}
    got = {r["person_id"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == want


def test_hops_match_bfs(spark, incidence):
    df, pairs = incidence
    people, adj = _adjacency(pairs)
    source = sorted(people)[len(people) // 2]
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r["person_id"]: r["hops"] for r in graph.hops_from(df, source).collect()}
    assert got == dist
    assert graph.hops_from(df, -12345).count() == 0


def test_pagerank_matches_power_iteration(spark, incidence):
    df, pairs = incidence
    _, adj = _adjacency(pairs)
    verts = sorted(v for v in adj if adj[v])
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    m = np.zeros((n, n))
    for u in verts:
        w = sum(adj[u].values())
        for v, c in adj[u].items():
            m[idx[v], idx[u]] = c / w
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = 0.15 / n + 0.85 * m @ r
    got = {row["person_id"]: row["rank"] for row in graph.pagerank(df).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-3)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_approx_distinct_persons_within_two_percent(spark, sf01):
    b = spark.read.parquet(f"{sf01}/film_bundles.parquet").where(F.col("credits").isNotNull())
    ids = b.select(F.explode(F.concat(F.coalesce(F.col("credits.cast.id"), F.array()),
                                      F.coalesce(F.col("credits.crew.id"), F.array()))).alias("i"))
    exact_all = ids.where(F.col("i").isNotNull()).distinct().count()
    exact_cast = (b.select(F.explode("credits.cast.id").alias("i"))
                  .where(F.col("i").isNotNull()).distinct().count())
    got = persons.approx_distinct_persons(spark, sf01).first()
    assert abs(got["n_persons"] - exact_all) <= 0.02 * exact_all
    assert abs(got["n_cast_persons"] - exact_cast) <= 0.02 * exact_cast


def test_top_cast_appearances_bounds(spark, sf01):
    b = spark.read.parquet(f"{sf01}/film_bundles.parquet").where(F.col("credits").isNotNull())
    entries = b.select(F.explode("credits.cast.id").alias("p"))
    total = entries.count()
    exact = {r["p"]: r["count"] for r in entries.where(F.col("p").isNotNull())
             .groupBy("p").count().collect()}
    got = {r["person_id"]: r["est_count"]
           for r in persons.approx_top_cast_appearances(spark, sf01).collect()}
    must = {p for p, c in exact.items() if c > 0.01 * total}
    assert must <= set(got) and len(got) <= 20
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * total
        assert exact[p] >= 0.005 * total


def test_long_chain_is_one_component(spark):
    casts = spark.createDataFrame([(m, p) for m in range(300) for p in (m, m + 1)], "movie_id long, person_id long")
    got = {r["component"] for r in graph.connected_components(casts).collect()}
    assert got == {0}


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    # A long chain with a hub: passing ranks on takes more than 60 rounds here.
    pairs = [(m, p) for m in range(60) for p in (m, m + 1)] + [(100 + m, p) for m in range(30) for p in (0, 200 + m)]
    df = spark.createDataFrame(pairs, "movie_id long, person_id long")
    stored = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda frame: stored.append(1) or cut(frame))
    monkeypatch.setattr(graph, "MEMBERS_A_BLOCK", 50)  # several blocks
    got = {r["person_id"]: r["rank"] for r in graph.pagerank(df).collect()}
    assert len(stored) < 40
    near = defaultdict(list)
    casts = defaultdict(list)
    for m, p in pairs:
        casts[m].append(p)
    for a, b in casts.values():
        near[a].append(b)
        near[b].append(a)
    for v, others in near.items():
        assert got[v] == pytest.approx(0.15 / len(near) + 0.85 * sum(got[u] / len(near[u]) for u in others), rel=1e-5)
