"""Co-cast graph measures computed on the movie-person incidence table.

Two persons are adjacent when they share a movie's cast. The pairs inside a
cast are never materialised: every measure is expressed through the
incidence table (one row per movie and person), so work grows with the
number of credits, not with the square of cast sizes, and a very frequent
person is just a hot join key that adaptive execution splits.

Iterative measures materialise the incidence table once and cut their
lineage every round through the shared checkpoint folder, so a lost executor
costs at most one round.
"""

from __future__ import annotations

import itertools
import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.session import cut_lineage

log = logging.getLogger(__name__)

MEMBERS_A_BLOCK = 1 << 21  # cast members whose values one task sums up in memory
LINKS_A_TASK = 1 << 14  # fewer links than that are not worth a task and files of their own


def edge_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b): the smallest node it is connected to.

    Alternating star steps: each node first hands its larger neighbours, then
    its smaller ones, over to the smallest node around it. Both keep all
    connections, and even long chains shrink to stars in a few rounds, until
    every node hangs on its component's smallest one.
    """
    def state(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Links point from the larger node to the smaller.
    links = cut_lineage(edges.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(links)

    def packed(df: DataFrame) -> DataFrame:
        """No more tasks than the links need, since every step of every round shuffles."""
        return df.coalesce(max(1, -(-before[0] // LINKS_A_TASK)))

    links = packed(links)
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = packed(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = packed(links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(smallest, "a")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        least = packed(large.groupBy("a").agg(F.min("b").alias("m")))
        small = (large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        links = cut_lineage(packed(small))
        after = state(links)
        if after == before:
            break
        before = after
    loops = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    return (loops.join(links.select(F.col("a").alias("node"), "b"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def connected_components(incidence: DataFrame) -> DataFrame:
    """Per person: ``component`` = the smallest person id connected to it.

    Every cast is linked through its smallest person, which connects the
    same persons as all pairs inside the cast would.
    """
    inc = cut_lineage(incidence.select("movie_id", "person_id").distinct())
    first = inc.groupBy("movie_id").agg(F.min("person_id").alias("b"))
    links = inc.join(first, "movie_id").select(F.col("person_id").alias("a"), "b")
    return edge_components(links).withColumnRenamed("node", "person_id")


def hops_from(incidence: DataFrame, source: int) -> DataFrame:
    """Shortest co-cast distance from ``source`` to every reachable person.

    Breadth-first search: each round moves the frontier through its movies to
    their casts and keeps persons not seen before. Empty when ``source`` is
    not in any cast.
    """
    inc = cut_lineage(incidence.select("movie_id", "person_id").distinct())
    frontier = inc.where(F.col("person_id") == source).select("person_id").distinct()
    frontier = cut_lineage(frontier.withColumn("hops", F.lit(0)))
    visited = frontier
    for k in itertools.count(1):
        movies = inc.join(frontier.select("person_id"), "person_id").select("movie_id").distinct()
        reached = inc.join(movies, "movie_id").select("person_id").distinct()
        frontier = cut_lineage(reached.join(visited.select("person_id"), "person_id", "left_anti")
                               .withColumn("hops", F.lit(k)))
        if frontier.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(frontier))
    return visited.withColumn("hops", F.col("hops").cast("int"))


def _pack_casts(casts: pa.Table) -> pa.Table:
    """One block's casts as a row: its persons in order, each cast member's place among them, and the cast sizes."""
    members = casts["cast"].combine_chunks()
    persons, places = np.unique(members.flatten().to_numpy(), return_inverse=True)
    sizes = members.value_lengths().to_numpy()
    return pa.table({"block": casts["block"][:1], "persons": [persons.astype("<i8").tobytes()],
                     "places": [places.astype("<i4").tobytes()], "sizes": [sizes.astype("<i4").tobytes()]})


def _sum_casts(packed: pa.Table, values: pa.Table) -> pa.Table:
    """For each person of a block, the sum of ``p`` over all partners in its casts."""
    row = packed.to_pylist()[0]
    persons, places, sizes = (np.frombuffer(row[c], t) for c, t in (("persons", "<i8"), ("places", "<i4"), ("sizes", "<i4")))
    p = values["p"].to_numpy()[np.argsort(values["person_id"].to_numpy())][places]  # one value for each of the persons
    totals = np.add.reduceat(p, np.cumsum(sizes) - sizes)
    return pa.table({"person_id": persons, "s": np.bincount(places, np.repeat(totals, sizes) - p, len(persons))})


def pagerank(incidence: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Stationary PageRank of the weighted co-cast graph.

    Edge weight = number of shared movies; W(u) = total weight at u =
    sum over u's movies of (cast size - 1). Persons without co-cast partners
    are not vertices. With x(u) = rank(u) / W(u), the ranks solve
    W(v) x(v) - damping * (sum of x over v's partners) = (1 - damping) / N. Edges
    have no direction, so this system is symmetric, and conjugate gradients solve
    it in far fewer rounds than passing ranks on does. They stop when passing
    the ranks on once more would change none by more than the share ``tol`` of
    itself, however many persons there are.

    Movies are dealt into blocks, packed once. In each round a block gets one value
    for each of its persons and gives one back, however many of its movies they share.
    """
    casts = (incidence.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.collect_set(F.col("person_id").cast("long")).alias("cast"))
             .where(F.size("cast") >= 2))
    casts = cut_lineage(casts)
    members = casts.agg(F.sum(F.size("cast"))).first()[0]
    if not members:
        return casts.select(F.explode("cast").alias("person_id"), F.lit(0.0).alias("rank"))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(-(-members // MEMBERS_A_BLOCK))).cast("int")
    casts = casts.select(block.alias("block"), "cast")
    packed = cut_lineage(casts.groupBy("block").applyInArrow(
        _pack_casts, "block int, persons binary, places binary, sizes binary"))
    people = (casts.select("block", (F.size("cast") - 1).alias("w"), F.explode("cast").alias("person_id"))
              .groupBy("person_id", "block").agg(F.sum("w").alias("w"))
              .groupBy("person_id").agg(F.sum("w").cast("double").alias("w"), F.collect_list("block").alias("blocks")))
    people = cut_lineage(people)
    n, weight = people.agg(F.count(F.lit(1)), F.sum("w")).first()
    base = (1.0 - damping) / n

    def with_sums(state: DataFrame) -> DataFrame:
        """``state`` with ``s``: the sum of ``p`` over each person's partners, by shared movies."""
        values = state.select("person_id", "p", F.explode("blocks").alias("block"))
        sums = (packed.groupBy("block").cogroup(values.groupBy("block"))
                .applyInArrow(_sum_casts, "person_id long, s double").groupBy("person_id").agg(F.sum("s").alias("s")))
        return cut_lineage(state.join(sums, "person_id"))

    w, x, p, r = (F.col(c) for c in ("w", "x", "p", "r"))
    # Long random walks visit persons by their weight: a start close to the ranks.
    start = with_sums(people.withColumn("p", base / w + damping / weight))
    state = start.select("person_id", "w", "blocks", p.alias("x"), (base - w * p + damping * F.col("s")).alias("r"))
    state = state.withColumn("p", r / w)
    rounds = 1
    while True:
        # r is what passing the ranks on once more would add to them.
        change, size = state.agg(F.max(F.abs(r) / (w * x)), F.sum(r * r / w)).first()
        if rounds > 1:
            state = state.withColumn("p", r / w + F.lit(size / before) * p)
        if change < tol:
            break
        state = with_sums(state).withColumn("q", w * p - damping * F.col("s"))
        step = F.lit(size / state.agg(F.sum(p * F.col("q"))).first()[0])
        state = state.select("person_id", "w", "blocks", (x + step * p).alias("x"), (r - step * F.col("q")).alias("r"), "p")
        before = size
        rounds += 1
    log.info("pagerank: %d vertices, %d rounds", n, rounds)
    return state.select("person_id", (w * x).alias("rank"))
