"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct shingles of five words. Its sketch holds,
for each of many hash functions, the smallest hash of the set on an exponential
scale, rounded to whole steps and cut to 16 bits. Equal registers are the more
likely the more two sets share, and the sketch of a union is the register-wise
maximum.

1. Documents with the same set collapse into one node, so exact copies cost
   nothing further, however many there are.
2. Bands of registers are buckets. Inside a bucket, the similarity of two
   nodes is estimated by likelihood from how many registers are equal, larger
   and smaller; pairs far below the threshold fall away, the others tie nodes
   into clusters.
3. Inside a cluster, links are confirmed on the full sets, and the connected
   components of confirmed links are the groups.

Buckets and clusters are compared in blocks of bounded size, all pairs of
blocks spread over tasks. Tasks return a spanning forest of what they find, never
all pairs, which keeps every connection. With the default bands, two sets at the
threshold miss all buckets with a probability below 1e-6.

Words are split at ASCII white space, with A-Z in lower case. Fewer than five
words are one shingle. NULL, empty and blank texts have no shingles and are
linked with nothing. Rows that repeat a document id count as linked. Rows without
an id are linked with nothing and have a NULL component. Where copies are dropped,
such rows are numbered first, so that their texts alone decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm.common import documents, map_rows, utf8
from reelbase.operators.graph import edge_components
from reelbase.session import cut_lineage

SHINGLE = 5
MIN_SIMILARITY = 75  # in hundredths
BANDS, BAND_REGISTERS = 40, 4
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001  # of the exponential scale
RATE, TOP = 20.0, 65535  # scale of the hashes and largest register
BLOCK = 512  # nodes of a bucket or cluster compared at once


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


_FACTORS = _odd_numbers(REGISTERS, 1)
_OFFSETS = _odd_numbers(REGISTERS, 2)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles."""
    import xxhash

    digest, out = xxhash.xxh3_64_intdigest, []
    for text in texts:
        words = text.lower().split()
        n = len(words)
        if not n:
            out.append(np.empty(0, np.uint64))
            continue
        hashes = np.fromiter(map(digest, words), np.uint64, n)
        width = min(SHINGLE, n)
        total = np.zeros(n - width + 1, np.uint64)
        for i in range(width):
            total = _mix(total + hashes[i:n - width + 1 + i])
        out.append(np.unique(total))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    low = np.concatenate(sets).astype(np.uint32)
    least = np.empty((REGISTERS, len(sets)), np.uint32)
    values = np.empty_like(low)
    for i in range(REGISTERS):
        np.multiply(low, _FACTORS[i], out=values)
        np.add(values, _OFFSETS[i], out=values)
        least[i] = np.minimum.reduceat(values, starts)
    # A uniform minimum becomes the minimum of exponential hashes, on a logarithmic scale.
    spread = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, TOP).astype("<u2")


def _sketcher():
    import xxhash

    def run(columns: dict) -> dict:
        sets = shingle_sets(utf8(columns["text"]))
        full = [i for i, s in enumerate(sets) if len(s)]
        sketches: list = [None] * len(sets)
        if full:
            for i, row in zip(full, registers([sets[i] for i in full])):
                sketches[i] = row.tobytes()
        return {"id": columns["id"], "n_shingles": [len(s) for s in sets], "registers": sketches,
                "print": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]}

    return run


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, print, registers): set size, a hash of the whole set, and the sketch."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_rows(rows, _sketcher, "id long, n_shingles long, print binary, registers binary")


def likely_similarity(equal: np.ndarray, first_larger: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
                      ) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from register comparisons and set sizes."""
    second_larger = REGISTERS - equal - first_larger
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a
    most = np.minimum(share_a / share_b, share_b / share_a)  # a smaller set bounds the similarity
    best, at = np.full(len(equal), -np.inf), np.zeros(len(equal))
    step = (BASE - 1) / BASE
    for j in np.linspace(0, 1, 41):
        value = most * j
        larger_a = -np.log1p(-(share_a - share_b * value) * step) / np.log(BASE)
        larger_b = -np.log1p(-(share_b - share_a * value) * step) / np.log(BASE)
        same = np.maximum(1 - larger_a - larger_b, 1e-12)
        likelihood = (first_larger * np.log(np.maximum(larger_a, 1e-12)) + equal * np.log(same)
                      + second_larger * np.log(np.maximum(larger_b, 1e-12)))
        better = likelihood > best
        best, at = np.where(better, likelihood, best), np.where(better, value, at)
    return at


class _Forest:
    """Union-find over rows; keeps the links that joined two trees."""

    def __init__(self, n: int):
        self.parent, self.links = np.arange(n), []

    def _root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = int(self.parent[x])
        return x

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        for a, b in zip(left.tolist(), right.tolist()):
            ra, rb = self._root(a), self._root(b)
            if ra != rb:
                self.parent[ra] = rb
                self.links.append((a, b))

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent


def _likely_links(values: list[bytes], sizes: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links inside buckets: estimated similarity at most five standard errors below the threshold.

    All buckets are compared together, rows at distance 1 first, then 2 and so on;
    pairs that are connected already are left out.
    """
    sketch = np.frombuffer(b"".join(values), "<u2").reshape(len(values), REGISTERS)
    least = MIN_SIMILARITY / 100
    least -= 5 * np.sqrt(least * (1 - least) / REGISTERS)
    forest, apart = _Forest(len(values)), 1
    left = np.flatnonzero(group[1:] == group[:-1])
    while len(left):
        roots = forest.roots()
        open_pairs = left[roots[left] != roots[left + apart]]
        for part in np.split(open_pairs, range(4096, len(open_pairs), 4096)):
            a, b = sketch[part], sketch[part + apart]
            equal = (a == b).sum(1)
            near = np.flatnonzero(equal >= least * REGISTERS)
            likely = likely_similarity(equal[near], (a[near] > b[near]).sum(1), sizes[part[near]],
                                       sizes[part[near] + apart])
            found = part[near[likely >= least]]
            forest.add(found, found + apart)
        apart += 1
        left = left[left + apart < len(group)]
        left = left[group[left] == group[left + apart]]
    return forest.links


def _exact_links(values: list[bytes], sizes: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links inside clusters: pairs of sets whose similarity reaches the threshold."""
    forest = _Forest(len(values))
    for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
        left, right = _similar_pairs(values[rows[0]:rows[-1] + 1], sizes[rows])
        forest.add(rows[left], rows[right])
    return forest.links


def _similar_pairs(values: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one cluster, from the sizes of all intersections, by matrix products over shared shingles."""
    n = len(values)
    flat = np.frombuffer(b"".join(values), np.uint64)
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, held = np.unique(flat, return_inverse=True, return_counts=True)
    shared = held[shingle] > 1  # the others are in no intersection
    shingle, owner = (np.cumsum(held > 1) - 1)[shingle[shared]], owner[shared]
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    common, top = np.zeros((n, n), np.float32), int(shingle[-1]) + 1 if len(shingle) else 0
    for start in range(0, top, 4096):
        low, high = np.searchsorted(shingle, [start, start + 4096])
        part = np.zeros((n, min(4096, top - start)), np.float32)
        part[owner[low:high], shingle[low:high] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(100 * common >= MIN_SIMILARITY * union, 1))


def _links_in_groups(members: DataFrame, counts: DataFrame, find: Callable) -> DataFrame:
    """Links (a, b) inside groups; ``members`` has group, node, size and value (bytes),
    ``counts`` has the number n of each group's members.

    A group of more than BLOCK nodes is dealt into blocks by a hash of the node, and
    each pair of blocks is a group of its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (members.join(counts, "group").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "node", "size", "value"))
    keys = ["group", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
            nodes, sizes = (rows[c].to_numpy().astype(np.int64) for c in ("node", "size"))
            found = np.array(find(rows["value"].to_pylist(), sizes, group), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = pa.Table.from_batches([batch.slice(at, 2048)])
                held = pa.concat_tables([held, rows]) if held is not None else rows
                group = _numbered(held, keys)
                whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
                if whole:
                    yield links(held.slice(0, whole), group[:whole])
                    held = held.slice(whole)
        if held is not None:
            yield links(held, _numbered(held, keys))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _numbered(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Ascending numbers of the groups of equal keys in sorted rows."""
    new = np.zeros(rows.num_rows, bool)
    for key in keys:
        new[1:] |= np.diff(rows[key].to_numpy()) != 0
    return np.cumsum(new)


def _band_values():
    def run(columns: dict) -> dict:
        import xxhash

        size = 2 * BAND_REGISTERS
        digest = xxhash.xxh3_64_intdigest
        return {"node": columns["node"], "bands": [
            [digest(r[i * size:(i + 1) * size], i) - (1 << 63) for i in range(BANDS)]
            for r in columns["value"].to_pylist()]}
    return run


def _clusters(nodes: DataFrame) -> DataFrame:
    """(node, component): nodes tied by likely links."""
    bands = map_rows(nodes.select("node", "value"), _band_values, "node long, bands array<long>")
    held = cut_lineage(bands.select("node", F.explode("bands").alias("group")))
    full = cut_lineage(held.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = held.join(full.select("group"), "group", "left_semi").join(nodes, "node")
    return edge_components(cut_lineage(_links_in_groups(members, full, _likely_links)))


def _sketched_clusters(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of all rows, one node for each distinct set, and the clusters of nodes tied by likely links."""
    sketches = cut_lineage(sketch_documents(docs, id_col, text_col))
    known = sketches.where(F.col("print").isNotNull() & F.col("id").isNotNull())
    nodes = cut_lineage(known.groupBy("print").agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"),
                                                   F.first("registers").alias("value")))
    return sketches, nodes, cut_lineage(_clusters(nodes.drop("print")))


def _labelled(sketches: DataFrame, nodes: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Every row with the component of its node."""
    labelled = (nodes.select("print", "node").join(components, "node", "left")
                .select("print", F.coalesce("component", "node").alias("component")))
    out = sketches.select("id", "n_shingles", "print").join(labelled, "print", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def likely_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``near_duplicates``, but from the sketches alone, which also tie some texts a little below the threshold.

    It reads the texts once and suits uses that drop no document by it.
    """
    return _labelled(*_sketched_clusters(docs, id_col, text_col), id_col)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept): groups of near-duplicates by their smallest id."""
    sketches, nodes, clusters = _sketched_clusters(docs, id_col, text_col)

    def make():
        def run(columns: dict) -> dict:
            sets = shingle_sets(utf8(columns["text"]))
            return {"group": columns["group"], "node": columns["node"], "size": [len(s) for s in sets],
                    "value": [s.tobytes() for s in sets]}
        return run

    texts = (docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))
             .join(clusters.select("node", F.col("component").alias("group")), "node"))
    sets = map_rows(texts, make, "group long, node long, size long, value binary").where("size > 0")
    counts = clusters.groupBy(F.col("component").alias("group")).agg(F.count(F.lit(1)).alias("n"))
    links = cut_lineage(_links_in_groups(sets, counts, _exact_links))
    return _labelled(sketches, nodes, edge_components(links), id_col)


def with_unique_ids(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells all rows apart.

    That is ``id_col`` where no id is missing or repeated. Otherwise the rows are
    numbered in a further column and stored, so that the numbers stay the same.
    """
    faults = docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("id IS NULL OR n > 1")
    if faults.isEmpty():
        return docs, id_col
    return cut_lineage(docs.withColumn("_row_number", F.monotonically_increasing_id())), "_row_number"


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row from each group: one of the smallest id.

    Groups are those of the texts alone, so copies with a repeated or missing id go
    too, and different texts that share an id stay.
    """
    rows, row_id = with_unique_ids(docs, id_col)
    groups = near_duplicates(rows, row_id, text_col)
    if row_id == id_col:
        copies = groups.where(~F.col("kept")).select(id_col)
    else:
        order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(row_id).alias("row"))
        groups = cut_lineage(groups.select(row_id, "component_id").join(rows.select(row_id, id_col), row_id))
        first = groups.groupBy("component_id").agg(F.min(order)["row"].alias(row_id))
        copies = groups.select(row_id).join(first, row_id, "left_anti")
    return rows.join(copies, row_id, "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir))
