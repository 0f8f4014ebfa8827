"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np

from reelbase.llm import near_dedup
from tests.llm.rows import frame, low, plain_words, texts


def shingles(text):
    words = plain_words(low(text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def groups(sets):
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low_root, high_root = sorted((root(i), root(j)))
                parent[high_root] = low_root
    return [root(i) for i in range(len(sets))]


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)  # the large group is dealt into blocks
    rng = random.Random(7)
    base = [f"b{i}" for i in range(150)]
    values = texts() + [edited(rng, base, rng.randint(0, 8)) for _ in range(90)] + ["one two", "One  TWO", "one"]
    docs = frame(spark, values)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    sets = [shingles(t) for t in values]
    for i, group in enumerate(groups(sets)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), group, group == i)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got.values())


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (2, "A b c"), (9, None)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (2, 2, True), (4, 2, False), (9, 9, True)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(7, "a b c"), (3, "A b c"), (3, "a b c"), (None, "a b c"), (None, "d e"), (None, "d  e"),
            (3, "another text"), (5, None), (5, "")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(docs)
    got = sorted((r.doc_id or 0, " ".join((r.text or "").lower().split())) for r in kept.collect())
    assert got == [(0, "d e"), (3, "a b c"), (3, "another text")] + [(5, "")] * 4


def test_likely_similarity_is_close():
    rng = np.random.default_rng(1)
    for share in (0.3, 0.6, 0.9):
        common = rng.integers(0, 1 << 63, int(2000 * share), dtype=np.uint64)
        a, b = (np.concatenate([common, rng.integers(0, 1 << 63, 2000 - len(common), dtype=np.uint64)]) for _ in "ab")
        ra, rb = near_dedup.registers([a, b]).astype(int)
        size = np.array([2000])
        got = near_dedup.likely_similarity(np.array([(ra == rb).sum()]), np.array([(ra > rb).sum()]), size, size)[0]
        assert abs(got - len(common) / (4000 - len(common))) < 0.15
