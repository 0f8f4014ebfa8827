"""Hard negatives against a search through all pairs."""

import numpy as np
from pyspark.sql import functions as F

from reelbase.llm import negatives, one_bit_codes


def test_bounds_hold():
    rng = np.random.default_rng(1)
    for size in (1, 5, 64, 100):
        rows, queries = rng.integers(-300, 300, (200, size)), rng.integers(-300, 300, (40, size))
        rows[:3], queries[:2] = 0, 0
        rows[5:9] = queries[5:9]
        low, high = one_bit_codes.bounds(queries, *one_bit_codes.encode(rows))
        true = queries @ rows.T
        assert (low <= true).all() and (true <= high).all()
        if size == 64:
            assert (high - low).mean() < 0.5 * np.linalg.norm(rows, axis=1).mean() * np.linalg.norm(queries, axis=1).mean()


def all_pairs(rows, positives, negatives, band):
    rows = [r for r in rows if None not in r and None not in r[2]]
    width = max(len(v) for _, _, v in rows)
    rows = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in rows]
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10 == 0:
            scored = sorted((-int(vector @ v), i, own == label) for i, own, v in rows if i != anchor)
            for p, positive, _ in [x for x in scored if x[2]][:positives]:
                fit = [x for x in scored if not x[2] and band[0] * -p <= 100 * -x[0] <= band[1] * -p]
                out |= {(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fit[:negatives])}
    return out


def test_negatives_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(negatives, "REQUEST_BLOCK", 16)  # several blocks
    centres = rng.integers(-40, 40, (4, 12))
    rows = [(i, int(rng.integers(0, 4)), (centres[rng.integers(0, 4)] + rng.integers(-15, 15, 12)).tolist()) for i in range(400)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(30)]  # many equal scores
    rows += [(2000, None, [1] * 12), (2010, 1, None), (2020, 1, [None] * 12), (None, 1, [1] * 12), (2030, 1, [5, 6]), (2040, 2, [])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<long>, key string")
    got = negatives.mine_negatives(docs, F.col("vec_id") % 10 == 0, positives=3, negatives=4, band=(30, 90)).collect()
    want = all_pairs(rows, 3, 4, (30, 90))
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert negatives.mine_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).count() == 0
