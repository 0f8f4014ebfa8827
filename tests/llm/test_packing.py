"""Bin completion against all packings, and packed documents against the tokenizer library."""

import random
import re

import numpy as np
import pyarrow as pa

from reelbase.llm import bin_completion, packing
from reelbase.llm.common import tokenizer_file
from tests.llm.rows import frame, texts
from tests.llm.test_text_operators import strange_texts


def fewest_bins(items, capacity):
    """By trying every bin for every item."""
    best, items = len(items), sorted(items, reverse=True)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for room in set(bins):
            if room >= items[i]:
                at = bins.index(room)
                go(i + 1, [*bins[:at], room - items[i], *bins[at + 1:]])
        go(i + 1, [*bins, capacity - items[i]])

    go(0, [])
    return best


def check(counts, plan, capacity):
    held = np.zeros_like(counts)
    for times, items in plan:
        assert times > 0 and sum(size * n for size, n in items) <= capacity
        for size, n in items:
            held[size] += times * n
    assert np.array_equal(held, counts)


def test_fewest_bins():
    rng, beaten = random.Random(1), 0
    for _ in range(200):
        capacity = rng.choice([20, 31, 50, 100])
        items = [rng.randint(capacity // 8, capacity * 3 // 5) for _ in range(rng.randint(1, 12))]
        counts = np.bincount(items, minlength=capacity + 1)
        plan, best = bin_completion.pack(counts, capacity), fewest_bins(items, capacity)
        check(counts, plan, capacity)
        assert bin_completion.n_bins(plan) == best >= bin_completion.least_bins(counts, capacity)
        beaten += best < bin_completion.n_bins(bin_completion.best_fit(counts, capacity))
    assert beaten


def test_billions_of_items():
    counts = np.zeros(4097, np.int64)
    counts[np.random.default_rng(2).integers(1, 4097, 300)] = 10**9
    plan = bin_completion.pack(counts, 4096)
    check(counts, plan, 4096)
    assert bin_completion.n_bins(plan) < 1.05 * bin_completion.least_bins(counts, 4096)


class Listening:
    """A tokenizer that notes what it is asked for."""

    def __init__(self, library):
        self.library, self.heard = library, ""

    def encode_batch_fast(self, values, **options):
        self.heard += "".join(values)
        return self.library.encode_batch_fast(values, **options)


def test_plain_words_need_only_merges():
    encoder = packing.WordEncoder(tokenizer_file(packing.VOCABULARY))
    text = "Naïve words, naïve WORDS. Words! Слово: 7x"
    want = encoder.library.encode(text, add_special_tokens=False).ids + [packing.END_ID]
    encoder.library = Listening(encoder.library)
    assert encoder.encode(pa.array([text]), packing.END_ID)[0].tolist() == want
    assert re.findall(r"[^\W\d_]", encoder.library.heard) == ["x"]


def test_words_of_odd_characters():
    encoder, rng = packing.WordEncoder(tokenizer_file(packing.VOCABULARY)), random.Random(4)
    # Made up: accents that join with a letter in one case only, special tokens, and signs between letters.
    parts = [*"aHhTiIsΣσÉéßŸǅİЙ.,'-<|>1²\x1c\xa0 \n", "\u0301", "\u0331", "\u0307", "\u0338", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    values = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    ids, sizes = encoder.encode(pa.array(values), packing.END_ID)
    for value, got in zip(values, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == encoder.library.encode(value, add_special_tokens=False).ids + [packing.END_ID], value


def test_packed_documents(spark):
    values = texts() + strange_texts(9, 300) + ["a \x01 b\x01", "<|endoftext|>x", "ΑΣ Σ", "\u0301e\u0301"]
    rows = packing.place_pieces(packing.token_pieces(frame(spark, values), capacity=500), capacity=500)
    library = packing.WordEncoder(tokenizer_file(packing.VOCABULARY)).library
    got, bins = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert (r.length, r.start) == (len(r.ids) // 4, 500 * r.piece)
        got[r.doc_id] = got.get(r.doc_id, b"") + bytes(r.ids)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    for i, text in enumerate(values):
        want = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(got[i], "<u4").tolist() == want
    for parts in bins.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert parts[-1][0] + parts[-1][1] <= 500
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.packed_sequences(rows).collect()}
    assert sequences == {k: b"".join(p[2] for p in parts) for k, parts in bins.items()}


def test_packing_odd_tables(spark):
    docs = frame(spark, ["one two"] * 50 + [None])
    assert packing.place_pieces(packing.token_pieces(docs.limit(0))).count() == 0
    same = docs.selectExpr("CAST(NULL AS bigint) doc_id", "text", "1 sequence_id", "2 number")
    placed = packing.place_pieces(packing.token_pieces(same)).collect()
    assert len(placed) == 51 and {r.sequence_id for r in placed} == {0}
    assert len({r.offset for r in placed}) == 51
