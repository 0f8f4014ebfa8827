"""Aligned tokenizers against a byte-by-byte version."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelbase.llm import alignment
from reelbase.llm.common import tokenizer_file
from reelbase.llm.fragments import Fragment, Groups, Tokens
from tests.llm.rows import frame, texts
from tests.llm.test_text_operators import strange_texts


@pytest.fixture(scope="module")
def pair():
    return alignment.TokenizerPair(tokenizer_file(alignment.VOCABULARY), tokenizer_file(alignment.MODEL))


def by_bytes(pair, text):
    """Groups as text, and all links, from the tokens that hold each byte."""
    if not text:
        return "", []
    a = pair.first.encode(" " + text, add_special_tokens=False).ids
    b = pair.second.encode(text)
    whole = (" " + text).encode()
    if b"".join(pair.second_bytes[i] for i in b) != whole:
        return "", []
    owner = [np.repeat(np.arange(len(ids)), [int(size[i]) for i in ids]) for ids, size in ((a, pair.first_size), (b, pair.second_size))]
    links = sorted(set(zip(owner[0].tolist(), owner[1].tolist())))
    groups, start = [], (0, 0)
    for at in range(1, len(whole) + 1):
        if at == len(whole) or (owner[0][at] != owner[0][at - 1] and owner[1][at] != owner[1][at - 1]):
            end = (owner[0][at - 1] + 1, owner[1][at - 1] + 1)
            groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), start, end)))
            start = end
    return ";".join(groups), [(a[i], b[j]) for i, j in links]


def test_joining_fragments_in_any_order():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randint(2, 30)
        a_end, b_end = (sorted({size, *rng.sample(range(1, size), rng.randint(0, size - 1))}) for _ in range(2))
        tokens = Tokens(np.arange(len(a_end)), np.array(a_end), np.arange(len(b_end)) + 100, np.array(b_end))
        cuts = [(0, 0), *zip(*[sorted(rng.choices(range(size + 1), k=4)) for _ in range(2)]), (size, size)]
        parts = []
        for (a, b), (c, d) in zip(cuts, cuts[1:]):  # each side is cut at places of its own
            one, two = tokens.between(a, c), tokens.between(b, d)
            parts.append(Fragment.of(Tokens(one.a, one.a_end, two.b, two.b_end)))
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [parts[i].then(parts[i + 1])]
        got, want = parts[0].whole(), Groups.of(tokens)
        assert (got.text, got.n_groups, got.n_a, got.n_b) == (want.text, want.n_groups, want.n_a, want.n_b)
        assert np.array_equal(got.links, want.links)


@pytest.mark.parametrize(("long", "held"), [(1 << 16, 1 << 21), (40, 300), (1 << 16, 0)])
def test_aligned_documents(spark, pair, monkeypatch, long, held):
    monkeypatch.setattr(alignment, "LONG", long)
    values = texts()[:-1] + strange_texts(8, 250) + ["日本語の文、です。" * 30, "x" * 300, "a1b2" * 60, "▁", " a  b ", "naïve  \n  café"]
    if long > 40:
        values.append(texts()[-1])
    want = [by_bytes(pair, t) for t in values]
    count = Counter(x for _, found in want for x in set(found))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    rows = alignment.align_documents(frame(spark, values), held_pairs=held).collect()
    assert len(rows) == len(values)
    for r in rows:
        groups, found = want[r.doc_id]
        sides = [g.split("|") for g in groups.split(";")] if groups else []
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else ""), values[r.doc_id]
        assert (r.n_a, r.n_b) == tuple(sum(len(s[k].split(",")) for s in sides) for k in (0, 1))
        assert (r.n_groups, r.n_links) == (len(sides), len(found))
        assert (r.count_sum, r.n_best) == (sum(count[x] for x in found), sum(count[x] == best[x[0]] for x in found))


def test_known_words_are_not_encoded_again(pair, monkeypatch):
    heard, tokens = [], alignment.TokenizerPair.tokens
    monkeypatch.setattr(alignment.TokenizerPair, "tokens", lambda self, text: heard.append(text) or tokens(self, text))
    known = alignment.WordTokens(pair)
    known.find(pa.array([" one", " two", " three"]))
    lost, ((a, n_a), (b, n_b)) = known.find(pa.array([" three", " four", " one"]))
    assert heard == [" one two three", " four"] and not lost.any()
    assert (a.tolist(), b.tolist()) == (pair.first.encode(" three four one").ids, pair.second.encode("three four one"))
    assert n_a.sum() == len(a) and n_b.sum() == len(b)


@pytest.mark.parametrize("known_bytes", [0, 1 << 20])
def test_words_between_odd_spaces(pair, known_bytes):
    rng, known = random.Random(6), alignment.WordTokens(pair, known_bytes)
    # Made up: white space of one to three bytes, and characters that begin with the same bytes.
    parts = [*"ab.é   \t\n\x1c\x85\xa0\u1680\u2003\u2028\u3000«“「აあ▁", "the", "<s>"]
    for _ in range(20):
        values = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(100)]
        want = [by_bytes(pair, value)[0] for value in values]
        assert alignment._Words(known, pa.array(values)).digests() == [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in want]


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_documents(frame(spark, ["a"]).limit(0)).count() == 0
