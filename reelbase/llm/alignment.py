"""Alignment of two tokenizers over a corpus, for moving models or labels from one to the other.

Both tokenizers read a text with a space before it. Places where tokens of both end cut it
into groups, and tokens that share a byte are linked (see ``fragments``). How many
documents hold a pair of ids linked tells which links are usual.

Texts of usual length are cut at spaces where both tokenizers begin anew whatever stands
around them. Such a word is a fragment with nothing open, so each distinct word of a batch is
aligned once and documents are put together from their words. Python workers remember the
tokens of words for later batches, up to a bounded size. Very long texts are cut into
ranges that different tasks align, each range at the next place where the one and where the
other tokenizer can be cut; the fragments are then joined up a tree.

The most frequent pairs, a bounded number, go to all tasks. Links of other pairs are joined
with the stored counts.

NULL and empty texts have no tokens, nor have texts that a tokenizer can't give back byte
by byte. Rows that repeat a document id, or have none, count one by one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm.common import documents, map_rows, spread, tokenizer_file
from reelbase.llm.fragments import PAIR, Fragment, Groups, Tokens, group_texts, links
from reelbase.session import cut_lineage

VOCABULARY, MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
LONG = 1 << 16  # characters; longer texts are cut into ranges of this length
FAN = 8  # fragments joined at once
HELD_PAIRS = 1 << 21  # most pairs whose counts all tasks hold
WORDS_AT_ONCE, CHARS_AT_ONCE = 1 << 14, 1 << 22  # bound a task's memory

KNOWN_BYTES = 1 << 23  # words whose tokens a Python worker remembers; the results don't depend on it

_SOLID = ~np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])  # bytes that white space doesn't begin with, but for:
_WIDE_WHITE = [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_WIDE_STARTS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_WHITE_ENDS = r"^ [\pZ\t-\r\x1C-\x1F\x{85}]| $"
_LETTERS_END = regex.compile(r"(?<=\p{L})(?=\P{L})")


class TokenizerPair:
    """A byte-level tokenizer (a) and a piece tokenizer that adds a space itself (b)."""

    def __init__(self, vocabulary: bytes, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_buffer(vocabulary)
        self.first.encode_special_tokens = True
        self.first_size = np.zeros(self.first.get_vocab_size(), np.int64)
        for token, i in self.first.get_vocab().items():
            self.first_size[i] = len(token)  # the vocabulary writes each byte as one character
        self.second = pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        written = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(written)]
        self.second_size = np.array([len(x) for x in self.second_bytes], np.int64)
        self.inside = {pair for i, p in enumerate(written) if not pieces.is_byte(i) for pair in zip(p, p[1:])}

    def a(self, text: str, start: int = 0) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and ends of a text that begins ``start`` bytes into the whole; None if bytes are lost."""
        ids = np.array(self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        ends = np.cumsum(self.first_size[ids])
        return (ids, ends + start) if len(ids) and ends[-1] == len(text.encode()) else None

    def b(self, text: str, start: int = 0) -> tuple[np.ndarray, np.ndarray] | None:
        # The library adds a space. After a line break, which joins with nothing, that one can be taken off again.
        lead = 0 if text[0] == " " else 2
        ids = self.second.encode("\n" + text if lead else text[1:], num_threads=1)
        if b"".join(map(self.second_bytes.__getitem__, ids)) != (b" \n" if lead else b"") + text.encode():
            return None
        ids = np.array(ids[lead:], np.int64)
        return ids, np.cumsum(self.second_size[ids]) + start

    def tokens(self, text: str) -> Tokens | None:
        a, b = self.a(text), self.b(text)
        return Tokens(*a, *b) if a and b else None

    def next_cuts(self, text: str, at: int) -> tuple[int, int]:
        """The next places, from ``at`` on, where the first and where the second tokenizer begin anew."""
        found = _LETTERS_END.search(text, at)
        second = at
        while second < len(text) and (text[second - 1].replace(" ", "▁"), text[second].replace(" ", "▁")) in self.inside:
            second += 1
        return found.start() if found else len(text), second


def _cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the space before it, and how many each text has.

    A word begins at a single space that something other than white space follows.
    """
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    places = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0]:places[-1]]
    places = places - places[0]
    near = np.concatenate([[32], text, [32, 32, 32]]).astype(np.uint8)
    begins = (near[:-4] != 32) & (text == 32) & _SOLID.take(near[2:-2])
    wide = np.flatnonzero(begins & _WIDE_STARTS.take(near[2:-2]))
    two = near[wide + 2].astype(np.int64) << 8 | near[wide + 3]
    begins[wide] = ~np.isin(two, _WIDE_WHITE) & ~np.isin(two << 8 | near[np.minimum(wide + 4, len(near) - 1)], _WIDE_WHITE)
    begins[places[:-1][np.diff(places) > 0]] = True
    begins = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(np.append(begins, len(text)).astype(np.int32)),
                                                             pa.py_buffer(text)])
    return words, np.diff(np.searchsorted(begins, places))


class WordTokens:
    """The tokens of words, by both tokenizers. Each word is encoded once and then looked up."""

    def __init__(self, pair: TokenizerPair, known_bytes: int = KNOWN_BYTES):
        self.pair, self.known_bytes = pair, known_bytes
        self._forget()

    def _forget(self) -> None:
        self.known, self.lost = pa.array([], pa.string()), np.empty(0, bool)
        self.ids, self.sizes = [np.empty(0, np.int32)] * 2, [np.empty(0, np.int64)] * 2

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode new words; returns the order in which they are kept."""
        # Words can be encoded in a row unless spaces at their ends meet.
        apart = pc.match_substring_regex(words, _WHITE_ENDS).to_numpy(zero_copy_only=False)
        together, order = np.flatnonzero(~apart), []
        known, lost, ids, sizes = [self.known], [self.lost], [[x] for x in self.ids], [[x] for x in self.sizes]

        def encode(part: np.ndarray) -> None:
            some = words.take(pa.array(part))
            tokens = self.pair.tokens("".join(some.to_pylist()))
            if tokens is None and len(part) > 1:  # one of them can't be given back
                encode(part[:len(part) // 2])
                encode(part[len(part) // 2:])
                return
            order.append(part)
            known.append(some)
            lost.append(np.full(len(part), tokens is None))
            ends = np.cumsum(pc.binary_length(some).to_numpy())
            for i, (found, at) in enumerate([(tokens.a, tokens.a_end), (tokens.b, tokens.b_end)] if tokens else [(ends[:0], ends[:0])] * 2):
                ids[i].append(found.astype(np.int32))
                sizes[i].append(np.diff(np.searchsorted(at, ends, side="right"), prepend=0))

        for at in range(0, len(together), WORDS_AT_ONCE):
            encode(together[at:at + WORDS_AT_ONCE])
        for i in np.flatnonzero(apart):
            encode(np.array([i]))
        self.known, self.lost = pa.concat_arrays(known), np.concatenate(lost)
        self.ids, self.sizes = [[np.concatenate(x) for x in side] for side in (ids, sizes)]
        return np.concatenate(order)

    def find(self, words: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which of some distinct words can't be given back, and for both tokenizers all ids and how many each word has."""
        if self.known.nbytes > self.known_bytes:
            self._forget()
        at = pc.index_in(words, self.known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(at < 0)
        if len(new):
            before = len(self.known)
            at[new[self._learn(words.take(pa.array(new)))]] = np.arange(before, before + len(new))
        return self.lost.take(at), [spread(*x, at) for x in zip(self.ids, self.sizes)]


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: bytes, model: bytes) -> WordTokens:
    """One for all tasks of a Python worker, so that later ones know the words of earlier ones."""
    return WordTokens(TokenizerPair(vocabulary, model))


class _Words:
    """The distinct words of some texts, aligned."""

    def __init__(self, known: WordTokens, texts: pa.Array):
        words, self.n_words = _cut_words(texts.fill_null(""))
        words = words.dictionary_encode()
        lost, ((a, self.n_a), (b, self.n_b)) = known.find(words.dictionary)
        self.codes, self.doc = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), self.n_words)
        if lost.any():  # a text with a lost word has no tokens
            good = np.bincount(self.doc, lost[self.codes], len(texts)) == 0
            keep = good[self.doc]
            self.codes, self.doc, self.n_words = self.codes[keep], self.doc[keep], np.where(good, self.n_words, 0)

        # One virtual text of all words, in which lost ones take no room.
        ends = np.cumsum(np.where(lost, 0, pc.binary_length(words.dictionary).to_numpy()), dtype=np.int64)
        a, b = a.astype(np.int64), b.astype(np.int64)
        tokens = Tokens(a, np.cumsum(known.pair.first_size[a]), b, np.cumsum(known.pair.second_size[b]))
        group_ends = tokens.common_ends()
        self.links, first = links(tokens)
        self.n_groups, self.n_links = (np.diff(np.searchsorted(x, ends, side="right"), prepend=0)
                                       for x in (group_ends, tokens.a_end[first]))
        offsets = np.append(0, np.cumsum(self.n_groups)).astype(np.int32)
        self.text = pc.binary_join(pa.ListArray.from_arrays(offsets, group_texts(tokens, group_ends)), ";")

    def sums(self, of_words: np.ndarray) -> pa.Array:
        """Totals of each text."""
        return pa.array(np.bincount(self.doc, of_words[self.codes], len(self.n_words)).astype(np.int64))

    def digests(self) -> list[str]:
        offsets = np.append(0, np.cumsum(self.n_words)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.text.take(pa.array(self.codes))), ";")
        return [_digest(x) for x in joined.cast(pa.binary()).to_pylist()]

    def all_links(self) -> _Links:
        pairs, link = np.unique(self.links, return_inverse=True)
        return _Links(pairs, *[x.astype(np.int32) for x in (link, self.n_links, self.codes, self.n_words)])


@dataclass
class _Links:
    """The links of some texts, by their distinct words: small enough to store."""

    pairs: np.ndarray
    link: np.ndarray  # of all words one after the other, as places in ``pairs``
    n_links: np.ndarray  # of each word
    codes: np.ndarray  # the words of all texts
    n_words: np.ndarray  # of each text

    def _occurrences(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and pair for every occurrence of the links that ``chosen`` marks."""
        word = np.repeat(np.arange(len(self.n_links)), self.n_links)
        of_word = np.bincount(word[chosen], minlength=len(self.n_links))
        start, n = np.cumsum(of_word) - of_word, of_word[self.codes]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - start[self.codes], n)
        return np.repeat(np.repeat(np.arange(len(self.n_words)), self.n_words), n), self.link[chosen][at]

    def count(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs and how many of the texts hold each."""
        doc, held = self._occurrences(np.ones(len(self.link), bool))
        held = np.unique(doc * len(self.pairs) + held) % max(len(self.pairs), 1)
        n = np.bincount(held, minlength=len(self.pairs))
        return self.pairs[n > 0], n[n > 0]

    def look_up(self, counts: _Counts) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """For each text, links that are best, the sum of counts, and the links that aren't held."""
        n, best, rare = counts.find(self.pairs)
        word = np.repeat(np.arange(len(self.n_links)), self.n_links)
        doc = np.repeat(np.arange(len(self.n_words)), self.n_words)
        sums = [np.bincount(doc, np.bincount(word, x[self.link], len(self.n_links))[self.codes], len(self.n_words)).astype(np.int64)
                for x in (best, n)]
        doc, left = self._occurrences(rare[self.link])
        return *sums, np.split(self.pairs[left], np.searchsorted(doc, np.arange(1, len(self.n_words))))


def _digest(groups: bytes) -> str:
    return hashlib.sha256(groups).hexdigest() if groups else ""


class _Counts:
    """Counts of the most frequent pairs, and whether they are the highest of their first id."""

    def __init__(self, pairs: np.ndarray, n: np.ndarray, best: np.ndarray):
        order = np.argsort(pairs)
        self.pairs, self.n, self.best = pairs[order], n[order], best[order]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (0 if not held), best or not, and whether the pair is not held."""
        if not len(self.pairs):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        held = self.pairs[at] == wanted
        return self.n[at] * held, self.best[at] & held, ~held


_SIZES = ["n_a", "n_b", "n_groups", "n_links"]


def _in_slices(df: DataFrame, work: Callable[[Callable], Callable], schema: str) -> DataFrame:
    """Arrow map over slices with a bounded number of characters; ``work()`` is made once a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        do = work()
        for batch in batches:
            size = np.cumsum(pc.utf8_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + CHARS_AT_ONCE, side="right")))
                yield do(batch.slice(at, end - at))
                at = end

    return df.mapInArrow(run, schema)


def _aligned_long(rows: DataFrame, tokenizers) -> DataFrame:
    """(row, groups): the pickled groups of each very long text, or NULL where bytes are lost."""
    def ranges():
        pair = TokenizerPair(*tokenizers.value)

        def cut(text: str) -> list[dict]:
            text, parts, a, b = " " + text, [], 0, 0
            sizes = [0, 0]
            for at in [*range(LONG, len(text), LONG), len(text)]:
                ends = pair.next_cuts(text, at) if at < len(text) else (at, at)
                ends = max(a, ends[0]), max(b, ends[1])
                one, two = text[a:ends[0]], text[b:ends[1]]
                parts.append({"a": one, "a_start": sizes[0], "b": two, "b_start": sizes[1]})
                sizes = [sizes[0] + len(one.encode()), sizes[1] + len(two.encode())]
                a, b = ends
            return parts
        return lambda c: {"row": c["row"], "parts": [cut(t) for t in c["text"].to_pylist()]}

    def align():
        pair = TokenizerPair(*tokenizers.value)

        def fragment(a: str, a_start: int, b: str, b_start: int) -> bytes | None:
            none = (np.empty(0, np.int64),) * 2
            one = pair.a(a, a_start) if a else none
            two = pair.b(b, b_start) if b else none
            return pickle.dumps(Fragment.of(Tokens(*one, *two))) if one and two else None
        return lambda c: {"row": c["row"], "part": c["part"], "data": [
            fragment(*x) for x in zip(*(c[n].to_pylist() for n in ("a", "a_start", "b", "b_start")))]}

    def join():
        def joined(parts: list[dict]) -> bytes | None:
            if any(p["data"] is None for p in parts):
                return None
            whole, *rest = [pickle.loads(p["data"]) for p in parts]
            for part in rest:
                whole = whole.then(part)
            return pickle.dumps(whole)
        return lambda c: {"row": c["row"], "part": c["part"], "data": [joined(x) for x in c["parts"].to_pylist()]}

    def close():
        return lambda c: {"row": c["row"], "groups": [
            x and pickle.dumps(pickle.loads(x).whole()) for x in c["data"].to_pylist()]}

    parts = map_rows(rows.select("row", "text"), ranges, "row long, parts array<struct<a:string,a_start:long,b:string,b_start:long>>")
    dealt = parts.select("row", F.posexplode("parts").alias("part", "p")).select("row", "part", "p.*").repartition("row", "part")
    level = cut_lineage(map_rows(dealt, align, "row long, part int, data binary"))
    while level.agg(F.max("part")).first()[0]:
        near = level.groupBy("row", F.expr(f"CAST(part DIV {FAN} AS int)").alias("node")).agg(
            F.array_sort(F.collect_list(F.struct("part", "data"))).alias("parts"))
        level = cut_lineage(map_rows(near.withColumnRenamed("node", "part"), join, "row long, part int, data binary"))
    return cut_lineage(map_rows(level, close, "row long, groups binary"))


def _aligned_short(rows: DataFrame, tokenizers) -> DataFrame:
    """Slices of texts: a list of (row, n_a, n_b, n_groups, n_links, groups_sha256), and the pickled links."""
    names = ["row", *_SIZES, "groups_sha256"]
    types = [rows.schema["row"].dataType.simpleString(), *["long"] * len(_SIZES), "string"]

    def align():
        known = _word_tokens(*tokenizers.value)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = _Words(known, batch.column("text"))
            sizes = [words.sums(getattr(words, c)) for c in _SIZES]
            texts = pa.StructArray.from_arrays([batch.column("row"), *sizes, pa.array(words.digests(), pa.string())], names)
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(texts)], texts),
                                               pa.array([pickle.dumps(words.all_links())], pa.binary())], ["texts", "links"])
        return run

    return cut_lineage(_in_slices(rows, align, f"texts array<struct<{','.join(map(':'.join, zip(names, types)))}>>, links binary"))


def _pair_counts(short: DataFrame, long: DataFrame) -> DataFrame:
    """(pair, n, best): documents that hold each pair, and whether no pair of its first id has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column("links"):
                yield pa.RecordBatch.from_arrays([pa.array(y) for y in pickle.loads(x.as_py()).count()], ["pair", "n"])

    def pairs_of():
        return lambda c: {"pairs": [np.unique(pickle.loads(x).links).tolist() if x else [] for x in c["groups"].to_pylist()]}

    counted = short.select("links").mapInArrow(run, "pair long, n long").unionByName(
        map_rows(long.select("groups"), pairs_of, "pairs array<long>").select(F.explode("pairs").alias("pair"), F.lit(1).cast("long").alias("n")))
    counts = cut_lineage(counted.groupBy("pair").agg(F.sum("n").alias("n")))
    first = F.expr(f"pair DIV {PAIR}")
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))  # as many rows as the vocabulary at most
    return cut_lineage(counts.withColumn("first", first).join(F.broadcast(highest), "first")
                       .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def _frequent(counts: DataFrame, held_pairs: int) -> tuple[_Counts, int]:
    """The pairs with the highest counts, at most ``held_pairs``, and the least count among them."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count(F.lit(1)).alias("n"))
    least, total = 1 << 62, 0
    for r in sorted(sizes.collect(), reverse=True):  # a row for each power of two
        total += r.n
        if total > held_pairs:
            break
        least = 1 << r.power
    held = counts.where(F.col("n") >= least).toArrow()
    return _Counts(*(held[c].to_numpy() for c in ("pair", "n", "best"))), least


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: bytes | None = None,
                    model: bytes | None = None, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    tokenizers = broadcast((vocabulary or tokenizer_file(VOCABULARY), model or tokenizer_file(MODEL)))
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).cast("string").alias("text"))
    is_long = F.coalesce(F.char_length("text") > LONG, F.lit(False))
    long = cut_lineage(rows.where(is_long).select(F.monotonically_increasing_id().alias("nth"), "row", "text"))
    aligned = long.select("nth", "row").join(_aligned_long(long.select(F.col("nth").alias("row"), "text"), tokenizers)
                                             .withColumnRenamed("row", "nth"), "nth")
    short = _aligned_short(rows.where(~is_long), tokenizers)
    counts = _pair_counts(short, aligned)
    frequent, least = _frequent(counts, held_pairs)
    held = broadcast(frequent)

    def look_up():
        def run(c: dict) -> dict:
            found = [pickle.loads(x).look_up(held.value) for x in c["links"].to_pylist()]
            return {"texts": c["texts"], "found": [[{"n_best": b, "count_sum": n, "rare": r} for b, n, r in zip(*x)] for x in found]}
        return run

    def look_up_long():
        def one(groups: bytes | None) -> dict:
            if not groups:
                return dict.fromkeys([*_SIZES, "n_best", "count_sum"], 0) | {"groups_sha256": "", "rare": []}
            g: Groups = pickle.loads(groups)
            n, best, rare = held.value.find(g.links)
            return {"n_a": g.n_a, "n_b": g.n_b, "n_groups": g.n_groups, "n_links": len(g.links), "n_best": int(best.sum()),
                    "count_sum": int(n.sum()), "groups_sha256": _digest(g.text.encode()), "rare": g.links[rare]}
        return lambda c: {"row": c["row"], "found": [one(x) for x in c["groups"].to_pylist()]}

    texts_type, row_type = short.schema["texts"].dataType.simpleString(), rows.schema["row"].dataType.simpleString()
    found_type = "n_best:long,count_sum:long,rare:array<long>"
    of_short = (map_rows(short, look_up, f"texts {texts_type}, found array<struct<{found_type}>>", slice_rows=1)
                .select(F.explode(F.arrays_zip("texts", "found")).alias("x")).select("x.texts.*", "x.found.*"))
    sizes_type = "".join(f"{c}:long," for c in _SIZES) + "groups_sha256:string"
    of_long = (map_rows(aligned.select("row", "groups"), look_up_long, f"row {row_type}, found struct<{sizes_type},{found_type}>")
               .select("row", "found.*"))
    found = cut_lineage(of_short.unionByName(of_long).withColumn("nth", F.monotonically_increasing_id()))
    rest = (found.select("nth", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair")
            .groupBy("nth").agg(F.sum("n").alias("more_sum"), F.count_if("best").alias("more_best")))
    return found.join(rest, "nth", "left").select(
        F.col("row.id").alias(id_col), *_SIZES, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both vocabularies line up in every document."""
    return align_documents(documents(spark, data_dir))
