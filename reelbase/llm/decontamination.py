"""Finding and removing benchmark passages in documents.

Documents are indexed in shards of a few megabytes, each with an FM-index over
its words; all benchmark windows are searched in every shard, located, and
merged into spans of words to remove. Words are runs of digits, letters and all
characters beyond ASCII, with A-Z in lower case. A window is ``WINDOW``
consecutive words of a benchmark item; an item with fewer words is one window.

A shard's index leaves out runs of words that no window can lie in: those with
a word the benchmark never uses on either side and fewer words than the
shortest window. The benchmark is searched in blocks of bounded size, so it may
be of any length; a document carries its findings from block to block.

NULL and empty texts have no words and no findings; items without words are
never found. Repeated rows are searched one by one. Columns besides those
named are carried along unread.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbase.llm.common import documents
from reelbase.llm.fm_index import FMIndex
from reelbase.sources.tables import load

WINDOW = 10
SHARD_BYTES = 8 << 20
BLOCK_CHARS = 8 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Word bytes stay, A-Z in lower case; all others become spaces.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b >= 128 else 32 for b in range(256))


class Phrases:
    """The distinct windows of a block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(_FOLD).split()]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[i:i + window]), set()).add(item)
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.words = np.zeros((len(found), window), np.int64)
        for row, phrase in enumerate(found):
            self.words[row, window - len(phrase):] = phrase


def _long_runs(numbers: np.ndarray, least: int) -> np.ndarray:
    """Positions of runs without a 0 and of at least ``least`` words, each with the 0 after it."""
    zeros = np.flatnonzero(numbers == 0)
    sizes = np.diff(np.concatenate([[-1], zeros])) - 1
    keep = np.repeat(sizes >= max(least, 1), sizes + 1)
    return np.flatnonzero(keep)


def find_phrases(texts: list[bytes], phrases: Phrases) -> tuple[list[int], dict[int, tuple[np.ndarray, set[str]]]]:
    """Word counts of a shard's texts, and for texts with findings the hit words and the items."""
    counts, numbers = [], []
    get = phrases.numbers.get
    for text in texts:
        words = text.translate(_FOLD).split()
        counts.append(len(words))
        numbers.append(np.fromiter((get(w, 0) for w in words), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))
    found: dict[int, tuple[np.ndarray, set[str]]] = {}
    if not texts or not len(phrases.lengths):
        return counts, found
    whole = np.concatenate(numbers)
    places = _long_runs(whole, int(phrases.lengths.min()))
    if not len(places):
        return counts, found
    index = FMIndex(whole[places], len(phrases.numbers))
    low, high = index.search(phrases.words, phrases.lengths)
    hits = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(hits)), hits)
    rows = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
    at = places[index.locate(rows)]
    starts = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) + 1)])
    doc = np.searchsorted(starts, at, side="right") - 1
    order = np.argsort(doc, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
        d = int(doc[part[0]])
        begin = at[part] - starts[d]
        edge = np.zeros(counts[d] + 1, np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + phrases.lengths[phrase[part]], -1)
        items = set()
        for p in np.unique(phrase[part]):
            items.update(phrases.items[p])
        found[d] = (np.flatnonzero(np.cumsum(edge[:-1]) > 0), items)
    return counts, found


def removal_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Merged spans of the hit words, as start and end bytes of the UTF-8 text."""
    words = [m.span() for m in _WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1) if len(hit) else []
    return [(words[run[0]][0], words[run[-1]][1]) for run in runs]


def _without(text: bytes, hit: np.ndarray) -> bytes:
    at, kept = 0, []
    for start, end in removal_spans(text, hit):
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


_FOUND = "n_words long, hit_words array<int>, items array<string>"


def _search_block(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add a block's findings to the column ``found`` of (row, text, found)."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)  # at most BLOCK_CHARS of text
    schema = StructType(docs.schema.fields)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            sizes = np.cumsum([0, *(len(x or "") for x in batch.column("text").to_pylist())])
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SHARD_BYTES - size, side="right")) - 1)
                held.append(batch.slice(at, to - at))
                size, at = size + int(sizes[to] - sizes[at]), to
                if size >= SHARD_BYTES or at < batch.num_rows:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            texts = [x or b"" for x in shard.column("text").cast(pa.binary()).to_pylist()]
            counts, new = find_phrases(texts, shared.value)
            found = []
            for i, old in enumerate(shard.column("found").to_pylist()):
                hit, items = new.get(i, (np.empty(0, np.int64), set()))
                found.append({"n_words": counts[i],
                              "hit_words": np.union1d(hit, old["hit_words"]).astype(np.int32).tolist(),
                              "items": sorted(items | set(old["items"]))})
            column = shard.schema.get_field_index("found")
            shard = shard.set_column(column, shard.schema.field(column), pa.chunked_array(
                [pa.array(found, shard.schema.field(column).type)]))
            yield from shard.to_batches()

    return docs.mapInArrow(run, schema)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list]:
    block, size = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        block.append(("" if item is None else item, (text or "").encode()))
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, text, found): each document, its text, and ``found`` with n_words, hit_words and items."""
    none = F.expr("named_struct('n_words', 0L, 'hit_words', array(), 'items', array())").cast(f"struct<{_colons(_FOUND)}>")
    out = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"), none.alias("found"))
    for block in _blocks(benchmark, item_col, item_text_col, block_chars):
        out = _search_block(out, Phrases(block, window))
    return out


def _colons(ddl: str) -> str:
    return ",".join(":".join(part.strip().split(" ", 1)) for part in ddl.split(","))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the benchmark passages: hit words go with what stands between them.

    A document that holds nothing but benchmark words is dropped whole; all
    others stay, with the same columns.
    """
    @F.pandas_udf("string")
    def cut(texts, hits):
        import pandas as pd
        return pd.Series([None if text is None else _without(text.encode(), np.asarray(hit)).decode()
                          for text, hit in zip(texts, hits)], dtype=object)

    found = find_benchmark(docs, benchmark, text_col, **options)
    n_hit = F.size("found.hit_words")
    # Texts without findings don't travel to the cut.
    changed = found.where((n_hit == 0) | (n_hit < F.col("found.n_words"))).select(
        "row", n_hit.alias("n_hit"), cut(F.when(n_hit > 0, F.col("text")), "found.hit_words").alias("cut"))
    text = F.when(F.col("n_hit") > 0, F.col("cut")).otherwise(F.col("row")[text_col])
    return changed.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items found in every document."""
    found = find_benchmark(documents(spark, data_dir).select("doc_id", "text"), load(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort("found.items"), ",")
    return found.select("row.doc_id", "found.n_words", F.size("found.hit_words").cast("long").alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.size("found.hit_words") > 0).alias("contaminated"))
