"""Token files: a corpus as compressed ids, in ascending order of document id.

Documents are put in order by range partitioning. Each task encodes its texts with
the tokenizers library, adds an end id to each, and packs whole documents into
chunks: the documents' ids and lengths, and coded blocks of token ids that can be
checked and decoded on their own with the chunk's id frequencies. Chunks are rows of a
Parquet folder, so a lost task is written again without leaving half a file. Ids may be any
unsigned 32-bit integers.

Texts are cut where a match of the vocabulary's split pattern begins whatever stands
around it. Such a part gives the same ids everywhere, so its ids are kept and looked
up again. Texts with a special token's string are encoded whole.

A NULL or empty text is the end id alone. Rows that repeat a document id stand next
to each other, in no fixed order; NULL ids come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbase.llm.common import as_written, byte_slices, documents, tokenizer_file
from reelbase.llm.id_coder import decode_blocks, encode_blocks
from reelbase.session import work_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
CHUNK_IDS = 1 << 21
CACHE_PARTS = 1_000_000  # text parts whose ids a Python worker remembers; the results don't depend on it

_CHUNK = ("part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, gaps array<long>, "
          "counts array<long>, slots1 array<long>, next1 array<long>, slots2 array<long>, next2 array<long>, "
          "blocks array<struct<n:long,crc32:long,luck:long,n_free:long,cut:long,data:binary>>")


# Letters of any Unicode version: words of them alone are single matches of the split pattern.
_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0400-\u0481]+$"


def _borders() -> np.ndarray:
    """For each two bytes, whether a new match of the split pattern always begins between them."""
    byte = np.arange(256)
    white, solid = np.isin(byte, [9, 10, 11, 12, 13, 32]), (byte > 32) & (byte < 127)
    return (solid[:, None] & white | _LETTER[:, None] & (solid & ~_LETTER)).ravel()


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_BORDERS = _borders()


class IdEncoder:
    """Ids of texts as the library gives them, as unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes, cache_parts: int = CACHE_PARTS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_buffer(vocabulary)
        self.words = Tokenizer(self.library.model)
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.size = np.zeros(self.library.get_vocab_size(), np.int64)
        for token, i in self.library.get_vocab().items():
            self.size[i] = len(token)  # the vocabulary writes each byte as one character
        self.cache_parts = cache_parts
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = pa.array([], pa.large_string()), np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _holds_special(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for special in self.special:
            found |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        return found

    def _learn(self, parts: pa.Array) -> np.ndarray:
        """Encode new parts, words in one call and others alone; returns the order in which they are kept."""
        word = pc.match_substring_regex(parts, _WORD).to_numpy(zero_copy_only=False) & ~self._holds_special(parts)
        order = np.argsort(word, kind="stable")
        words = parts.filter(pa.array(word))
        ids = [np.array(_ids(self.library, part), "<u4") for part in parts.filter(pa.array(~word)).to_pylist()]
        sizes = np.array([len(x) for x in ids], np.int64)
        if len(words):
            joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), "\n")
            ids.append(np.array(_ids(self.words, as_written(joined[0])), "<u4"))
            ends = np.searchsorted(np.cumsum(self.size[ids[-1]]), np.cumsum(pc.binary_length(words).to_numpy())) + 1
            sizes = np.append(sizes, np.diff(ends, prepend=0))
        self.known = pa.concat_arrays([self.known, parts.take(pa.array(order))])
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        return order

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts cut into parts that are encoded alike wherever they stand, and where each text's parts end."""
        places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0]:places[-1]]
        places = places - places[0]
        like = text.copy()  # letters of two bytes make the same borders as others
        wide = np.flatnonzero((text >= 0xC3) & (text <= 0xC9) | (text == 0xD0) | (text == 0xD1))
        wide = wide[(text[wide] != 0xC3) | (text[wide + 1] != 0x97) & (text[wide + 1] != 0xB7)]
        like[wide] = like[wide + 1] = ord("a")
        begins = np.zeros(len(text) + 1, bool)
        begins[1:-1] = _BORDERS.take(like[:-1].astype(np.uint16) << 8 | like[1:])
        lines = np.flatnonzero(begins[:-2] & (text[:-1] == 10))  # a letter after a single line end begins a match
        begins[lines + 1] = _LETTER[like[lines + 1]]
        for i in np.flatnonzero(self._holds_special(texts)):
            begins[places[i]:places[i + 1]] = False
        begins[places] = True
        begins = np.flatnonzero(begins)
        parts = pa.Array.from_buffers(pa.large_string(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(text)])
        return parts, np.searchsorted(begins, places[1:])

    def encode(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        parts, last = self._parts(pa.array(texts, pa.string()).cast(pa.large_string()))
        if not len(parts):
            return [np.empty(0, "<u4")] * len(texts)
        parts = parts.dictionary_encode()
        if len(self.known) > self.cache_parts:
            self._forget()
        at = pc.index_in(parts.dictionary, self.known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(at < 0)
        if len(new):
            before = len(self.known)
            order = self._learn(parts.dictionary.take(pa.array(new)))
            at[new[order]] = np.arange(before, before + len(new))
        part = at.take(parts.indices.to_numpy())
        size = np.diff(self.ends).take(part)
        ends = np.cumsum(size)
        ids = self.ids.take(np.repeat(self.ends.take(part) - ends + size, size) + np.arange(ends[-1]))
        return np.split(ids, np.append(0, ends)[last[:-1]])


def _ids(library, text: str) -> list[int]:
    """The library's ids, without the character positions that it can track as well."""
    return library.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> IdEncoder:
    """One encoder for all tasks of a Python worker, so that later ones know the parts of earlier ones."""
    return IdEncoder(vocabulary)


def write_token_file(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                     vocabulary: bytes | None = None, end_id: int = END_ID, chunk_ids: int = CHUNK_IDS) -> None:
    """Write the documents' ids, each with ``end_id`` after it, as chunks under ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or tokenizer_file(VOCABULARY))

    chunk_type = StructType.fromDDL(_CHUNK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(chunk_type)
        encoder, end = _encoder(shared.value), np.array([end_id], "<u4")
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, held, size, full = [], [], 0, None

        def pack(n: int | None = None) -> pa.RecordBatch:
            ids = np.concatenate([x for ids in held[:n] for x in (ids, end)])
            row = {"part": part, "before": before, "n_ids": len(ids), "doc_ids": doc_ids[:n],
                   "lengths": [len(x) + 1 for x in held[:n]], **encode_blocks(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for rows in byte_slices(batch, "text"):
                for doc, ids in zip(rows["id"].to_pylist(), encoder.encode(rows["text"])):
                    doc_ids.append(doc)
                    held.append(ids)
                    size += len(ids) + 1
                    if full is None and size >= chunk_ids:
                        full = len(held), size
                    if full and size >= chunk_ids * 3 // 2:  # what is left is no small chunk
                        yield pack(full[0])
                        doc_ids, held, size, before = doc_ids[full[0]:], held[full[0]:], size - full[1], before + full[1]
                        full = None
        if held:
            yield pack()

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, chunk_type).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's ids, packed as little-endian unsigned 32-bit
    integers, and how many ids stand before them in the whole file."""
    chunks = spark.read.parquet(path)
    # A chunk knows its place in its part. What stands before the parts is one row for each writing task.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    ahead = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", ahead.alias("ahead"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_blocks(row)
                ends = np.cumsum(row["lengths"])
                for at in range(0, len(ends), 256):
                    docs = range(at, min(at + 256, len(ends)))
                    first = [int(ends[d]) - row["lengths"][d] for d in docs]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([row["doc_ids"][d] for d in docs], pa.int64()),
                        "start": pa.array([row["start"] + f for f in first], pa.int64()),
                        "ids": pa.array([ids[f:ends[d]].tobytes() for d, f in zip(docs, first)], pa.binary())})

    return (chunks.join(F.broadcast(starts), "part")
            .select((F.col("ahead") + F.col("before")).alias("start"), "doc_ids", "lengths", "gaps", "counts",
                    "slots1", "next1", "slots2", "next2", "blocks")
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and describe what reading it back gives."""
    path = work_dir(spark, "token-file")
    write_token_file(documents(spark, data_dir), path)
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
