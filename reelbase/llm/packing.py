"""Documents packed into training sequences of a fixed number of tokens.

Each document is encoded once and ends with an end id. Documents longer than a
sequence are cut into whole sequences and a rest; no other document is cut. How the
pieces share sequences is planned from the number of pieces of each length (see
``bin_completion``), which has at most one entry for each length whatever the size of
the corpus. Every piece then finds its place by its number among the pieces of its
length. The numbers come from counts by task, so that no task sees all pieces of a
common length.

NULL and empty texts are the end id alone. Rows that repeat a document id, or have
none, are packed like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbase.llm.bin_completion import Filling, pack
from reelbase.llm.common import as_written, documents, spread, tokenizer_file
from reelbase.session import cut_lineage

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CAPACITY = 4096
WORDS_AT_ONCE, BYTES_AT_ONCE = 1 << 16, 1 << 24  # bound the memory of a task


# Letters that have a lower case of one letter and stay as they are in Unicode's composed form.
_LETTERS, _LOWER_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ", "a-zß-öø-ÿа-џ"


class WordEncoder:
    """Ids of texts, for vocabularies that lower-case texts, mark word ends, and have no tokens
    that reach across white space or from a letter to a digit or sign.

    Each distinct word of a batch is cut after its letters, and each distinct part is encoded
    once. Parts of plain letters need only the vocabulary's merges. Others are encoded in a few
    long texts, in which ``MARK`` stands between them; it must be a single token of the vocabulary.
    """

    MARK = "\x01"

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_buffer(vocabulary)
        self.mark_id, = self._ids(self.library, self.MARK)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.merges = Tokenizer(self.library.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        for token, i in self.library.get_vocab(with_added_tokens=False).items():
            self.ends_word[i] = token.endswith(self.library.model.end_of_word_suffix)
        if self._ids(self.library, "Ab.").tolist() != [*self._ids(self.merges, "ab"), *self._ids(self.library, ".")]:
            raise ValueError("the vocabulary must lower-case texts and part letters from signs")

    @staticmethod
    def _ids(library, text: str) -> np.ndarray:
        return np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_letters(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self._ids(self.merges, as_written(_joined(parts, "\n")))
        return found, np.diff(np.flatnonzero(self.ends_word.take(found)), prepend=-1)

    def _encode_others(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if pc.any(pc.match_substring(parts, self.MARK)).as_py():
            alone = [self._ids(self.library, x) for x in parts.to_pylist()]
            return np.concatenate(alone), np.array([len(x) for x in alone])
        found = self._ids(self.library, _joined(parts, f" {self.MARK} ").as_py())
        marks = np.flatnonzero(found == self.mark_id)
        return np.delete(found, marks), np.diff([-1, *marks, len(found)]) - 1

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each has."""
        whole = pa.array(np.zeros(len(words), bool))
        for special in self.special:
            whole = pc.or_(whole, pc.match_substring(words, special, ignore_case=True))
        cut = pc.replace_substring_regex(words, rf"([{_LETTERS}])([!-@\[-`{{-~])", r"\1 \2")
        # Other words are left as they are: some letters join with an accent after them in one case only.
        cut = pc.if_else(pc.match_substring_regex(cut, f"^[ -~{_LETTERS}]*$"), pc.utf8_lower(cut), cut)
        split = pc.ascii_split_whitespace(pc.if_else(whole, words, cut))
        parts = split.flatten().dictionary_encode()
        letters = pc.match_substring_regex(parts.dictionary, f"^[{_LOWER_LETTERS}]+$")
        ids, sizes = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
        for chosen, encode in ((letters, self._encode_letters), (pc.invert(letters), self._encode_others)):
            some = parts.dictionary.filter(chosen)
            for at in range(0, len(some), WORDS_AT_ONCE):
                found, size = encode(some.slice(at, WORDS_AT_ONCE))
                ids.append(found)
                sizes.append(size)
        place = np.argsort(np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable"))
        table, size = spread(np.concatenate(ids), np.concatenate(sizes), place.take(parts.indices.to_numpy()))
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return table, np.diff(np.append(0, np.cumsum(size)).take(ends), prepend=0)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each with ``end_id`` after it, and how many each has."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        table, size = self._encode_words(words.dictionary)
        table, size = np.append(table, np.uint32(end_id)), np.append(size, 1)
        n_words = pc.list_value_length(split).to_numpy()
        codes = np.insert(words.indices.to_numpy(), np.cumsum(n_words), len(size) - 1)
        ids, sizes = spread(table, size, codes)
        return ids, np.diff(np.cumsum(sizes)[np.cumsum(n_words + 1) - 1], prepend=0)


def _joined(parts: pa.Array, between: str) -> pa.StringScalar:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), between)[0]


def _cut(ids: np.ndarray, sizes: np.ndarray, capacity: int) -> pa.Array:
    """For each text, its ids in pieces of at most ``capacity``."""
    n_pieces = -(-sizes // capacity)
    last = np.cumsum(n_pieces)
    nth = np.arange(last[-1]) - np.repeat(last - n_pieces, n_pieces)
    starts = np.append(np.repeat(np.cumsum(sizes) - sizes, n_pieces) + nth * capacity, len(ids)) * 4
    pieces = pa.Array.from_buffers(pa.binary(), len(nth), [None, pa.py_buffer(starts.astype(np.int32)),
                                                           pa.py_buffer(ids.astype("<u4"))])
    return pa.ListArray.from_arrays(np.append(0, last).astype(np.int32), pieces)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: bytes | None = None,
                 end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """(id, piece, start, length, ids): each document's ids in pieces of at most ``capacity``,
    packed as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or tokenizer_file(VOCABULARY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BYTES_AT_ONCE, side="right")))
                rows, at = batch.slice(at, end - at), end
                yield pa.RecordBatch.from_arrays([rows.column("id"), _cut(*encoder.encode(rows.column("text"), end_id), capacity)],
                                                 ["id", "pieces"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    pieces = (rows.mapInArrow(run, f"id {id_type}, pieces array<binary>")
              .select("id", F.posexplode("pieces").alias("piece", "ids")))
    return pieces.select(F.col("id").alias(id_col), "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


class _Places:
    """Where the pieces of a plan lie, by their number when all are sorted by length."""

    def __init__(self, plan: list[Filling]):
        rows, sequence = [], 0
        for times, items in plan:
            offset = 0
            for length, n in items:
                rows.append((length, times * n, n, sequence, offset))
                offset += length * n
            sequence += times
        rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, held, self.each, self.sequence, self.offset = rows.T
        self.first = np.cumsum(held) - held

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence ids and offsets."""
        at = np.searchsorted(self.first, numbers, side="right") - 1
        bins, nth = np.divmod(numbers - self.first[at], self.each[at])
        return self.sequence[at] + bins, self.offset[at] + nth * self.length[at]


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset; its column ``length`` is from 1 to ``capacity``.

    The rows are stored, so that all steps see them in the same tasks and order.
    """
    # Columns go along as one struct, so that their names can't clash.
    rows = cut_lineage(pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("length"),
                                     F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("nth")))
    by_task = cut_lineage(rows.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        counts[r.length] = r.n
    shorter = (np.cumsum(counts) - counts).tolist()
    places = rows.sparkSession.sparkContext.broadcast(_Places(pack(counts, capacity)))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0))
                                               + F.get(F.lit(shorter), F.col("length"))).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "task").orderBy("nth")) - 1
    numbered = (rows.withColumn("within", within).join(starts, ["length", "task"])
                .select("row", (F.col("first") + F.col("within")).alias("number")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence), pa.array(offset)],
                                             ["row", "sequence_id", "offset"])

    row_type = rows.schema["row"].dataType.simpleString()
    return (numbered.mapInArrow(run, f"row {row_type}, sequence_id long, offset long")
            .select("row.*", "sequence_id", "offset"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the ids of whole sequences, from placed pieces that still have their ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))), lambda p: p["ids"])
    return placed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = token_pieces(documents(spark, data_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(pieces)
