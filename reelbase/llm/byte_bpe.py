"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut in half until the pieces are short; pieces are encoded on their
own, and neighbours are joined by encoding a window around their border anew.
The window grows until it begins and ends at settled places: a space that
follows a character other than white space. The split pattern lets a match
hold a space only as its first character or inside white space, so every such
place begins a new match in the whole text as well as in any piece around it;
tokens never cross matches, hence those outside the window stay as they are.
Decoding joins the halves' bytes up the same tree.

NULL and empty texts have no tokens. Repeated rows are encoded one by one.
Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm.common import documents, map_rows, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 8192
WINDOW = 64


class TreeEncoder:
    """Encodes and decodes texts of any length; ``leaf`` is the most characters or ids done at once."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN, leaf: int = LEAF, window: int = WINDOW):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.size_of = dict(zip(ranks.values(), map(len, ranks)))
        self.leaf, self.window = leaf, window

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.bpe.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle),
                          self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        begin = self._settled(text, middle, start, -1)
        stop = self._settled(text, middle, end, 1)
        keep = len(left) - self._tokens_in(reversed(left), text[begin:middle])
        drop = self._tokens_in(right, text[middle:stop])
        return left[:keep] + self.bpe.encode_ordinary(text[begin:stop]) + right[drop:]

    def _settled(self, text: str, middle: int, limit: int, way: int) -> int:
        """The settled place nearest to ``middle`` on one side, or ``limit`` if there is none."""
        reach = self.window
        while True:
            edge = max(limit, middle - reach) if way < 0 else min(limit, middle + reach)
            low, high = sorted((middle, edge))
            at = text.rfind(" ", low, high) if way < 0 else text.find(" ", low, high)
            while at > 0 and text[at - 1].isspace():
                at = text.rfind(" ", low, at) if way < 0 else text.find(" ", at + 1, high)
            if at > 0:
                return at
            if edge == limit:
                return limit
            reach *= 2

    def _tokens_in(self, ids, part: str) -> int:
        """How many of the first ``ids`` make up ``part``."""
        size = len(part.encode())
        for count, total in enumerate(accumulate((self.size_of[i] for i in ids), initial=0)):
            if total >= size:
                return count
        raise ValueError("tokens end before the text they encode")

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rank_file: bytes | None = None) -> DataFrame:
    """(id, ids): token ids packed as little-endian unsigned 32-bit integers."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file or tokenizer_file(RANKS))

    def make():
        encode = TreeEncoder(ranks.value).encode
        return lambda c: {"id": c["id"], "ids": [
            np.array(encode(text or ""), "<u4").tobytes() for text in c["text"].to_pylist()]}

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, make, f"id {id_type}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, id_col: str = "doc_id", rank_file: bytes | None = None) -> DataFrame:
    """(id, ids, decoded): the packed ids and the bytes that they stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file or tokenizer_file(RANKS))

    def make():
        decode = TreeEncoder(ranks.value).decode
        return lambda c: {"id": c["id"], "ids": c["ids"], "decoded": [
            decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in c["ids"].to_pylist()]}

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    id_type = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, make, f"id {id_type}, ids binary, decoded binary").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Token counts, and digests of the ids and of the bytes that they decode to."""
    return decode_ids(encode_texts(docs)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trip_digests(documents(spark, data_dir))
