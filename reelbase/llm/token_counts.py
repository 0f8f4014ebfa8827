"""Exact token counts of every prefix, by dynamic programming.

No piece of the vocabulary has a space after another character, so the tokens
of a text are those of its words, each with the spaces before it, one after
the other. The count of a prefix is therefore that of the words before it plus
that of the word's own part. Inside a long word, or a text without spaces, it is the count
of an earlier prefix plus one, for the last token. The table of all counts answers how
many tokens any prefix has, and how much of a text fits a budget, without encoding again.

NULL and empty texts have no tokens. Repeated rows are counted one by one.
Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType

from reelbase.llm.common import documents, map_rows, tokenizer_file

MODEL = "piece_bpe_32k.model"
CACHE_WORDS = 400_000  # words whose counts a task remembers; the results don't depend on it
SHORT_WORD = 32  # characters up to which the library counts each prefix; longer words are counted by recursion
TOKEN_LIMIT = 4096

_ONE = np.int32(1).tobytes()  # a space alone is one token
_SPACE = "▁"  # how the vocabulary writes a space; the library reads both alike
_WORD = re.compile(r" *[^ ]+| +")


class PrefixCounter:
    def __init__(self, model: bytes, cache_words: int = CACHE_WORDS):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.vocabulary = {self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())}
        self.longest = max(map(len, self.vocabulary))
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def _words(self, text: str) -> list[str]:
        """The words, each without the one space before it, which the library adds itself."""
        text = text.replace(_SPACE, " ")
        words = text.split(" ")
        return words if "" not in words else [w[1:] for w in _WORD.findall(" " + text)]

    def _learn(self, words: list[str]) -> None:
        """Remember the tokens of each word's prefixes, from the space before it on, as 32-bit integers."""
        short = [w for w in words if len(w) <= SHORT_WORD]
        prefixes = [w[:end] for w in short for end in range(1, len(w) + 1)]
        counts = np.fromiter(map(len, self.pieces.encode(prefixes, num_threads=1)), np.int32, len(prefixes)).tobytes()
        at = 0
        for word in short:
            end = at + 4 * len(word)
            self.known[word], at = _ONE + counts[at:end], end
        for word in words:
            if word not in self.known:
                self.known[word] = np.array(self.word_prefixes(" " + word)[1:], np.int32).tobytes()

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the tokens of its first 0, 1, 2 ... characters."""
        split = [self._words(t) if t else [] for t in texts]
        if len(self.known) > self.cache_words:
            self.known.clear()
        known = self.known
        self._learn(list({w for words in split for w in words if w not in known}))
        return [self._joined(words) if words else np.zeros(1, np.int32) for words in split]

    def _joined(self, words: list[str]) -> np.ndarray:
        """Each word's own counts on top of all words before it."""
        counts = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        whole = counts[np.cumsum(sizes) - 1]
        table = counts + np.repeat(np.cumsum(whole, dtype=np.int32) - whole, sizes)
        table[0] = 0  # the space before the first word is not the text's own
        return table

    def _tokens(self, piece: str) -> list[str]:
        # After a line break, which joins with nothing, the library adds no space.
        return self.pieces.encode("\n" + piece, out_type=str)[2:]

    def _stays_apart(self, last: str, piece: str) -> bool:
        """Whether ``piece`` is a token, and remains one after the token ``last``."""
        if (last, piece) not in self.apart:
            if len(self.apart) > self.cache_words:
                self.apart.clear()
            self.apart[last, piece] = self._tokens(last + piece) == [*filter(None, [last]), piece]
        return self.apart[last, piece]

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of every prefix of one word (with its spaces), from the empty one on.

        A prefix's last token is the one that stays apart from the last token
        before it, so each count is an earlier one plus one. No token is longer than the
        longest piece of the vocabulary, which bounds how far back it can begin.
        """
        word = word.replace(" ", _SPACE)
        counts, last = [0], [""]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.vocabulary and self._stays_apart("", piece) and self._stays_apart(last[start], piece):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # no piece of the vocabulary ends here: the character is spelled in bytes
                counts.append(counts[end - 1] + len(self._tokens(word[end - 1])))
                last.append("")
        return counts


def longest_prefix(table: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens, from the text's table."""
    return int(np.flatnonzero(table <= budget)[-1])  # a further character can also save tokens


def prefix_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  model: bytes | None = None) -> DataFrame:
    """(id, n_bytes, prefix_tokens): tokens of the first 0, 1, 2 ... characters; the last is the whole text's."""
    shared = docs.sparkSession.sparkContext.broadcast(model or tokenizer_file(MODEL))

    def make():
        counter, list_type = PrefixCounter(shared.value), to_arrow_type(ArrayType(IntegerType()))

        def run(columns: dict) -> dict:
            tables = counter.tables(columns["text"].to_pylist())
            ends = np.cumsum([0, *map(len, tables)], dtype=np.int32)
            return {"id": columns["id"], "n_bytes": columns["n_bytes"],
                    "prefix_tokens": pa.ListArray.from_arrays(ends, np.concatenate(tables)).cast(list_type)}
        return run

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, make, f"id {id_type}, n_bytes long, prefix_tokens array<int>").withColumnRenamed("id", id_col)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the usual context of 4096 tokens."""
    n_tokens = F.coalesce(F.get("prefix_tokens", F.size("prefix_tokens") - 1), F.lit(0)).cast("long")
    return (prefix_tokens(documents(spark, data_dir))
            .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit")))
