"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit for each failed rule, so that a policy (the set of rules that
reject) can be changed, versioned and compared later without reading a text
again: applying it is one bitwise AND.

All steps are Spark SQL functions. Words are runs of characters other than
ASCII white space. A NULL or empty text has no words and measures 0
everywhere. Repeated rows are judged one by one; columns besides the id and
the text are not read.

Words are long only where spaces end them: Chinese, Japanese or Thai texts have none, so
the upper bound on the length of words is for texts that are mostly in other scripts.
``n_unspaced`` counts the characters of such scripts where that bound is passed, else it is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm.common import WHITE, documents, let

WINDOW = 8

# Name of each rule and the condition on which a document fails it. A rule's
# bit is its place in this table: append new rules, never reorder them.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words AND 2 * n_unspaced <= word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "stutter": "10 * n_echo_words > 3 * n_words",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_echo_words", "n_unspaced"]

# Characters of scripts that don't separate words by spaces, with their punctuation.
UNSPACED = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
            r"\u3001-\u303F\u30FC\uFF01-\uFF0F\uFF1A-\uFF20]")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of the rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
PROSE = Policy("prose", 1, tuple(RULES))


def _repeated_words(words: Column) -> Column:
    """Words inside any window of WINDOW words that the text holds at least twice."""
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(starts: Column) -> Column:
        # Each start covers WINDOW words, or fewer where the next one begins earlier.
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: F.coalesce(
            x["h"] == F.get(ordered, i - 1)["h"], F.lit(False)) | F.coalesce(
            x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(ordered, lambda s: let(starts(s), covered)))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, count))


def _echoes(words: Column) -> Column:
    """Words equal to the word before them."""
    return F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1))))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the MEASURES and ``failed_rules``, a bit for each rule."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.regexp_replace(text, f"^[{WHITE}]+", "")
    words = F.filter(F.split(trimmed, f"[{WHITE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
    parts = docs.select(F.col(id_col), text.alias("text"), words.alias("words"), lines.alias("lines"))
    word_chars = F.char_length(F.array_join("words", ""))
    measured = parts.select(
        F.col(id_col),
        F.size("words").cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        let(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"),
        let(F.col("words"), _echoes).cast("long").alias("n_echo_words"),
        F.when(word_chars > 20 * F.size("words"), F.regexp_count("text", F.lit(UNSPACED))).otherwise(0)
        .cast("long").alias("n_unspaced"))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def passes(policy: Policy, ledger_bits: str = "failed_rules") -> Column:
    """True where a document fails none of the policy's rules."""
    return F.col(ledger_bits).bitwiseAND(F.lit(policy.mask)) == 0


def keep_passing(docs: DataFrame, policy: Policy = PROSE, text_col: str = "text") -> DataFrame:
    """The documents that a policy keeps, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return quality_ledger(rows, "row", "text").where(passes(policy)).select("row.*")


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: all rejected by it, and rejected by it alone.

    Works on counts per bit pattern, so the second step sees at most two to
    the number of rules rows. An empty ledger gives zeros.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    bit = {rule: 1 << i for i, rule in enumerate(RULES) if rule in policy.rules}
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).alias("bit"))
                                for r, b in bit.items()]))
    zeros = ledger.sparkSession.createDataFrame([(0, 0)], "bits int, count long")
    return (patterns.unionByName(zeros).select("bits", "count", rules.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                       .otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("n_failed_alone")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the base and the prose policy."""
    ledger = quality_ledger(documents(spark, data_dir))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE)).alias("base_failed"), passes(PROSE).alias("kept"), "failed_rules")
