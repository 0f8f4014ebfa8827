"""From raw documents to token ids, in stages that are stored one by one.

Each stage reads what the one before it kept and returns the columns of the documents;
the last one returns token ids. A stored stage survives lost executors and can be
inspected or reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality
from reelbase.llm.common import documents
from reelbase.session import work_dir
from reelbase.sources.tables import load


def _recounted(docs: DataFrame) -> DataFrame:
    """Keep the length column true to the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_passing(docs)


def strip_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines that many documents share."""
    return _recounted(line_dedup.strip_boilerplate(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    return _recounted(decontamination.remove_benchmark(docs, load(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, and a digest of the bytes that they decode to."""
    return byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", strip_lines),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored and read again."""
    folder, docs = work_dir(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
