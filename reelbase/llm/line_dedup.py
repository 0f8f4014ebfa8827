"""Removal of lines that many documents share, against levelled sorted runs of line hashes.

The line store works like a log-structured index. Each new batch of documents
is reduced to one row per line key (hash and number of documents), keys that
the runs have already settled as common are anti-joined away, and the rest
becomes a new sorted run of the lowest level. When a level is full, its runs
are merged into one run of the next level, so a key is rewritten only a
logarithmic number of times while the corpus grows.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case, hashed to 128 bits. Lines without a key (blank lines) are never
counted nor dropped. A NULL or empty text is one empty line. Each row counts
as a document, repeated rows too, unless groups of documents are given; a line
repeated within a document counts once. Runs hold counts, not documents, so a line that a third of all documents
hold is a single row of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm.common import documents, let, map_rows, utf8
from reelbase.llm.near_dedup import likely_duplicates, with_unique_ids
from reelbase.session import cut_lineage, work_dir

MIN_DOCS = 10
LEVEL_SIZE = 4
BATCHES = 6


def _key_maker():
    import xxhash

    digest = xxhash.xxh3_128_digest

    def run(columns: dict) -> dict:
        keys, places = [], []
        for text in utf8(columns["_text"]):
            found: dict[bytes, list[int]] = {}
            for i, line in enumerate(text.split(b"\n")):
                if line := line.strip().lower():  # bytes: ASCII white space and A-Z only
                    found.setdefault(digest(line), []).append(i)
            keys.append([{"key": k, "lines": v} for k, v in found.items()])
        return {"_row": columns["_row"], "found": keys}

    return run


def line_keys(docs: DataFrame, row: dict, text_col: str = "text") -> DataFrame:
    """One row per document and distinct line key: ``row``'s columns, key, and the line numbers."""
    row_col = F.struct(*[c.alias(n) for n, c in row.items()])
    wanted = docs.select(row_col.alias("_row"), F.col(text_col).cast("string").alias("_text"))
    row_type = wanted.schema["_row"].dataType.simpleString()
    mapped = map_rows(wanted, _key_maker,
                      f"_row {row_type}, found array<struct<key:binary,lines:array<int>>>")
    return mapped.select("_row.*", F.explode("found").alias("f")).select(*row, "f.key", "f.lines")


class LineRuns:
    """Sorted runs of (key, n_docs) in levels, under a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 min_docs: int = MIN_DOCS, level_size: int = LEVEL_SIZE):
        self.spark, self.folder = spark, folder or work_dir(spark, "line-runs")
        self.min_docs, self.level_size = min_docs, level_size
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _counts(self, paths: list[str]) -> DataFrame:
        runs = (self.spark.read.schema("key binary, n_docs long").parquet(*paths) if paths
                else self.spark.createDataFrame([], "key binary, n_docs long"))
        return runs.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = f"{self.folder}/level={level}/run={self.written}"
        counts.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        self.levels[level].append(path)

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents so far."""
        return (self._counts([p for level in self.levels for p in level])
                .where(F.col("n_docs") >= self.min_docs).select("key"))

    def add(self, keys: DataFrame) -> None:
        """Take in a batch: a row per document and distinct key."""
        fresh = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))
        if self.written:
            fresh = fresh.join(self.common(), "key", "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.level_size:
            full, self.levels[level] = self.levels[level], []
            self._write(self._counts(full), level + 1)
            level += 1


def drop_common_lines(docs: DataFrame, runs: LineRuns, id_col: str = "doc_id", text_col: str = "text",
                      ) -> DataFrame:
    """``docs`` with two more columns, ``_n_lines`` and ``_n_dropped``, and the other lines as text.

    The common keys meet the documents' keys, and only the numbers of the
    lines to drop travel back to the texts. Texts without such lines, NULL
    included, stay as they are. A row is known by its id and the hash of its
    text, so NULL or repeated ids do no harm.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    mark = {"_id": F.col(id_col), "_print": F.xxhash64(text)}
    common = cut_lineage(runs.common())  # stored, so that a join partition with a very common key can be split
    drops = (line_keys(docs, mark, text_col).join(common, "key")
             .groupBy("_id", "_print").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("_drop")))
    left = docs.select(F.struct("*").alias("_doc"), text.alias("_text"), *[c.alias(n + "_") for n, c in mark.items()])
    joined = left.join(drops, F.col("_id").eqNullSafe(F.col("_id_")) & (F.col("_print") == F.col("_print_")), "left")
    lines = F.split("_text", "\n")
    kept = let(lines, lambda all_lines: F.array_join(_without(all_lines, F.array_sort("_drop")), "\n"))
    new_text = F.when(F.col("_drop").isNull(), F.col("_doc")[text_col]).otherwise(kept)
    return joined.select(*[new_text.alias(c) if c == text_col else F.col("_doc")[c].alias(c) for c in docs.columns],
                         F.size(lines).cast("long").alias("_n_lines"),
                         F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("_n_dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` but for those at the ascending places ``dropped``: the stretches between them, one after the other."""
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))

    def stretches(at: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(at) - 1),
                           lambda i: F.slice(lines, F.get(at, i - 1) + 2, F.get(at, i) - F.get(at, i - 1) - 1))
    return F.flatten(let(edges, stretches))


def index_lines(docs: DataFrame, text_col: str = "text", min_docs: int = MIN_DOCS, batches: int = BATCHES) -> LineRuns:
    """Runs over all ``docs``, taken in as ``batches`` batches after one pass over the texts."""
    # The scan's partition decides the batch, as files arriving one after the other would.
    keys = line_keys(docs, {"batch": _batch(batches)}, text_col).select("batch", "key")
    return _index_keys(keys, min_docs, batches)


def index_group_lines(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = MIN_DOCS, batches: int = BATCHES) -> LineRuns:
    """Runs that count a line once for each group of documents that holds it.

    ``groups`` has ``id_col`` and ``component_id``; a document that it leaves out is a
    group of its own. Ids must be unique.
    """
    members = groups.select(F.col(id_col).alias("_id"), F.col("component_id").alias("_group"))
    keys = (line_keys(docs, {"_id": F.col(id_col).cast("long")}, text_col).join(members, "_id", "left")
            .select(F.coalesce("_group", "_id").alias("_group"), "key").distinct())
    return _index_keys(keys.select(_batch(batches).alias("batch"), "key"), min_docs, batches)


def _batch(batches: int) -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(batches))


def _index_keys(keys: DataFrame, min_docs: int, batches: int) -> LineRuns:
    spark = keys.sparkSession
    runs = LineRuns(spark, min_docs=min_docs)
    landed = f"{runs.folder}/landed"
    keys.write.partitionBy("batch").parquet(landed)
    stored = spark.read.schema("key binary, batch int").parquet(landed)
    for i in range(batches):
        runs.add(stored.where(F.col("batch") == i).select("key"))
    return runs


def strip_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that many documents share, whatever their part of a text.

    Near copies count as one document here: lines that only copies of one text
    hold are no boilerplate, and stay for a later step to judge the copies as a whole.
    """
    rows, row_id = with_unique_ids(docs, id_col)
    copies = likely_duplicates(rows, row_id, text_col).where(~F.col("kept"))
    runs = index_group_lines(rows, copies, row_id, text_col)
    return drop_common_lines(rows, runs, row_id, text_col).select(*docs.columns)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after the removal of lines that at least ten documents hold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    cleaned = drop_common_lines(docs, index_lines(docs))
    return cleaned.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
