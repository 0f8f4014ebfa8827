"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are whole numbers and a score is their exact inner product. For each anchor, the
best rows of its own label are its positives; for each positive, the best rows of other
labels inside a band below the positive's score are its negatives. Both are one search:
the k best rows of a request (an anchor, a range of scores, and whether labels must agree).

Requests and rows are dealt into blocks, and each pair of blocks is one group of bounded
size. There, one-bit codes bound all scores (see ``one_bit_codes``). A row is out when its
upper bound is below the k-th best lower bound of rows that surely count, or when the
range can't hold its score. All others are scored exactly, so the result is exact.

Rows without an id, label or vector, or with a missing or non-finite component, take no
part. Shorter vectors count as ending in zeros. Equal scores are ranked by the smaller id.
Rows that share an id are never each other's candidates, but each of them can be found.
Components should stay below 2**24, so that scores fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.llm.one_bit_codes import bounds, encode
from reelbase.session import cut_lineage

ROW_BLOCK, REQUEST_BLOCK = 1 << 16, 1 << 14  # most rows and requests, on average, of a group
ROWS_AT_ONCE, REQUESTS_AT_ONCE, SCORES_AT_ONCE = 1 << 12, 1 << 9, 1 << 17  # bound a task's memory
NO_LIMIT = 1 << 62


def coded_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector, code, lengths) of the rows that take part; the last three are packed numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    plain = valid.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.transform(vector_col, lambda x: x.cast("long")).alias("vector"))
    size = max(plain.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                lists = part.column("vector")
                held = lists.value_lengths().to_numpy()
                vectors = np.zeros((len(held), size), np.int64)
                vectors[np.arange(size) < held[:, None]] = lists.flatten().to_numpy()
                code, lengths = encode(vectors)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"),
                     *[pa.array([row.tobytes() for row in x], pa.binary()) for x in (vectors, code, lengths)]],
                    ["id", "label", "vector", "code", "lengths"])

    return plain.mapInArrow(run, "id long, label long, vector binary, code binary, lengths binary")


def _matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _first(scores: np.ndarray, ids: np.ndarray, request: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best of each request."""
    order = np.lexsort((ids, -scores, request))
    new = np.flatnonzero(np.diff(request[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(new, np.diff(new, append=len(order)))
    return order[rank < k]


def _search(requests: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The k best rows of each request, within a block."""
    wanted = requests["wanted"].combine_chunks()
    owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
    key, least, most = (wanted.flatten().field(c).to_numpy() for c in ("key", "least", "most"))
    anchor, label = (requests[c].to_numpy()[owner] for c in ("id", "label"))
    vectors = _matrix(requests["vector"], "<i8")
    ids, labels, others = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], "<i8")
    codes = _matrix(rows["code"], "<u8")
    lengths = _matrix(rows["lengths"], "<f8")
    codes = codes.reshape(len(codes), lengths.shape[1] - 1, -1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a in range(0, len(anchor), REQUESTS_AT_ONCE):
        part = slice(a, a + REQUESTS_AT_ONCE)
        first = owner[a]
        anchors, place = vectors[first:owner[part][-1] + 1], owner[part] - first
        low_limit, high_limit = least[part, None], most[part, None]
        for r in range(0, len(ids), ROWS_AT_ONCE):
            some = slice(r, r + ROWS_AT_ONCE)
            low, high = (x[place] for x in bounds(anchors, codes[some], lengths[some]))
            fits = (((label[part, None] == labels[some]) == same_label) & (anchor[part, None] != ids[some])
                    & (high >= low_limit) & (low <= high_limit))
            if low.shape[1] > k:
                sure = np.where(fits & (low >= low_limit) & (high <= high_limit), low, -np.inf)
                fits &= high >= np.partition(sure, -k, axis=1)[:, -k, None]
            at, row = np.nonzero(fits)
            scores = np.empty(len(at), np.int64)
            for s in range(0, len(at), SCORES_AT_ONCE):
                pair = slice(s, s + SCORES_AT_ONCE)
                scores[pair] = np.einsum("ij,ij->i", anchors[place[at[pair]]], others[some][row[pair]])
            good = np.flatnonzero((scores >= least[part][at]) & (scores <= most[part][at]))
            at, row, scores = at[good] + a, row[good] + r, scores[good]
            best = _first(scores, ids[row], at, k)
            found.append((at[best], row[best], scores[best]))
    at, row, scores = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    best = _first(scores, ids[row], at, k)
    return pa.table({"id": anchor[at[best]], "key": key[at[best]], "found": ids[row[best]], "score": scores[best]})


def best_rows(requests: DataFrame, coded: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(id, key, found, score, rank): the k best rows for each request.

    ``requests`` has id, label and vector of an anchor, and what is wanted for it: a list of keys, each
    with the least and the most score allowed.
    """
    spark = coded.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(4 * tasks, -(-coded.count() // ROW_BLOCK))
    request_blocks = max(1, -(-requests.count() // REQUEST_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return (df.toDF(*df.columns)  # both sides may come from the same rows
                .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("i", "j"))

    left = dealt(requests, "j", request_blocks, "i", row_blocks)
    right = dealt(coded, "i", row_blocks, "j", request_blocks)

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        return _search(a, b, k, same_label)

    found = left.cogroup(right).applyInArrow(search, "id long, key long, found long, score long")
    order = Window.partitionBy("id", "key").orderBy(F.desc("score"), "found")  # at most k rows from each block
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "vector",
                   label_col: str = "label", positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vector_col`` holds whole numbers, ``is_anchor`` tells the anchors by ``id_col``, and ``band`` is
    the range of a negative's score in hundredths of the positive's.
    """
    coded = cut_lineage(coded_vectors(rows, id_col, vector_col, label_col))
    anchors = coded.withColumnRenamed("id", id_col).where(is_anchor).withColumnRenamed(id_col, "id").select("id", "label", "vector")
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-NO_LIMIT).alias("least"), F.lit(NO_LIMIT).alias("most")))
    near = cut_lineage(best_rows(anchors.withColumn("wanted", any_score), coded, positives, True))
    pairs = near.select("id", F.col("found").alias("key"), F.col("score").alias("positive_score"))
    share = [F.col("positive_score") * part / F.lit(100).cast("decimal(3,0)") for part in band]
    limits = F.struct("key", F.ceil(share[0]).cast("long").alias("least"), F.floor(share[1]).cast("long").alias("most"))
    requests = anchors.join(pairs.groupBy("id").agg(F.collect_list(limits).alias("wanted")), "id")
    return (best_rows(requests, coded, negatives, False).join(pairs, ["id", "key"])
            .select(F.col("id").alias("anchor_id"), F.col("key").alias("positive_id"), "rank",
                    F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
