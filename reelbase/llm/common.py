"""What the text operators share: tables, tokenizer files and small expressions."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbase.sources.tables import load

WHITE = r"\x20\x09-\x0D"
_SLICE_ROWS = 256


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside other lambdas."""
    return F.transform(F.array(value), use)[0]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes, read where the job starts and sent along with its tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR. The files
    are a few megabytes at most, whatever the size of the corpus.
    """
    with open(posixpath.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _written_bytes() -> np.ndarray:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    written = np.arange(256, dtype="<u4")
    others = np.setdiff1d(written, plain)
    written[others] = 256 + np.arange(len(others))
    written[10] = 10
    return written


_WRITTEN_BYTES = _written_bytes()


def as_written(text: pa.StringScalar) -> str:
    """The text as a byte-level vocabulary writes it, one character for each byte; line ends are left as they are."""
    return _WRITTEN_BYTES.take(np.frombuffer(text.as_buffer(), np.uint8)).tobytes().decode("utf-32-le")


def spread(table: np.ndarray, size: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all coded entries one after the other, and how many each has; ``table`` has ``size`` ids of each entry."""
    sizes = size.take(codes)
    ends, start = np.cumsum(sizes), np.cumsum(size) - size
    return table.take(np.repeat(start.take(codes) - ends + sizes, sizes) + np.arange(sizes.sum())), sizes


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict], dict]], schema: str,
             slice_rows: int = _SLICE_ROWS) -> DataFrame:
    """Arrow-batched map: ``make`` runs once a task and returns a function of column lists.

    Batches are cut into slices of a few hundred rows before they become
    Python objects, so memory stays bounded when texts are very long.
    """
    spark_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, work = to_arrow_schema(spark_schema), make()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                out = work({n: part.column(n) for n in part.schema.names})
                yield pa.RecordBatch.from_arrays(
                    [out[f.name] if isinstance(out[f.name], pa.Array) and out[f.name].type == f.type
                     else pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, spark_schema)


def byte_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``most`` bytes of text, or one row if that has more."""
    ends, at = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)), 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes, NULL as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
