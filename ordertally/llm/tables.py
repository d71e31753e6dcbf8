"""Helpers shared by the corpus operators: working tables and Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ordertally.session import new_work_dir

# Python tasks work through a batch in slices of about this many text bytes,
# which bounds their memory whatever the size of the batch.
SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


# Tables written by this process, in order.
_written: list[str] = []


def written_tables() -> list[str]:
    """Paths of all working tables that this process has written so far and not removed."""
    return list(_written)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove working tables of this process that nothing reads any more."""
    for path in set(paths) & set(_written):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _written.remove(path)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    The written copy cuts the lineage, survives lost executors, and keeps
    several readers from computing the same rows again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    _written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each begins (NULL: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut where about ``SLICE_BYTES`` of text have gathered."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for begin, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)
