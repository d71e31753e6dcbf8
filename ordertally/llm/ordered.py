"""Rows that Python tasks read group after group, in order, without holding a group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ordertally.llm.tables import SLICE_BYTES


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one by one."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def batches_of(rows: Iterable[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows, sent off where the texts at place ``text`` have gathered."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[text])
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def joined_digests(rows: DataFrame, keys: list[str], separator: str) -> DataFrame:
    """``keys`` and ``sha256`` of the texts in each group's last column, joined in order.

    The rows of a group must already lie together, in order, in one partition. Such a
    digest needs all of them in turn, so one task reads a group, but as a stream.
    """
    spark = rows.sparkSession
    wanted = spark.createDataFrame([], rows.select(*keys).schema).selectExpr("*", "'' AS sha256")
    schema, between = to_arrow_schema(wanted.schema), separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for key, group in groupby(rows_of(batches), key=lambda row: row[:-1]):
                digest = hashlib.sha256(next(group)[-1].encode())
                for row in group:
                    digest.update(between + row[-1].encode())
                yield *key, digest.hexdigest()
        return batches_of(each(), schema, text=len(keys))

    return rows.mapInArrow(digests, wanted.schema)
