"""A layout of the serving store in which lookups by shop, item, hour or row key skip most of it.

Each column is divided into ranges of equally many rows. The numbers of a row's ranges,
with their binary digits taken in turn, give its place on a curve that keeps rows close
in all columns together. The table is sorted along that curve and written in small row
groups, whose least and largest values tell a reader which to skip. Row keys are random,
so each row group also has a Bloom filter for them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTERED_BY = ("shopid", "itemid", "timestamp")
# Row groups in one file. The last one of a file may be short.
GROUPS_PER_FILE = 64


def curve_place(bounds: dict[str, list], bits: int) -> Column:
    """Place on the curve: the digits of each column's range number, taken in turn."""
    place = F.lit(0).cast("long")
    for turn, (column, limits) in enumerate(bounds.items()):
        # Ranges whose bounds are below the value; NULL comes first.
        number = F.coalesce(F.size(F.filter(F.array(*map(F.lit, limits)), lambda b: b < F.col(column))), F.lit(0))
        for bit in range(bits):
            digit = F.shiftright(number, bit).bitwiseAND(1).cast("long")
            place = place.bitwiseOR(F.shiftleft(digit, bit * len(bounds) + turn))
    return place


def write_clustered(store: DataFrame, path: str, rows_per_block: int = 1_000_000) -> None:
    """Write ``store`` to the new folder ``path``, with the ``block`` (row group) of each row.

    All columns stay as they are. The bounds of the ranges, a few hundred values at most,
    are estimated over the whole table.
    """
    rows = store.count()
    blocks = max(1, math.ceil(rows / rows_per_block))
    bits = math.ceil(math.log2(blocks) / len(CLUSTERED_BY)) + 1
    cuts = [k / 2 ** bits for k in range(1, 2 ** bits)]
    bounds = dict(zip(CLUSTERED_BY, store.approxQuantile(list(CLUSTERED_BY), cuts, 0.25 / 2 ** bits)))
    files = math.ceil(blocks / GROUPS_PER_FILE)
    along = (store.withColumn("place", curve_place(bounds, bits)).repartitionByRange(files, "place", "rowkey")
             .sortWithinPartitions("place", "rowkey"))
    # Number of the task that writes a file, and of the row within it.
    row = F.monotonically_increasing_id()
    file, in_file = F.shiftright(row, 33), row.bitwiseAND((1 << 33) - 1)
    block = F.shiftleft(file, 32) + F.floor(in_file / rows_per_block)
    (along.withColumn("block", block).drop("place")
     .write.option("parquet.block.row.count.limit", rows_per_block)
     .option("parquet.bloom.filter.enabled#rowkey", "true")
     .option("parquet.bloom.filter.expected.ndv#rowkey", rows_per_block).parquet(path))
