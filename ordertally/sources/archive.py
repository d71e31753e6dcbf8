"""Archived JSON-lines files of orders.

Each non-blank line holds one order in the same form as a message value.  A
leading byte-order mark and white space (carriage returns included) around
the object are ignored; lines are independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_orders, is_blank, strip_line


def decoded_archive_lines(lines: DataFrame, include_blank: bool = False) -> DataFrame:
    """Decode ``(path, line_no, line)`` rows.

    Output: ``path, line_no, blank, itemid, count, timestamp, price, orderid,
    shopid, region, malformed``; blank lines are dropped unless
    ``include_blank`` (then their order fields are NULL and not malformed).
    """
    base = lines.select(
        "path", "line_no",
        is_blank(F.col("line")).alias("blank"),
        strip_line(F.col("line")).alias("_text"),
    )
    if not include_blank:
        base = base.where(~F.col("blank"))
    return decode_orders(base, "_text", ["path", "line_no", "blank"])


def read_archive_files(spark: SparkSession, folder: str, glob: str = "*.jsonl",
                       relative: bool = True) -> DataFrame:
    """Read archived JSON-lines files as ``(path, line_no, line)`` rows.

    Files are listed recursively under ``folder``; large files are split
    across tasks by the text reader (lines are split on ``\n`` only, so a
    trailing carriage return stays part of its line; the reader drops a
    byte-order mark at the very start of a file, which decoding ignores
    anyway).  Line numbers are
    1-based per file and computed without moving a file into one task: each
    file split counts its lines, a running sum over the file's (few) splits
    gives each split's first line number, and a row adds its position within
    the split.  With ``relative`` the path is given relative to ``folder``.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .option("lineSep", "\n").text(folder))
    rows = raw.select(F.input_file_name().alias("_file"),
                      F.input_file_block_start().alias("_block"),
                      F.monotonically_increasing_id().alias("_row_id"),
                      F.col("value").alias("line"))
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_lines"),
                                                  F.min("_row_id").alias("_first_id"))
    in_file = Window.partitionBy("_file").orderBy("_block")
    blocks = blocks.withColumn("_offset", F.sum("_lines").over(in_file) - F.col("_lines"))
    numbered = rows.join(blocks, ["_file", "_block"])
    path = F.col("_file")
    if relative:
        path = F.regexp_extract("_file", r"\Q" + folder.rstrip("/") + r"\E/(.*)$", 1)
    return numbered.select(path.alias("path"),
                           (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).alias("line_no"),
                           "line")
