"""Archived JSON-lines files read from a folder, with line numbers per file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ordertally.plans.archive import decode_archive_lines
from ordertally.sources.archive import decoded_archive_lines, read_archive_files


def _write_files(spark, tables_dir, root):
    lines = spark.read.parquet(f"{tables_dir}/archive_lines.parquet").toPandas()
    for path, grp in lines.sort_values(["path", "line_no"]).groupby("path"):
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(grp["line"]) + "\n")
    return lines


def test_files_read_back_as_the_archive_table(spark, odd, scratch):
    root = f"{scratch}/files"
    _write_files(spark, odd, root)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")   # several splits per file
    try:
        read = read_archive_files(spark, root)
        assert read.rdd.getNumPartitions() > 10
        table = spark.read.parquet(f"{odd}/archive_lines.parquet").select("path", "line_no", "line")
        # The line reader drops a byte-order mark at the start of a file.
        no_bom = [F.col("path"), F.col("line_no"), F.regexp_replace("line", "^\ufeff", "").alias("line")]
        assert read.select(*no_bom).exceptAll(table.select(*no_bom)).count() == 0
        assert table.select(*no_bom).exceptAll(read.select(*no_bom)).count() == 0
        from_files = decoded_archive_lines(read).drop("blank")
        assert from_files.exceptAll(decode_archive_lines(spark, odd)).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert read.where(F.col("line").endswith("\r")).count() == table.where(F.col("line").endswith("\r")).count()
