"""A file-based serving table that is kept small without rewriting all of it each time.

The table consists of pieces, each with the newest row of every key in a stretch of
micro-batches. A clean-up folds new batches into a piece. Where older pieces span no more
clean-ups than it does, it takes them in, in the same write. So there are about as many
pieces as the number of clean-ups has binary digits, and no row is rewritten more often.

Each clean-up ends with one record that names the pieces from then on. Readers take the
newest record, so they always see a complete table, and a clean-up that was cut short
leaves nothing but files that no record names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ordertally.operators.changelog import CHANGELOG_COLUMNS, latest_per_key
from ordertally.streaming.sinks import new_attempt_id

PIECE = "struct<piece: string, clean_ups: bigint>"
RECORDS = f"through bigint, pieces array<{PIECE}>, without_key bigint"


def newest_record(spark: SparkSession, table: str) -> Row | None:
    """The last clean-up: the batch it reached, and the pieces from the oldest to the newest."""
    try:
        records = spark.read.schema(RECORDS).parquet(f"{table}/records")
        return records.orderBy(F.desc("through")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_pieces(spark: SparkSession, table: str, pieces: list[str]) -> DataFrame:
    """All rows of some pieces, with the piece's name and how often each was rewritten."""
    path = F.col("_metadata.file_path")
    return (spark.read.parquet(*[f"{table}/pieces/{piece}" for piece in pieces])
            .select("*", F.element_at(F.split(path, "/"), -2).alias("piece")))


def clean_up(table: str, changes: DataFrame, through: int) -> None:
    """Fold all batches in ``changes`` up to ``through`` into the table at ``table``.

    Batches that an earlier clean-up reached are left out, so a repeated clean-up changes
    nothing. Its record counts the rows that were left out for want of a row key.
    """
    spark = changes.sparkSession
    before = newest_record(spark, table)
    if before and before.through >= through:
        return
    new = changes.where((F.col("batch_id") <= through) & (F.col("batch_id") > (before.through if before else -1)))
    kept, clean_ups, merged = list(before.pieces) if before else [], 1, []
    while kept and kept[-1].clean_ups <= clean_ups:
        merged.append(kept.pop())
        clean_ups += merged[-1].clean_ups
    without_key = Observation("rows without a row key")
    rows = new.observe(without_key, F.count_if(F.col("rowkey").isNull()).alias("n")).select(
        *CHANGELOG_COLUMNS, F.lit(0).alias("rewrites"))
    if merged:
        rows = rows.unionByName(read_pieces(spark, table, [p.piece for p in merged]).drop("piece"))
    piece = f"{through:012}-{new_attempt_id()}"
    latest_per_key(rows).withColumn("rewrites", F.col("rewrites") + 1).write.parquet(f"{table}/pieces/{piece}")
    pieces = [*kept, Row(piece=piece, clean_ups=clean_ups)]
    record = spark.createDataFrame([(through, [tuple(p) for p in pieces], without_key.get["n"])], RECORDS)
    record.coalesce(1).write.mode("append").parquet(f"{table}/records")


def read_levelled(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of every key, with the ``piece`` that holds it and its ``rewrites``."""
    return latest_per_key(read_pieces(spark, table, [p.piece for p in newest_record(spark, table).pieces]))
