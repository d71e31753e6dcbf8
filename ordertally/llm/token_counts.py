"""Token counts of whole texts by a two-tier lookup inside the map tasks.

First tier: the lengths, in tokens, of the pieces of text that are most
frequent in the corpus, broadcast as a table of fixed size. Second tier: each
worker's cache of the other pieces it has met, encoded on first sight. Pieces
of text are never shuffled for counting.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.tables import read_table, slices
from ordertally.llm.tokenization import PieceTable, cut_at_spaces, read_tokenizer, worker_table

# Entries of the broadcast table: about 2 MB, whatever the size of the corpus.
FREQUENT_PIECES = 32_768


def frequent_pieces(docs: DataFrame, entries: int = FREQUENT_PIECES) -> list[str]:
    """The pieces of text found most often, over all documents.

    Every task counts its own pieces and reports its ``entries`` most frequent
    ones; only these summaries are added up. A task that meets many times more
    distinct pieces than it may report forgets the rarest halfway, which can
    change which pieces are looked up fast, never a count of tokens.
    """
    room = 16 * entries

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                counts.update(cut_at_spaces(text or ""))
            if len(counts) > 2 * room:
                counts = Counter(dict(counts.most_common(room)))
        top = counts.most_common(entries)
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in top], pa.string()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    summaries = docs.select("text").mapInArrow(summarise, "piece string, n long")
    top = (summaries.groupBy("piece").agg(F.sum("n").alias("n"))
           .where(F.length("piece") <= 64)
           .orderBy(F.desc("n"), "piece").limit(entries))
    return [row.piece for row in top.select("piece").collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts are those of the tokenizers library without added special tokens;
    the strings of special tokens inside a text count as those tokens. A NULL
    text counts as an empty one (no bytes, no tokens). Repeated rows give
    repeated results; an empty table gives none; further columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(tokenizer_path)
    lengths = PieceTable(tokenizer, len)
    frequent = {}
    for piece in frequent_pieces(docs):
        if not piece[-1:].isspace():  # its value would depend on what follows
            frequent[piece] = lengths[piece]
    shared = spark.sparkContext.broadcast((tokenizer, frequent))
    key = ("lengths", tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(key, lambda: PieceTable(shared.value[0], len, shared.value[1]))
        for part in slices(batches):
            counts = [sum(table.values_of(text or "")) for text in part["text"].to_pylist()]
            n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], n_bytes, pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 1024-token context."""
    return count_tokens(read_table(spark, sf_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
