"""Best-fit packing of documents into training sequences of fixed length.

Each task packs the pieces of its own documents, longest first, each into the
fullest sequence that still has room. Sequences that are nearly full are done.
The others travel on as single items, and a tree of ever fewer tasks packs
them together by the same rule.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.tables import materialise, read_table, slices
from ordertally.llm.tokenization import PieceTable, pack_ids, read_tokenizer, worker_table

SEQUENCE_TOKENS = 4096
# A sequence with less room than this share of its length is done.
NEARLY_FULL = 1 / 64
# So many tasks of one round hand their open sequences to one task of the next.
FAN_IN = 8
# Pieces and bytes of ids packed together in the first round; bound a task's memory.
PIECES_AT_ONCE, BYTES_AT_ONCE = 200_000, 32_000_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and how full each bin is.

    Items go longest first into the bin with the least room that suffices.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room for exactly r
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            target = len(filled)
            filled.append(0)
            room = capacity
        bins[item], offsets[item] = target, filled[target]
        filled[target] += length
        if left := room - length:
            with_room[left].append(target)
            rooms |= 1 << left
    return bins, offsets, np.array(filled, np.int64)


def _document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Every document cut into pieces and packed within its task."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    name = ("ids", tokenizer_path)
    end = pack_ids([end_id])

    def packed(rows: list[tuple], task: int, first_bin: int) -> tuple[pa.RecordBatch, int]:
        doc, piece, start, length, ids = zip(*rows)
        bins, offsets, filled = best_fit(np.array(length), capacity)
        columns = [doc, piece, start, length, ids, np.full(len(rows), task),
                   (task << 33) + first_bin + bins, offsets, filled[bins]]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), *[pa.int64()] * 3]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["doc_id", "piece", "start", "length", "ids", "task", "bin", "offset", "filled"],
        ), first_bin + len(filled)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(name, lambda: PieceTable(tokenizer.value, pack_ids))
        rows, held, bins, task = [], 0, 0, 0
        for part in slices(batches):
            task = part["task"][0].as_py()
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = b"".join([*table.values_of(text or ""), end])
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at:at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(cut) // 4, cut))
                held += len(ids)
            if len(rows) >= PIECES_AT_ONCE or held >= BYTES_AT_ONCE:
                batch, bins = packed(rows, task, bins)
                rows, held = [], 0
                yield batch
        if rows:
            yield packed(rows, task, bins)[0]

    return (docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("task"))
            .mapInArrow(pack, "doc_id long, piece int, start long, length long, ids binary, "
                              "task int, bin long, offset long, filled long"))


def _merge_round(open_bins: DataFrame, capacity: int, handed_on: int) -> DataFrame:
    """Pack open sequences ``(task, bin, filled)`` of neighbouring tasks together.

    Gives for each the sequence it joins, ``into`` (named like one of its
    members), its place there, and how full that sequence is. Up to ``handed_on``
    stay open, the emptiest.
    """
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        ids, lengths = table["bin"].to_numpy(), table["filled"].to_numpy()
        order = np.argsort(ids)
        ids, lengths = ids[order], lengths[order]
        bins, offsets, filled = best_fit(lengths, capacity)
        names = np.empty(len(filled), np.int64)
        names[bins[::-1]] = ids[::-1]
        done = filled > capacity * (1 - NEARLY_FULL)
        done[np.argsort(filled, kind="stable")[handed_on:]] = True
        return pa.table({"task": pa.array(np.full(len(ids), key[0].as_py()), pa.int32()), "bin": ids,
                         "into": names[bins], "place": offsets, "into_filled": filled[bins],
                         "open": ~done[bins]})

    return (open_bins.withColumn("task", (F.col("task") / FAN_IN).cast("int")).groupBy("task")
            .applyInArrow(merge, "task int, bin long, into long, place long, into_filled long, open boolean"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The ids of every row of ``docs`` and their place in some training sequence.

    A document is its text's ids (NULL text: none) and ``end_id``. Those longer
    than ``capacity`` are cut into pieces of that length, the last may be
    shorter; no other is cut. Result, one row per piece: ``doc_id, piece, start,
    length, ids, sequence_id, offset``, with ``ids`` as little-endian 32-bit
    numbers. Sequences are filled from 0 without gaps. Repeated rows are packed again; further columns are ignored.
    """
    pieces = materialise(_document_pieces(docs, tokenizer_path, end_id, capacity), "packed-pieces")
    first = pieces.groupBy("task", "bin").agg(F.first("filled").alias("filled"))
    open_bins = first.where(F.col("filled") <= capacity * (1 - NEARLY_FULL))
    tasks = (pieces.agg(F.max("task")).first()[0] or 0) + 1
    # Where each open sequence of the first round ends up.
    moves = open_bins.select("bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"))
    # Two sequences fit together only if one of them is at most half full, and joining
    # them leaves fewer such. So no task has to hand on more than there are at first.
    half_empty = open_bins.where(F.col("filled") * 2 <= capacity).count()
    # A single task also packs in several batches, so there is a round at least.
    while tasks:
        merged = materialise(_merge_round(open_bins, capacity, half_empty), "merged-sequences")
        step = merged.select(F.col("bin").alias("sequence_id"), "into", "place")
        moves = moves.join(step, "sequence_id", "left").select(
            "bin", F.coalesce("into", "sequence_id").alias("sequence_id"),
            (F.col("shift") + F.coalesce("place", F.lit(0))).alias("shift"))
        open_bins = (merged.where("open").select("task", F.col("into").alias("bin"),
                                                 F.col("into_filled").alias("filled")).distinct())
        tasks = -(-tasks // FAN_IN) if tasks > 1 else 0
    return pieces.join(moves, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
