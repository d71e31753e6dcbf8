"""Token ids in flat binary files, with keyed access in constant time.

A file holds the documents of one range of ids, in ascending order::

    ids of document 1, ids of document 2, ...   unsigned integers, 2 or 4 bytes
    index                                       see ``_index``
    summary                                     six 8-byte integers, also kept in a small table
    one id                                      closes the last record

The index is a minimal perfect hash: it gives each document of the file a slot
of its own without storing the table of keys, and the slot holds the key as a
fingerprint (so that a foreign key is told apart) and where its documents lie.

Spark's own writer produces the files, so failed tasks leave nothing behind
and any file system that Spark can write to will do. Its line separator is the
end-of-document id, which the writer puts behind each document.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.tables import read_table, slices
from ordertally.llm.tokenization import PieceTable, pack_ids, read_tokenizer, worker_table
from ordertally.session import new_work_dir

# A file holds the ids of about this many bytes of text.
TEXT_BYTES_PER_FILE = 16_000_000
# Stands for a document without an id, which comes first and has no key.
NO_KEY = -(2 ** 63)
# documents, ids, first key, last key, bytes of payload, hash levels
SUMMARY = struct.Struct(">6q")
# Folder beside the files that holds the table of their summaries.
SUMMARIES = "_summaries"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """A slot from 0 to n-1 for each of n distinct keys.

    Level by level, keys that are alone at their hashed place take it, and the
    others go on to the next level. A key's slot is the number of places taken
    before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        taken = np.cumsum([0, *(level.sum() for level in levels)])
        self.ranks = [np.cumsum(level) - 1 + before for level, before in zip(levels, taken)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = 2 * len(keys)
            at = (_mix(keys, len(levels)) % np.uint64(places)).astype(np.int64)
            alone = np.bincount(at, minlength=places) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The keys' slots; any slot, or -1, for a key that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        for seed, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = (_mix(keys, seed) % np.uint64(len(level))).astype(np.int64)
            here = (found < 0) & level[at]
            found[here] = ranks[at[here]]
        return found


def _index(keys: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """Where each document ends; by slot: key, its first document, how many it has;
    then the perfect hash and a summary.

    Documents of one key lie together. Those without a key come first and have no slot.
    """
    known, first, count = np.unique(keys, return_index=True, return_counts=True)
    slots = np.stack([known, first, count], 1)[known != NO_KEY]
    table = PerfectHash.of(slots[:, 0])
    by_slot = np.empty(slots.shape, "<i8")
    by_slot[table.slots(slots[:, 0])] = slots
    sizes = np.array([len(level) for level in table.levels], "<i8")
    return b"".join([
        np.cumsum(lengths).astype("<i8").tobytes(), by_slot.tobytes(),
        *(np.packbits(level).tobytes() for level in table.levels), sizes.tobytes(),
        SUMMARY.pack(len(keys), lengths.sum(), keys[0], keys[-1], lengths.sum() * width, len(sizes))])


class TokenFile:
    """Keyed access to the ids in the content of one file."""

    def __init__(self, content: bytes, width: int):
        self.content, self.width = content, width
        end = len(content) - width - SUMMARY.size
        self.documents, self.ids, *_, payload, levels = SUMMARY.unpack_from(content, end)
        sizes = np.frombuffer(content, "<i8", levels, end - 8 * levels)
        end -= 8 * levels + int(((sizes + 7) // 8).sum())
        # Between the payload and the hash lie an integer for each document and three for each slot.
        self.ends = np.frombuffer(content, "<i8", self.documents, payload)
        payload += 8 * self.documents
        self.by_slot = np.frombuffer(content, "<i8", (end - payload) // 8, payload).reshape(-1, 3)
        bits = []
        for size in map(int, sizes):
            packed = np.frombuffer(content, np.uint8, (size + 7) // 8, end)
            bits.append(np.unpackbits(packed, count=size).astype(bool))
            end += len(packed)
        self.hash = PerfectHash(bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rows (key, its first document, how many it has) of those keys that the file holds."""
        if not len(self.by_slot):
            return self.by_slot
        slots = self.hash.slots(keys)
        rows = self.by_slot[slots]
        return rows[(slots >= 0) & (rows[:, 0] == keys)]

    def read(self, document: int) -> np.ndarray:
        """Ids of a document, given its place in the file."""
        start = int(self.ends[document - 1]) if document else 0
        dtype = "<u2" if self.width == 2 else "<u4"
        return np.frombuffer(self.content, dtype, int(self.ends[document]) - start, start * self.width)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> int:
    """Write the ids of every document of ``docs`` (NULL text: none) and an end id.

    Documents lie in ascending order of ``doc_id``, those without one first;
    repeated rows are stored again. Many documents of one ``doc_id`` may fill several
    files. ``end_id`` must be below 128. Returns the width of an id in bytes: 2 when
    the vocabulary allows it, else 4. Further columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("doc_id"), "text",
                       F.xxhash64("text").alias("spread"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    width = 2 if PieceTable(tokenizer.value, pack_ids).tokenizer.get_vocab_size() <= 2 ** 16 else 4
    name = ("ids", tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(name, lambda: PieceTable(tokenizer.value, pack_ids))
        keys, lengths = [], []
        for part in slices(batches):
            records = []
            for text in part["text"].to_pylist():
                ids = b"".join(table.values_of(text or ""))
                lengths.append(len(ids) // 4 + 1)
                records.append(ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
            keys.append(part["doc_id"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])
        if keys:
            index = _index(np.concatenate(keys), np.array(lengths), width)
            yield pa.RecordBatch.from_arrays([pa.array([index], pa.binary())], names=["record"])

    (docs.repartitionByRange(int(text_bytes // TEXT_BYTES_PER_FILE) + 1, "doc_id", "spread")
     .sortWithinPartitions("doc_id", "spread").drop("spread")
     .mapInArrow(encode, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", end_id.to_bytes(width, "little").decode()).text(path))
    _file_summaries(spark, path, width).write.parquet(f"{path}/{SUMMARIES}")
    return width


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .where("length > 0")
            .withColumn("file", F.regexp_extract("path", r"part-(\d+)", 1).cast("int")))


def _file_summaries(spark: SparkSession, path: str, width: int) -> DataFrame:
    """One row for each file: its number, path, documents, first and last key,
    ids, and the ids in all files before it."""
    def number(k: int):
        return F.conv(F.hex(F.substring("summary", 8 * k + 1, 8)), 16, -10).cast("long")

    tail = F.expr(f"substring(content, -{SUMMARY.size + width}, {SUMMARY.size})")
    files = _files(spark, path).select("file", "path", tail.alias("summary")).select(
        "file", "path", number(0).alias("documents"), number(1).alias("ids"),
        number(2).alias("first_key"), number(3).alias("last_key"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def file_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored table of ``_file_summaries``, read without opening a token file."""
    return spark.read.schema("file int, path string, documents long, ids long, first_key long, last_key long, "
                             "ids_before long").parquet(f"{path}/{SUMMARIES}")


def read_documents(spark: SparkSession, path: str, width: int, keys: list[int]) -> dict[int, list[list[int]]]:
    """Ids of all documents of the few keys asked for; unknown keys are missing in the result.

    Only files whose range of keys holds one of them are opened.
    """
    wanted = np.array(sorted(set(keys)), np.int64)
    asked = F.exists(F.lit(wanted.tolist()).cast("array<long>"),
                     lambda key: key.between(F.col("first_key"), F.col("last_key")))
    paths = [row.path for row in file_summaries(spark, path).where(asked).select("path").collect()]
    if not paths:
        return {}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_py(), width)
                found = [(key, file.read(first + k).tolist())
                         for key, first, count in file.find(wanted).tolist() for k in range(count)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([key for key, _ in found], pa.int64()),
                    "ids": pa.array([ids for _, ids in found], pa.list_(pa.int64()))})

    documents: dict[int, list[list[int]]] = {}
    for row in _files(spark, paths).select("content").mapInArrow(fetch, "doc_id long, ids array<long>").collect():
        documents.setdefault(row.doc_id, []).append(row.ids)
    return documents


def token_file_contents(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch["file"].to_pylist(), batch["content"]):
                file = TokenFile(content.as_py(), width)
                keys: list[int | None] = [None] * file.documents
                for key, first, count in file.find(file.by_slot[:, 0]).tolist():
                    keys[first:first + count] = [key] * count
                sums = [zlib.crc32(file.read(k).astype("<u4")) for k in range(file.documents)]
                lengths = np.diff(file.ends, prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), number), pa.int32()), pa.array(keys, pa.int64()),
                     pa.array(file.ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(sums, pa.int64())],
                    names=["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    contents = _files(spark, path).select("file", "content").mapInArrow(
        check, "file int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (contents.join(file_summaries(spark, path).select("file", "ids_before"), "file")
            .select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to token files and return what the files hold."""
    path = new_work_dir(spark, "token-files")
    width = write_token_files(read_table(spark, sf_dir, "documents"), path,
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_file_contents(spark, path, width)
