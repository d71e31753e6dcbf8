"""The tree of first turns that conversations share.

Conversations are sorted by their turns, so that those with the same beginning lie next
to each other. Between two neighbours stands the number of turns they share, and a table
of least values over 1, 2, 4, ... neighbours answers how far a beginning reaches: every
candidate searches its first and its last member by halving steps, each on its own.

Turns stand for themselves by two 64-bit hashes of everything up to them. Conversations
are sorted in stretches of 64 turns and compared in blocks; a beginning with members in
several blocks is added up by its hashes. So neither a conversation nor the members of a
beginning ever come together in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ordertally.llm.ordered import joined_digests
from ordertally.llm.tables import materialise

STRETCH = 64
# Stands for a conversation without an id, which comes after all others.
NO_ID = (1 << 63) - 1
WORD = r"[^\x20\x09-\x0D]+"
PART = "a long, b long, least_id long, members long, ends long"


class RangeMinimum:
    """Least values of ranges, from those of all ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(self.levels[-1]) > (width := 1 << (len(self.levels) - 1)):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))

    def least(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Least value in each range; none may be empty."""
        found = np.empty(len(begin), self.levels[0].dtype)
        exponent = np.frexp(end - begin)[1] - 1
        for k in np.unique(exponent):
            at = exponent == k
            found[at] = np.minimum(self.levels[k][begin[at]], self.levels[k][end[at] - (1 << k)])
        return found

    def end_of(self, begin: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Where the values from ``begin`` on first fall below ``bound``."""
        at = begin.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            inside = np.flatnonzero(at < len(level))
            at[inside[level[at[inside]] >= bound[inside]]] += 1 << k
        return at

    def begin_of(self, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first value of those right before ``end`` that all reach ``bound``."""
        at = end.copy()
        for k in reversed(range(len(self.levels))):
            inside = np.flatnonzero(at >= 1 << k)
            at[inside[self.levels[k][at[inside] - (1 << k)] >= bound[inside]]] -= 1 << k
        return at


def beginnings(a: np.ndarray, b: np.ndarray, starts: np.ndarray, ids: np.ndarray,
               complete: np.ndarray) -> dict[str, np.ndarray]:
    """All beginnings in a block of sorted stretches, with their members there.

    Stretch ``i`` holds ``a, b`` from ``starts[i]`` to ``starts[i + 1]``. ``complete`` tells
    whether its conversation ends with it.
    """
    rows, lengths = len(ids), np.diff(starts)
    # Turns shared with the stretch before. Equal hashes mean that all turns before are equal too.
    shorter = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(rows - 1), shorter)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    here, there = starts[pair + 1] + turn, starts[pair] + turn
    same = (a[here] == a[there]) & (b[here] == b[there])
    shared = np.concatenate([[0], np.bincount(pair[same], minlength=rows - 1)[:rows - 1]]).astype(np.int64)

    # Candidates are whole stretches and what neighbours share.
    row = np.concatenate([np.arange(rows), np.arange(1, rows)])
    length = np.concatenate([lengths, shared[1:]])
    row, length = row[length > 0], length[length > 0]
    neighbours = RangeMinimum(shared)
    first = neighbours.begin_of(row + 1, length) - 1
    last = neighbours.end_of(row + 1, length)
    keys, found, of = np.unique(first * (STRETCH + 1) + length, return_index=True, return_inverse=True)
    first, last, length = first[found], last[found], length[found]
    ends = np.bincount(of[:rows], weights=complete, minlength=len(keys)).astype(np.int64)

    # Shorter beginnings with the same members, down to what these share with others.
    shared = np.append(shared, 0)
    more = length - np.maximum(shared[first], shared[last])
    each = np.repeat(np.arange(len(keys)), more)
    shortened = np.arange(len(each)) - np.repeat(np.cumsum(more) - more, more)
    at = starts[first[each]] + length[each] - 1 - shortened
    least = RangeMinimum(ids).least(first, last)
    return {"a": a[at], "b": b[at], "least_id": least[each], "members": (last - first)[each],
            "ends": np.where(shortened == 0, ends[each], 0)}


def hashed_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The turns of all ``conversations`` (``conv_id``) in a written table, as hashes.

    ``a`` and ``b`` stand for all turns of a conversation up to ``depth``; at depth 0 there
    is none. ``turns`` (``conv_id, turn, role, text``) are taken in order of ``turn``, NULL
    first; those with the same number in a fixed order that their role and text decide.
    NULL roles and texts count as empty. Further columns are ignored.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("id"), F.lit(1).alias("is_turn"), "turn",
                        F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
                        F.regexp_count(said[1], F.lit(WORD)).alias("words"))
    none = F.lit(0).cast("long")
    starts = conversations.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("id"), F.lit(0), none, none, none,
                                  F.lit(0)).distinct()
    in_turn = Window.partitionBy("id").orderBy("is_turn", "turn", "a", "b")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.union(starts).withColumn("depth", F.row_number().over(in_turn) - 1)
    return materialise(placed.select(
        "id", "depth", "words", *[F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in "ab"],
        F.lead("depth").over(in_turn).isNull().alias("is_last")), "hashed-turns")


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """Members, ends and least id of every beginning among :func:`hashed_turns`."""
    stretches = turns.groupBy("id", F.floor(F.col("depth") / STRETCH).alias("stretch")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "a", "b"))).alias("turns"),
        F.bool_or("is_last").alias("complete"))
    # The id divides equal conversations among tasks.
    order = ["a", "b", "id"]
    in_order = (stretches.select("turns.a", "turns.b", "id", "complete").repartitionByRange(*order)
                .sortWithinPartitions(*order))
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], PART).schema)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                starts = np.append(0, np.cumsum(batch["a"].value_lengths().to_numpy())).astype(np.int64)
                found = beginnings(*[batch[c].flatten().to_numpy() for c in "ab"], starts, batch["id"].to_numpy(),
                                   batch["complete"].to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in schema], schema=schema)

    found = in_order.mapInArrow(parts, PART).groupBy("a", "b").agg(
        F.min("least_id").alias("least_id"), F.sum("members").alias("members"), F.sum("ends").alias("ends"))
    # Once written, Spark can divide the members of a common beginning when it joins them.
    return materialise(found, "beginnings")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each beginning of the conversations in :func:`hashed_turns`.

    A node is named by its ``depth`` and ``conv_id``, its smallest member; ``a, b`` are its
    hashes. ``parent_conv_id`` names the node above, ``n_convs`` counts members,
    ``n_children`` nodes right below and ``n_leaves`` nodes without any below or at this
    one. ``saved_tokens`` counts the words that need no storing, from this node on down,
    if each node's last turn is stored once.

    A node below is counted at the smallest of its members, and words are saved at all
    others. So sums over the members of a node cover everything below it.
    """
    nodes = shared_beginnings(turns).withColumnsRenamed({"a": "node_a", "b": "node_b"})
    each = turns.join(nodes, (F.col("a") == F.col("node_a")) & (F.col("b") == F.col("node_b")))
    stands_for = F.col("id") == F.col("least_id")
    conversation = Window.partitionBy("id")
    in_turn = conversation.orderBy("depth")
    saved = F.when(stands_for, 0).otherwise(F.col("words"))
    saved_before = F.coalesce(F.sum(saved).over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends_a_leaf = F.col("is_last") & stands_for & (F.col("ends") == F.col("members"))
    counted = each.select(
        "a", "b", "depth", "least_id", "members", F.lag("least_id").over(in_turn).alias("parent_id"),
        F.coalesce(F.lead(stands_for).over(in_turn), F.lit(False)).alias("opens_child"),
        F.bool_or(ends_a_leaf).over(conversation).alias("ends_a_leaf"),
        (F.sum(saved).over(conversation) - saved_before).alias("saved"))
    known = lambda name: F.nullif(F.min(name), F.lit(NO_ID))
    return counted.groupBy("a", "b").agg(
        known("least_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
        known("parent_id").alias("parent_conv_id"), F.min("members").alias("n_convs"),
        F.count_if("opens_child").alias("n_children"), F.count_if("ends_a_leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))


def ending_digests(turns: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in ascending order.

    A conversation without an id counts as an empty text."""
    ends = turns.where("is_last").repartition("a", "b").sortWithinPartitions("a", "b", "id")
    return joined_digests(ends.select("a", "b", F.when(F.col("id") == NO_ID, "").otherwise(F.col("id").cast("string"))), ["a", "b"], ",")
