"""Repairs of conversations against a search of all edits, and the trie of first turns
against one built turn by turn. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from ordertally.llm.ordered import joined_digests
from ordertally.llm.prefix_trie import STRETCH, ending_digests, hashed_turns, prefix_trie
from ordertally.llm.turn_repair import LETTERS, cheapest_repair, conversation_repairs, placed_turns, repaired_turns

TURN = "conv_id long, turn long, role string, text string, place int, letter int, a int"


def cheapest_by_search(turns):
    """Cost and edits of ``turns`` (initial and fault), by trying edits in order of cost."""
    tries = [(0, "", 0, "")]
    while True:
        cost, edits, done, roles = heapq.heappop(tries)
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        options = [(2, "I", 0, role) for role in "ua"]
        if done < len(turns):
            role, fault = turns[done]
            options.append((3, "D", 1, ""))
            if fault in ("sound", "truncated"):
                more = fault == "truncated"
                options += [(more, "K", 1, role), *[(2 + more, "R", 1, other) for other in "ua"]]
        for more, edit, step, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(tries, (cost + more, edits + edit, done + step, roles + role))


def test_cheapest_repairs_equal_a_search():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice("suauao"), rng.choice(["sound"] * 4 + ["truncated", "blank", "duplicate"]))
                 for _ in range(rng.randint(0, 5))]
        letters = "".join(LETTERS[fault]["suao".index(role)] for role, fault in turns)
        assert cheapest_repair(letters) == cheapest_by_search(turns), turns


@pytest.mark.parametrize("step, length, cost", [("u", 100_001, 100_002), ("5", 100_000, 300_000), ("A", 7, 15)])
def test_long_runs(step, length, cost):
    found, edits = cheapest_repair(step * length)
    assert found == cost and len(edits.replace("I", "")) == length


def test_repaired_turns(spark):
    rows = [(1, None, "system", "Hi."), (1, 0, "user", "Why?"), (1, 0, "user", "Why?"), (1, 5, "user", "So."),
            (2, 0, "assistant", " \n"), (3, 1, None, "Yes."), (3, 2, "assistant", None), (None, 1, "user", "End.")]
    placed = placed_turns(spark.createDataFrame([(*r, 0, 0, 0) for r in rows], TURN))
    repairs = conversation_repairs(placed)
    assert {tuple(r) for r in repairs.collect()} == {
        (1, 4, 0, 1, 0, 2, 5, "KKDR"), (2, 0, 1, 0, 0, 0, 3, "D"), (3, 0, 1, 0, 0, 1, 6, "DD"),
        (None, 0, 0, 0, 0, 0, 2, "KI")}
    said = sorted((r for r in repaired_turns(placed, repairs).collect()), key=lambda r: (r.conv_id or 0, r.place))
    assert [tuple(r) for r in said] == [
        (None, 1, "user", "End."), (None, 2, "assistant", ""),
        (1, 1, "system", "Hi."), (1, 2, "user", "Why?"), (1, 3, "assistant", "So.")]
    nothing = placed_turns(spark.createDataFrame([], TURN))
    assert repaired_turns(nothing, conversation_repairs(nothing)).collect() == []


def trie_turn_by_turn(conversations):
    """``conv_id, depth`` of each node with its parent, members, children, leaves and saved words."""
    nodes = {}
    for name, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(name)
    found = {}
    for key, members in nodes.items():
        below = [k for k in nodes if k[:len(key)] == key]
        saved = sum((len(nodes[k]) - 1) * len(k[-1][1].split()) for k in below if k)
        leaves = sum(not any(len(n) == len(k) + 1 and n[:-1] == k for n in below) for k in below)
        found[members[0], len(key)] = (nodes[key[:-1]][0] if key else None, len(members),
                                       sum(len(k) == len(key) + 1 for k in below), leaves, saved)
    return found


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_trie_equals_one_built_turn_by_turn(spark, batch):
    rng = random.Random(int(batch))
    conversations = {i: [(rng.choice("ua"), rng.choice(["", "x", "y z"])) for _ in range(rng.randint(0, 4))]
                     for i in range(80)}
    # Beginnings longer than a stretch, one of them exactly as long, and copies.
    long = [("u", f"turn {i}") for i in range(2 * STRETCH + 5)]
    conversations |= {100: long, 101: long[:STRETCH], 102: long[:STRETCH - 1], 103: long, 104: long[:-3] + [("a", "x")]}
    rows = [(name, i, role, text, 0, 0, 0) for name, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = hashed_turns(spark.createDataFrame(rows, TURN),
                             spark.createDataFrame([(name,) for name in conversations], "conv_id long"))
        found = {(r.conv_id, r.depth): tuple(r)[4:] for r in prefix_trie(turns).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == trie_turn_by_turn(conversations)


def test_trie_of_odd_turns(spark):
    rows = [(None, 1, "u", "x"), (7, None, None, None), (7, None, None, None), (8, None, "", "")]
    turns = spark.createDataFrame([(*r, 0, 0, 0) for r in rows], TURN)
    hashed = hashed_turns(turns, turns.select("conv_id"))
    found = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs) for r in prefix_trie(hashed).collect()}
    assert found == {(7, 0, None, 3), (7, 1, 7, 2), (7, 2, 7, 1), (None, 1, 7, 1)}
    assert ending_digests(hashed).count() == 3
    assert prefix_trie(hashed.limit(0)).collect() == []


def test_digests_of_joined_texts(spark):
    rows = spark.createDataFrame([(1, "a"), (1, ""), (1, "b"), (2, "c")], "k long, t string").coalesce(1)
    wanted = rows.sparkSession.sql("SELECT sha2('a,,b', 256), sha2('c', 256)").first()
    assert [r.sha256 for r in joined_digests(rows, ["k"], ",").orderBy("k").collect()] == list(wanted)
