"""Repairing conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation opens with a system turn or none, then user and assistant take
turns and the assistant has the last word. Turns are kept, deleted, given the other
role, or inserted without text, at the least cost. What a turn can do to a conversation
is a small table of costs between four states, and equal turns in a row have the same
table: its powers of two, kept for reuse, pass over a run of any length. The choices are
then read off from the front.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ordertally.llm.ordered import batches_of, rows_of
from ordertally.llm.tables import materialise

# States of the repaired conversation so far.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
# The state after the next user or assistant turn, whichever is due.
AFTER_NEXT = (ASKED, ASKED, ANSWERED, ASKED)
# Empty turns that complete a conversation at its end.
MISSING_AT_END = (0, 2, 1, 0)
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
NEVER = 1 << 60

# A turn is a letter: its role's initial (o: any other) in lower case if sound, upper case
# if cut off, and moved on by so much if blank or repeated.
INITIALS = "suao"
LETTERS = {"sound": "suao", "truncated": "SUAO", "blank": "1234", "duplicate": "5678"}
AS_INITIALS = str.maketrans("".join(LETTERS.values()), INITIALS * 4)
# For the repair it doesn't matter why a turn has to go, or who said it.
AS_STEPS = str.maketrans(LETTERS["blank"] + LETTERS["duplicate"], "x" * 8)
IN_TURN = ("su", "ua", "au")
# Choices are kept for reuse for runs up to this length, and whole repairs for
# conversations of so many turns.
KEPT_RUN, KEPT_TURNS = 4096, 64

Costs = tuple[int, int, int, int]
REPAIRS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def choices(step: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done at a turn, in alphabetical order: edit, cost and next state."""
    found = [("D", DELETE, state), ("I", INSERT, AFTER_NEXT[state])]
    if step == "x":
        return found
    role, flaw = step.lower(), CUT_OFF * step.isupper()
    if role == "s" and state == EMPTY:
        found.append(("K", flaw, OPENED))
    elif role == ("a" if state == ASKED else "u"):
        found.append(("K", flaw, AFTER_NEXT[state]))
    return [*found, ("R", REROLE + flaw, AFTER_NEXT[state])]


@lru_cache(None)
def power(step: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs from each state to each other over ``2 ** exponent`` equal turns."""
    if exponent:
        half = power(step, exponent - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in range(4)) for c in range(4)) for a in range(4))
    table = []
    for state in range(4):
        costs, inserted = [NEVER] * 4, 0
        for _ in range(3):
            for edit, cost, to in choices(step, state):
                if edit != "I":
                    costs[to] = min(costs[to], inserted + cost)
            state, inserted = AFTER_NEXT[state], inserted + INSERT
        table.append(tuple(costs))
    return tuple(table)


@lru_cache(100_000)
def before(step: str, exponent: int, after: Costs) -> Costs:
    """Costs to the end from each state, given those after ``2 ** exponent`` equal turns."""
    return tuple(min(map(sum, zip(row, after))) for row in power(step, exponent))


def before_run(step: str, length: int, after: Costs) -> Costs:
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = before(step, exponent, after)
    return after


def level(costs: Costs) -> tuple[int, Costs]:
    """The least of the costs, and what the others have above it: only few cases occur."""
    least = min(costs)
    return least, tuple(c - least for c in costs)


def edits(step: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The first of the cheapest edits of a run by alphabet, and the state that they lead to."""
    if length == 1:
        here, made = before(step, 0, after), ""
        while True:
            for edit, cost, to in choices(step, state):
                if cost + (here if edit == "I" else after)[to] == here[state]:
                    break
            made, state = made + edit, to
            if edit != "I":
                return made, state
    exponent = (length - 1).bit_length() - 1
    again = edits_kept if length <= KEPT_RUN else edits
    first, state = again(step, length - (1 << exponent), state, level(before(step, exponent, after))[1])
    second, state = again(step, 1 << exponent, state, after)
    return first + second, state


@lru_cache(10_000)
def edits_kept(step: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    return edits(step, length, state, after)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of a conversation whose turns are letters of ``LETTERS``."""
    runs = [(step, sum(1 for _ in run)) for step, run in groupby(turns.translate(AS_STEPS))]
    cost, after = 0, tuple(INSERT * n for n in MISSING_AT_END)
    afters = []
    for step, length in reversed(runs):
        afters.append(after)
        more, after = level(before_run(step, length, after))
        cost += more
    cost, state, made = cost + after[EMPTY], EMPTY, []
    for (step, length), after in zip(runs, reversed(afters)):
        part, state = edits_kept(step, length, state, after) if length <= KEPT_RUN else edits(step, length, state, after)
        made.append(part)
    return cost, "".join(made) + "I" * MISSING_AT_END[state]


@lru_cache(10_000)
def repair_kept(turns: str) -> tuple[int, str]:
    return cheapest_repair(turns)


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) in a written table with their place and letter.

    Turns are in order of ``turn``, NULL first, then of role and text; ``at`` counts those
    with the same ``turn``. NULL roles and texts count as empty. Each turn has its first
    fault: blank, duplicate (of a turn before it) or truncated.
    """
    same = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    placed = materialise(
        turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .withColumn("at", F.row_number().over(same))
        .withColumn("digest", F.sha2("text", 256)), "placed-turns")
    first = placed.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("digest").alias("said")).agg(
        F.min(F.struct("turn", "at")).alias("first"))
    again = placed.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by"))
                        & (F.col("digest") == F.col("said")))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(~F.struct("turn", "at").eqNullSafe(F.col("first")), "duplicate")
             .when(~last.isin(*".!?"), "truncated").otherwise("sound"))
    letters = F.create_map(*[F.lit(part) for pair in LETTERS.items() for part in pair])
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS[:3]))
    place = F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial)
    return again.select("conv_id", "turn", "at", "role", "text",
                        F.substring(F.element_at(letters, fault), place, F.lit(1)).alias("letter"))


def conversation_repairs(placed: DataFrame) -> DataFrame:
    """For each conversation of :func:`placed_turns` its faults and its cheapest repair.

    ``gaps`` counts the numbers missing between the least and the largest ``turn``,
    ``illegal`` the neighbours that are out of turn. ``audit`` has a letter for each edit:
    Delete, Insert, Keep or give the other Role.
    """
    in_order = (placed.select("conv_id", "turn", "at", "letter").repartition("conv_id")
                .sortWithinPartitions("conv_id", "turn", "at").select("conv_id", "turn", "letter"))
    wanted = f"conv_id {in_order.schema['conv_id'].dataType.simpleString()}, {REPAIRS}"
    schema = to_arrow_schema(placed.sparkSession.createDataFrame([], wanted).schema)

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for conversation, group in groupby(rows_of(batches), key=lambda row: row[0]):
                letters, numbers, least, largest = [], 0, None, None
                for _, turn, letter in group:
                    letters.append(letter)
                    if turn is not None and turn != largest:
                        least, largest, numbers = turn if least is None else least, turn, numbers + 1
                turns = "".join(letters)
                faults = [sum(map(turns.count, LETTERS[f])) for f in ("blank", "duplicate", "truncated")]
                roles = turns.translate(AS_INITIALS)
                illegal = len(turns) - 1 - sum(map(roles.count, IN_TURN))
                gaps = 0 if least is None else largest - least + 1 - numbers
                repair = repair_kept if len(turns) <= KEPT_TURNS else cheapest_repair
                yield conversation, gaps, *faults, illegal, *repair(turns)
        return batches_of(each(), schema, text=-1)

    return in_order.mapInArrow(repairs, wanted)


def repaired_turns(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``.

    Each conversation lies in one partition, in order. It passes as a stream behind its
    audit, so its texts are never held together.
    """
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(0).alias("at"),
                            F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("is_turn"))
    both = audits.unionByName(placed.drop("letter").withColumn("is_turn", F.lit(1)))
    in_order = (both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "at")
                .select("conv_id", "role", "text"))
    wanted = placed.select("conv_id", F.lit(0).cast("long").alias("place"), "role", "text").schema
    schema = to_arrow_schema(wanted)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for conversation, group in groupby(rows_of(batches), key=lambda row: row[0]):
                place, due = 0, "user"
                for edit in next(group)[2]:
                    role, text = (due, "") if edit == "I" else next(group)[1:]
                    if edit == "D":
                        continue
                    role = due if edit == "R" else role
                    place, due = place + 1, "assistant" if role.startswith("u") else "user"
                    yield conversation, place, role, text
        return batches_of(each(), schema, text=-1)

    return in_order.mapInArrow(repair, wanted)
