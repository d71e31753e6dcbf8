"""Quality filtering by a learned list of readable threshold rules.

Statistics of each text (words, symbols, repeated lines and passages) are
compared with labels on a bounded sample. Sequential covering grows one rule
at a time, a conjunction of thresholds that holds for low-quality texts, prunes
it on rows that it was not grown on, sets aside what it covers, and goes on.
The result is an ordered Spark expression that judges all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.tables import read_table, slices, utf8
from ordertally.llm.words import WHITE, mix, per_text, span_hashes, word_spans, word_windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

# What the rules may test. Texts without words never get as far as the rules.
MEASURES = {
    "words": "n_words",
    "characters per word": "word_chars / n_words",
    "symbols per word": "n_symbols / n_words",
    "share of repeated lines": "n_dup_lines / n_lines",
    "share of repeated words": "n_repeat_words / n_words",
    "share of capitals": "n_capitals / word_chars",
}

# The most labelled documents that rules are learned from.
LABELLED_SAMPLE = 20_000
# A rule must be right for this share of the rows that it was pruned on.
LEAST_PRECISION = 0.8


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated | later, later


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text (NULL: an empty one)."""
    data, offsets = utf8(texts)
    starts, ends, before = word_spans(data, offsets)
    n_words = np.diff(before)

    def in_text(flags: np.ndarray) -> np.ndarray:
        return per_text(flags, offsets)

    # Bytes 10xxxxxx continue a character.
    word_chars = in_text(~WHITE[data] & ((data & 0xC0) != 0x80))

    hashes = span_hashes(data, starts, ends)
    windows, first = word_windows(hashes, before)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    repeated, _ = _repeats(windows ^ mix(owner[first] + np.uint64(1)))
    change = np.zeros(len(hashes) + 1, np.int64)
    change[first[repeated]] += 1
    change[first[repeated] + 5] -= 1
    n_repeat_words = per_text(np.cumsum(change[:-1]) > 0, before)

    # A line begins where a text does and behind each line feed.
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends = np.where(np.isin(line_ends - 1, breaks), line_ends - 1, line_ends)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    text = np.searchsorted(offsets, line_starts, "right") - 1
    _, later = _repeats(span_hashes(data, line_starts, line_ends) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    lines = np.searchsorted(line_starts, offsets)
    return [n_words, word_chars, in_text(SYMBOLS[data]), per_text(later, lines), n_repeat_words,
            in_text(CAPITALS[data]), np.diff(lines)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and the statistics of its ``text``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = [pa.array(c, pa.int64()) for c in text_statistics(part["text"])]
            yield pa.RecordBatch.from_arrays([part["row"], *counts], names=["row", *COUNTS])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    schema = rows.select("row").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(measure, schema)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def expression(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def _centred(condition: Condition, values: np.ndarray) -> tuple[Condition, float]:
    """The threshold halfway between the values on its two sides, and how far
    apart these are, as a share of the whole range."""
    above = values > condition.threshold
    if above.all() or not above.any():
        return condition, 0.0
    low, high = values[~above].max(), values[above].min()
    return Condition(condition.measure, condition.above, float((low + high) / 2)), (high - low) / np.ptp(values)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the threshold that gains most information until only bad rows are left.

    Among equals, the one that sets the rows farthest apart is taken.
    """
    rule: Rule = []
    while (rows & ~bad).any() and (rows & bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, best_gain = None, (1e-9, 0.0)
        for name, values in table.items():
            steps = np.linspace(0, 1, 33)
            for threshold in np.unique([np.quantile(values[side], steps) for side in (rows & bad, rows & ~bad)]):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    left = rows & condition.holds(table)
                    q, m = (left & bad).sum(), (left & ~bad).sum()
                    gain = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0
                    if gain > 0 and round(gain, 6) >= best_gain[0]:
                        centred, apart = _centred(condition, values[rows])
                        if (round(gain, 6), apart) > best_gain:
                            best, best_gain = centred, (round(gain, 6), apart)
        if best is None:
            break
        rule.append(best)
        rows = rows & best.holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> float:
    """Share of bad rows among the covered ones, slightly in favour of wide rules."""
    hit = _covered(rule, table, rows)
    return ((hit & bad).sum() + 1) / (hit.sum() + 2)


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules that hold for bad rows and hardly for others."""
    held_back = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while (left & bad & ~held_back).any():
        rule = _grow(table, bad, left & ~held_back)
        while len(rule) > 1 and (_worth(rule[:-1], table, bad, left & held_back)
                                 >= _worth(rule, table, bad, left & held_back)):
            rule = rule[:-1]
        if not rule or _worth(rule, table, bad, left & held_back) < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~_covered(rule, table, left)
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> list[Rule]:
    """Rules for low quality from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``sample`` labelled documents take part, chosen by a hash of their
    id. Without labels of both kinds there are no rules.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` rows of two numbers each, so they fit everywhere.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = (with_statistics(labelled).where("n_words > 0").orderBy(F.xxhash64("row.doc_id"))
             .select("row.label", *[F.expr(e).cast("double").alias(n) for n, e in MEASURES.items()])
             .toPandas())
    table = {name: found[name].fillna(0).to_numpy() for name in MEASURES}
    return learn_rules(table, found["label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``row``, its statistics, ``base_failed`` and ``kept``.

    Too few words, or too many repeated ones, fail a text before any rule; an
    empty or NULL text fails. Repeated rows are judged alike.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    verdict = F.when(failed, False)
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, [c.expression() for c in rule]), False)
    return with_statistics(docs).withColumns({"base_failed": failed, "kept": verdict.otherwise(True)})


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict for every document, by rules learned from ``labels``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = judge(docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels")))
    return judged.select("row.doc_id", *COUNTS[:5], "base_failed", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they were, that pass the rules."""
    return judge(docs, fit_quality_rules(docs, labels)).where("kept").select("row.*")
