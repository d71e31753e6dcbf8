"""Language identification of texts that may mix languages.

Letter trigrams of labelled texts give each language a likelihood for every
word. A document is a mixture: expectation-maximisation finds the share of each
language that explains its words best, for the best single language, the best
two, and so on; the likelihood, less a penalty for each language, chooses how
many there are. The language with the largest share is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.tables import read_table, slices, utf8
from ordertally.llm.words import LOWER, word_spans

# Hashed trigrams that a language model tells apart.
BUCKETS = 2 ** 16
# The most labelled documents that the models are learned from.
LABELLED_SAMPLE = 20_000
# The most languages that a document is taken to mix.
MOST_LANGUAGES = 3
ITERATIONS = 8

# Letters in lower case; bytes of other alphabets as they are; all else a gap.
LETTERS = np.where(np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(128, 256)]),
                   np.arange(256), 0x20)[LOWER].astype(np.uint32)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each place on, never across texts."""
    letters = np.concatenate([LETTERS[data], np.full(2, 0x20, np.uint32)])
    second, third = letters[1:-1].copy(), letters[2:].copy()
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    second[ends] = third[ends] = 0x20
    before = ends[ends > 0] - 1
    third[before] = 0x20
    code = (letters[:-2] << np.uint32(16)) | (second << np.uint32(8)) | third
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def fit_languages(labelled: DataFrame, sample: int = LABELLED_SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each trigram bucket in each.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows that lack one take no
    part. At most ``sample`` documents do, chosen by a hash of their id.
    """
    chosen = (labelled.where("lang is not null and doc_id is not null and text is not null")
              .groupBy("doc_id").agg(F.min("lang").alias("language"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches):
            data, offsets = utf8(part["text"])
            grams = trigrams(data, offsets)
            for language, begin, end in zip(part["language"].to_pylist(), offsets[:-1], offsets[1:]):
                total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                total += np.bincount(grams[begin:end], minlength=BUCKETS)
        for language, total in counts.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(some), pa.string()), pa.array(some, pa.int64()), pa.array(total[some])],
                names=["language", "gram", "n"])

    # The chosen ids are at most ``sample`` short rows, so they fit everywhere.
    counts = (labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("language", "text")
              .mapInArrow(count, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts["language"]), counts["gram"]] += counts["n"]
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _mixtures(likelihood: np.ndarray, before: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text, and its log-likelihood.

    Languages are rows. ``likelihood`` has a column for each word, ``allowed`` one
    for each text; ``before`` begins each text.
    """
    words = np.diff(np.append(before, likelihood.shape[1]))
    text = np.repeat(np.arange(len(before)), words)
    shares = (allowed / allowed.sum(0)).astype(np.float32)
    if (allowed.sum(0) > 1).any():
        for _ in range(ITERATIONS):
            part = likelihood * shares.take(text, axis=1)
            part /= part.sum(0)
            shares = np.add.reduceat(part, before, axis=1) / words.astype(np.float32)
    total = (likelihood * shares.take(text, axis=1)).sum(0)
    return shares, np.add.reduceat(np.log(total.astype(np.float64)), before)


def predict(texts: pa.Array, languages: list[str], table: np.ndarray) -> tuple[list[str], list[float]]:
    """Main language of each text and its share; ``und`` where there is no letter."""
    data, offsets = utf8(texts)
    grams = trigrams(data, offsets)
    starts, _, before = word_spans(data, offsets)
    names, scores = ["und"] * len(texts), [0.0] * len(texts)
    plain = LETTERS[data] != 0x20
    lettered = np.concatenate([[0], np.cumsum(plain)])
    some = np.flatnonzero((np.diff(before) > 0) & (lettered[offsets[1:]] > lettered[offsets[:-1]]))
    # Bytes of other alphabets can also be signs, so those texts are looked at.
    some = np.array([t for t in some if any(map(str.isalpha, texts[int(t)].as_py()))], np.int64)
    if not len(some) or not languages:
        return names, scores
    wanted = np.concatenate([np.arange(before[t], before[t + 1]) for t in some])
    first = np.concatenate([[0], np.cumsum(np.diff(before)[some])[:-1]])
    logs = np.stack([np.add.reduceat(row[grams], starts)[wanted] for row in table])
    # A word is never impossible in a language, however odd.
    likelihood = np.exp(np.maximum(logs - logs.max(0), -30))

    shares, _ = _mixtures(likelihood, first, np.ones((len(languages), len(some))))
    ranked = np.argsort(-shares, axis=0, kind="stable")
    penalty = np.log(np.diff(np.append(first, len(wanted))) + 1)
    best_shares, best_value = shares, np.full(len(some), -np.inf)
    for count in range(1, min(MOST_LANGUAGES, len(languages)) + 1):
        allowed = np.zeros(shares.shape)
        np.put_along_axis(allowed, ranked[:count], 1, axis=0)
        shares, value = _mixtures(likelihood, first, allowed)
        better = value - count * penalty > best_value
        best_shares = np.where(better, shares, best_shares)
        best_value = np.where(better, value - count * penalty, best_value)
    for t, main, share in zip(some, best_shares.argmax(0), best_shares.max(0)):
        names[t], scores[t] = languages[main], min(1.0, float(share))
    return names, scores


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0. Repeated rows
    are judged alike; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, scores = predict(part["text"], *shared.value)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """Every third document, by a checksum of its id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
