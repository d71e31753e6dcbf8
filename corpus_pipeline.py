"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ordertally.llm.mixing import mixed_documents
from ordertally.llm.near_duplicates import keep_one_of_each
from ordertally.llm.packing import pack_documents
from ordertally.llm.quality_rules import keep_good_documents
from ordertally.llm.repeated_passages import drop_repeats
from ordertally.llm.tables import materialise, read_table, remove_tables, written_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Working tables of the stage that ran last.
_left_behind: list[str] = []


def stage(function: Stage) -> Stage:
    """A stage of the pipeline, which first clears away what the one before needed.

    A stage starts from the written result of the one before, so nothing reads the
    working tables of that one any more.
    """
    @wraps(function)
    def start(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(spark, _left_behind)
        before = set(written_tables())
        result = function(spark, docs, sf_dir)
        _left_behind[:] = [path for path in written_tables() if path not in before]
        return result
    return start


@stage
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules learned from the table ``labels``."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


@stage
def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words out of the texts that occur twice or more."""
    return drop_repeats(docs, words=51)


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, some more than once."""
    return mixed_documents(docs)


@stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens; one row for each piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, run_stage in STAGES:
        docs = materialise(run_stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
