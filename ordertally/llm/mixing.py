"""Mixing sources to target weights, to the exact word.

Every document gets a random key by hashing, the same on every run. Within its
source, documents lie in the order of their keys, divided into ranges of keys
that hold about equally many. Sums over the ranges and running sums within
each give the words before every document without bringing a source together,
and the source's budget is cut where it runs out. Budgets beyond a source's
size take it whole as often as they can, then cut once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.tables import materialise, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
# Ranges of keys in each source. A source of ten billion documents has about
# two million in each.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``target`` words for each source of ``sizes`` (``source``, ``source_size``).

    All words of all sources are shared out by weight; sources take the weights
    in turn, by code point, NULL last. No source gets over ``most_epochs`` times
    its size: the excess goes to the others by weight, and so on. With sources
    in the order in which they reach that limit, each one's fair share after
    those before it tells whether it is limited itself.
    """
    in_turn = Window.orderBy(F.col("source").isNull(), F.encode(F.col("source"), "UTF-8"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("turn", F.row_number().over(in_turn) - 1)
              .withColumns({"weight": weight.cast("double"), "most": F.col("source_size") * most_epochs})
              .withColumns({
                  "words_left": F.sum("source_size").over(Window.partitionBy())
                  - F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                  "weight_left": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))})
              .withColumn("share", F.col("words_left") / F.col("weight_left")))
    # From the first source that stays below its limit on, the share is fixed.
    share = F.min(F.when(F.col("share") * F.col("weight") <= F.col("most"), F.struct("turn_by_limit", "share")))
    return (ranked.withColumn("turn_by_limit", F.row_number().over(by_limit))
            .withColumn("fair", share.over(Window.partitionBy())["share"])
            .select("source", "source_size", F.when(
                F.col("fair").isNull(), F.col("most").cast("double")).otherwise(
                F.least(F.col("most").cast("double"), F.col("fair") * F.col("weight"))).alias("target")))


def mixture(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How many words the mix takes from every row of ``docs``.

    Gives ``doc_id, size, source_size, target, taken``: ``taken`` counts repeats
    and sums up to each source's target, rounded. A NULL text has no words;
    documents without words are never taken. Equal keys are ordered by ``doc_id``
    and size, so repeated rows are interchangeable. Further columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialise(docs.select(
        "doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("key")), "document-sizes")
    range_ = F.shiftright("key", 64 - KEY_RANGES.bit_length() + 1).alias("range")
    ranges = sized.groupBy("source", range_).agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("words_before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    ranges = ranges.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("range", range_)
              .withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(ranges.select(F.col("source").alias("of"), F.col("range").alias("r"), "words_before",
                                  "source_size", "target"),
                    F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("r"))))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("words_before") - F.col("within")
    return placed.select("doc_id", "size", "source_size", "target",
                         (epochs * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).alias("taken"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mixture(read_table(spark, sf_dir, "documents"))


def first_words(text: Column, count: Column) -> Column:
    """The beginning of a text up to and including its ``count``-th word."""
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(parts, 1, (count + blank).cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, all columns, as often as they are taken.

    The last document that a source's budget reaches is cut after the word
    where it runs out (``n_chars``, if there, follows). Of rows that repeat a
    ``doc_id`` each is taken as often as the first of them.
    """
    taken = (mixture(docs).where("taken > 0").groupBy(F.col("doc_id").alias("of"))
             .agg(F.max("size").alias("words"), F.max("taken").alias("taken")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("words")))
    mixed = (rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("of")))
             .withColumn("copy", F.explode(copies))
             .withColumn("left", F.col("taken") - (F.col("copy") - 1) * F.col("words")))
    text = F.when(F.col("left") < F.col("words"), first_words(F.col("row.text"), F.col("left"))).otherwise(
        F.col("row.text"))
    mixed = mixed.withColumn("row", F.col("row").withField("text", text))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("row", F.col("row").withField("n_chars", F.length("row.text").cast("long")))
    return mixed.select("row.*")
