"""Secrets in texts, with weak signs linked to the credential they belong to.

Keyed assignments, cloud access identifiers and long hexadecimal runs are secrets by
themselves. A user name, a random-looking word or an address is none. Within the same
stretch of text they are the parts of one credential:

* a user name or access identifier needs a secret near it, and a secret such an identifier;
* an address needs both.

An interval join finds these neighbours: texts are divided into cells as wide as the
reach of a part, and parts meet in the cells that they reach. Parts of one kind never
overlap, so a cell holds a bounded number of them, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.tables import materialise, read_table

# Kinds in the order in which spans with the same start are listed. Each has a sign that
# is quick to find and without which there is no match, what to search for, and what a
# match must look like to count. The first three kinds count by themselves. A random word
# matters only beside an identifier, whose signs it shares.
KINDS = {
    "assign": ("[:=]",
               r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
               r"""^[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}\z"""),
    "access": ("AKIA", "AKIA[A-Z0-9]{16,}", ""),
    "hex": ("", "[0-9a-f]{24,}", ""),
    "identifier": ("[:=]",
                   r"""(?i)(?:user(?:name)?|login|account|client_id|key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""",
                   ""),
    "secret": ("[:=]|AKIA", "[A-Za-z0-9+/_=-]{16,}", "^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    "endpoint": ("://", r"""[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\x00-\x20"'<>]+""", ""),
}
ALONE = 3
IDENTIFIERS, SECRETS = ["access", "identifier"], ["assign", "hex", "secret"]
# Parts at most this many characters apart belong together.
REACH = 200


def matches(text: Column, kind: str) -> Column:
    """Matches of a kind: characters since the match before, length, and whether it counts."""
    sign, pattern, counts = KINDS[kind]
    both = F.arrays_zip(F.split(text, pattern).alias("between"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    found = F.transform(F.filter(both, lambda m: m["match"].isNotNull()), lambda m, nth: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), nth.alias("nth"), F.length(m["between"]).alias("skipped"),
        F.length(m["match"]).alias("length"), m["match"].rlike(counts).alias("counts")))
    return F.when(text.rlike(sign) & text.rlike(pattern), found).otherwise(F.array())


def spans_of(found: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of every match that counts; matches are placed by running sums."""
    each = found.select("row", F.inline("found"))
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return (each.withColumn("end", F.sum(F.col("skipped") + F.col("length")).over(so_far)).where("counts")
            .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def linked_parts(spans: DataFrame, reach: int = REACH) -> DataFrame:
    """The spans of weak kinds that complete a credential."""
    def cells(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / reach), F.floor(last / reach))).alias("cell")

    weak = spans.where(F.col("kind") >= ALONE).select(
        "*", cells(F.col("start") - reach, F.col("end") + reach))
    near = spans.select(
        F.col("row").alias("of"), F.col("kind").alias("near_kind"), F.col("start").alias("near_start"),
        F.col("end").alias("near_end"), cells(F.col("start"), F.col("end"))).withColumnRenamed("cell", "near_cell")
    gap = F.greatest("start", "near_start") - F.least("end", "near_end")
    pairs = weak.join(near, (F.col("row") == F.col("of")) & (F.col("cell") == F.col("near_cell")) & (gap <= reach))

    def found(kinds: list[str]) -> Column:
        return F.bool_or((gap >= 0) & F.col("near_kind").isin([list(KINDS).index(k) for k in kinds]))

    linked = pairs.groupBy("row", "kind", "start", "end").agg(
        found(IDENTIFIERS).alias("identifier"), found(SECRETS).alias("secret"),
        F.bool_or((gap < 0) & (F.col("near_kind") < ALONE)).alias("reported"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    complete = (F.when(kind == "identifier", F.col("secret")).when(kind == "secret", F.col("identifier"))
                .otherwise(F.col("identifier") & F.col("secret")))
    return linked.where(complete & ~F.col("reported")).select("row", "kind", "start", "end")


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    ``spans`` lists ``start, end`` (code points, end exclusive) and ``kind``, by start. A
    weak span that overlaps one that counts by itself is left out. NULL and empty texts
    have no spans, repeated rows each have their own, and further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Row numbers are fixed once the table is written.
    found = materialise(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.concat(*[matches(text, kind) for kind in KINDS]).alias("found")), "secret-matches")
    some = found.where(F.size("found") > 0)
    spans = spans_of(some)
    listed = (spans.where(F.col("kind") < ALONE).union(linked_parts(spans, reach)).groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(names, s["kind"] + 1).alias("kind")))
    none = found.where(F.size("found") == 0).select("doc_id", F.lit(None).cast(listed.schema["spans"].dataType).alias("spans"))
    return some.join(listed, "row", "left").select("doc_id", "spans").union(none).select("doc_id", named.alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents: counts, and all spans as text and as a digest."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    alone = F.filter("spans", lambda s: s["kind"].isin(list(KINDS)[:ALONE]))
    return found.select("doc_id", *map(count, list(KINDS)[:ALONE]),
                        F.sha2(listed(alone), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
