"""URL filtering by host rules and learned path templates.

Curated rules for hosts and paths decide first. Pages without a rule are judged
by the tree of path templates that is built for every host: a path is its
segments, and segments that vary freely under their parent become wildcards.
Every page is labelled by the rule that holds for it, else by its own text: junk
text is full of runs of symbols. Templates of one host with a similar share of
bad pages are merged, so that rare ones share their evidence. A template is
rejected when its smoothed share of bad pages is high; templates without
evidence pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.tables import materialise, read_table

# (host, path, verdict): a rule holds for its host and all subdomains of it.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# A segment stays itself when it leads to at least this share of its parent's pages.
LEAST_SHARE = 0.02
# Pages of either kind that a template is taken to have before any is seen.
PRIOR = 1.0
# Templates whose smoothed shares fall in the same of so many bands are merged.
BANDS = 5
REJECTED_FROM = 0.8
# A text is junk when more than this share of its words holds a run of three equal symbols.
JUNK_FROM = 0.1

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _matching_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that holds, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        holds = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name = host + path if path != "/" else f"{host}/"
        found = F.when(holds, F.struct(F.lit(name).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def is_junk(html: Column) -> Column:
    """Whether the text of a page is junk; NULL for a page without text."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[a-z/!][^>]*>", " ")
    text = F.regexp_replace(text, "&amp;", "&")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    runs = F.regexp_count(text, F.lit(r"([#*$%&|<>])\1\1+"))
    return F.when(words > 0, runs > JUNK_FROM * words)


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (``host``, ``path``, ``pages`` and more) with the ``template`` of each path.

    The tree grows by one level at a time, down to the deepest path. A segment stays
    itself if enough pages of its branch share it; a branch of one page has none such.
    """
    rest = F.split(F.regexp_replace("path", "^/", ""), "/")
    growing = paths.withColumns({"template": F.lit(""), "rest": rest})
    finished = []
    while True:
        growing = growing.withColumn("segment", F.element_at("rest", 1))
        segments = growing.groupBy("host", "template", "segment").agg(F.sum("pages").alias("with_segment"))
        branches = segments.groupBy("host", "template").agg(F.sum("with_segment").alias("in_branch"))
        segments = segments.join(branches, ["host", "template"])
        lone = F.col("in_branch") < 2
        common = F.col("with_segment") >= F.greatest(F.lit(2), LEAST_SHARE * F.col("in_branch"))
        segment = F.when(common | (F.col("segment") == ""), F.col("segment")).otherwise("*")
        level = materialise(
            growing.join(segments, ["host", "template", "segment"]).select(
                *paths.columns,
                F.concat("template", F.when(lone, F.repeat(F.lit("/*"), F.size("rest")))
                         .otherwise(F.concat(F.lit("/"), segment))).alias("template"),
                F.when(lone, F.array().cast("array<string>"))
                .otherwise(F.slice("rest", F.lit(2), F.size("rest"))).alias("rest")), "path-templates")
        finished.append(level.where(F.size("rest") == 0).drop("rest"))
        growing = level.where(F.size("rest") > 0)
        if growing.isEmpty():
            break
    result = finished[0]
    for level in finished[1:]:
        result = result.union(level)
    return result


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A URL that is NULL or has no ``://`` has an empty host and path, no rule and
    passes. Repeated rows are judged alike. The text of a page is taken from the
    column ``html``, if there is one; further columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id", F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), CAPITALS, CAPITALS.lower()).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
        (is_junk(F.col("html")) if "html" in pages.columns else F.lit(None).cast("boolean")).alias("junk"))
    parsed = parsed.withColumn("found", _matching_rule(rules))

    # One row for each distinct path of a host: its pages, and those labelled bad or good.
    bad = F.coalesce(F.col("found.verdict") == "block", "junk")
    paths = materialise(parsed.where("host <> ''").groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good")), "url-paths")
    paths = path_templates(paths)

    # Templates of like evidence share it.
    share = (F.col("bad") + PRIOR) / (F.col("bad") + F.col("good") + 2 * PRIOR)
    evidence = [F.sum("bad").alias("bad"), F.sum("good").alias("good")]
    templates = (paths.groupBy("host", "template").agg(*evidence).where(F.col("bad") + F.col("good") > 0)
                 .withColumn("band", F.floor(share * BANDS)))
    merged = templates.groupBy("host", "band").agg(*evidence).where(share >= REJECTED_FROM).select("host", "band")
    rejected = (paths.select("host", "path", "template")
                .join(templates.join(merged, ["host", "band"]).select("host", "template"), ["host", "template"])
                .select("host", "path", F.lit("block").alias("learned")))
    return parsed.join(rejected, ["host", "path"], "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", "learned", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
