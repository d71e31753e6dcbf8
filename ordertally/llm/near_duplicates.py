"""Near duplicates on word shingles: a forest of sorted signatures, then exact sets.

Each text is the set of its five-word shingles. Texts with equal sets are one
node. Nodes get a MinHash signature, which is sorted in several orders: texts
that are alike share a long prefix in some of them and come to lie together.
Regions of each order that share at least a minimal prefix are searched, the
larger ones in stretches of neighbours, which share longer prefixes the denser
the region is. The likeliest partners there are candidates; links are then
confirmed on the full sets. They join most texts into their groups. Last, in each
region that still holds several groups, every text is compared with those of
other groups, so that a weak link between two dense groups is found as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.graph import connected_components
from ordertally.llm.tables import materialise, read_table, slices, utf8
from ordertally.llm.words import LOWER, mix, span_hashes, word_spans, word_windows

SHINGLE_WORDS = 5
# Orders of the forest, values that each sorts by, and the least that must agree.
ORDERS, DEPTH, LEAST_PREFIX = 16, 8, 4
SIGNATURE = ORDERS * DEPTH
# Neighbours compared with each other at once in a region.
STRETCH = 1024
# Likeliest partners that each text of a stretch tries first, besides its centre.
PARTNERS = 8
# Signatures estimate the similarity with a standard error of 0.03; partners
# are kept from four such errors below the threshold.
MARGIN = 0.13

_factors = np.random.default_rng(11).integers(0, 2 ** 31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of all texts, sorted within each text, and
    the number of them before each text.

    A to Z are lower-cased. A text of one to four words has one shingle.
    """
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    shingles, first = word_windows(hashes, before, SHINGLE_WORDS)
    text = np.searchsorted(before, first, "right") - 1
    short = np.flatnonzero((np.diff(before) > 0) & (np.diff(before) < SHINGLE_WORDS))
    whole = np.array([mix(np.bitwise_xor.reduce(mix(hashes[before[t]:before[t + 1]]
                          + np.arange(before[t + 1] - before[t], dtype=np.uint64)), keepdims=True))[0]
                      for t in short], np.uint64)
    # The text's number in the upper bits sorts all sets at once.
    text = np.concatenate([text, short]).astype(np.uint64)
    keys = (text << np.uint64(48)) | (np.concatenate([shingles, whole]) >> np.uint64(16))
    keys.sort()
    keys = keys[np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0]
    before = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64(2 ** 48 - 1), before


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set (``low``, ``high``), the
    MinHash ``signature`` and its lowest bytes, ``sketch``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, before = shingle_sets(part["text"])
            sizes = np.diff(before)
            some = np.flatnonzero(sizes)
            low, high = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            signature = np.zeros((len(sizes), SIGNATURE), ">u4")
            if len(some):
                spread = mix(shingles + np.uint64(1))
                low[some] = np.add.reduceat(spread, before[some])
                high[some] = np.add.reduceat(mix(spread ^ np.uint64(0x5DEECE66D)), before[some])
                short = (spread >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(_factors):
                    signature[some, k] = np.minimum.reduceat(mixed := short * factor, before[some])
                del mixed
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(sizes, pa.int64()), pa.array(low.view(np.int64)),
                pa.array(high.view(np.int64)), pa.array([row.tobytes() for row in signature], pa.binary()),
                pa.array([row.tobytes() for row in (signature & 255).astype(np.uint8)], pa.binary()),
            ], names=["doc_id", "n_shingles", "low", "high", "signature", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, low long, high long, signature binary, sketch binary")


def _stretch_partners(nodes: np.ndarray, sketches: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """The likeliest pairs among neighbours, as rows of ``a < b`` and estimate."""
    alike = np.zeros((len(nodes), len(nodes)), np.int16)
    for column in sketches.T:
        alike += column[:, None] == column
    np.fill_diagonal(alike, -1)
    wanted = np.zeros(alike.shape, bool)
    best = np.argpartition(-alike, min(PARTNERS, len(nodes)) - 1, axis=1)[:, :PARTNERS]
    np.put_along_axis(wanted, best, True, axis=1)
    wanted[:, alike.sum(0, dtype=np.int64).argmax()] = True
    a, b = np.nonzero(wanted & (alike >= least * SIGNATURE))
    return np.minimum(nodes[a], nodes[b]), np.maximum(nodes[a], nodes[b]), alike[a, b]


def _part(length: int) -> Column:
    """The first values that order ``number`` sorts a ``signature`` by."""
    return F.expr(f"substring(signature, number * {4 * DEPTH} + 1, {4 * length})")


def _regions(nodes: DataFrame) -> DataFrame:
    """The region of each node in every order."""
    number = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("number")
    return nodes.select("node", "signature", number).select(
        "node", "number", F.xxhash64("number", _part(LEAST_PREFIX)).alias("region"))


def candidate_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Likely partners ``a < b`` with the number of equal signature values, ``alike``,
    for ``nodes`` (``node, signature, sketch``)."""
    regions = _regions(nodes)
    # Most regions hold a single text. Only the others are sorted, and only for
    # them do signatures travel. Both sides grow with the corpus, so the joins
    # are merge joins at any size.
    shared = (regions.groupBy("region").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .where("least <> most").select("region"))
    numbers = (regions.join(shared.hint("merge"), "region", "left_semi").groupBy("node")
               .agg(F.collect_list("number").alias("numbers")))
    entries = nodes.join(numbers.hint("merge"), "node").withColumn("number", F.explode("numbers")).select(
        "node", "sketch", F.concat(F.unhex(F.lpad(F.hex("number"), 2, "0")), _part(DEPTH)).alias("key"))
    prefix = 1 + 4 * LEAST_PREFIX

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        least = threshold - MARGIN

        def pairs(table: pa.Table) -> pa.RecordBatch:
            keys = np.array([key[:prefix] for key in table["key"].to_pylist()], object)
            ids = table["node"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            found = []
            for begin, end in zip(starts, [*starts[1:], len(ids)]):
                if end - begin == 2:
                    equal = np.count_nonzero(sketches[begin] == sketches[begin + 1])
                    if equal >= least * SIGNATURE:
                        found.append((*np.sort(ids[begin:end])[:, None], np.array([equal])))
                    continue
                for at in range(begin, end, STRETCH):
                    if (stop := min(at + STRETCH, end)) - at > 1:
                        found.append(_stretch_partners(ids[at:stop], sketches[at:stop], least))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
            rows = np.unique(np.stack(columns, 1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows.T], names=["a", "b", "alike"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting else table
            # The last region may go on in the next batch; a long one is cut.
            last = table["key"][-1].as_py()[:prefix]
            keep = table.num_rows
            while keep and table.num_rows - keep < STRETCH and table["key"][keep - 1].as_py()[:prefix] == last:
                keep -= 1
            waiting = table.slice(keep)
            if keep:
                yield pairs(table.slice(0, keep))
        if waiting:
            yield pairs(waiting)

    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (entries.repartitionByRange(parts, "key").sortWithinPartitions("key")
            .mapInArrow(search, "a long, b long, alike long")
            .groupBy("a", "b").agg(F.max("alike").alias("alike")))


def _by_place(judge: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Have ``judge`` see all rows of one ``place`` together, for rows sorted by it."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting else table
            place = table["place"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            # The last place may go on in the next batch.
            for begin, end in zip(starts[:-1], starts[1:]):
                yield from judge(table.slice(begin, end - begin)).to_batches()
            waiting = table.slice(starts[-1])
        if waiting:
            yield from judge(waiting).to_batches()

    return judged


def links_across(docs: DataFrame, nodes: DataFrame, components: DataFrame, threshold: int) -> DataFrame:
    """Links ``a, b`` between texts of one region that are in different components.

    The largest component of a region needs no comparison with itself. All other
    texts of the region, the outsiders, are compared with every text there, both
    dealt out in blocks, so that no task holds a large region.
    """
    placed = _regions(nodes).join(components.hint("merge"), "node", "left").select(
        "region", "node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("region", "component").agg(F.count("*").alias("n"))
    regions = (sizes.groupBy("region").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("inside"),
        F.sum("n").alias("texts")).where("texts > inside")
        .select("region", "main", F.ceil(F.col("texts") / STRETCH).alias("blocks"),
                F.ceil((F.col("texts") - F.col("inside")) / STRETCH).alias("outsider_blocks")))
    members = materialise(placed.join(regions.hint("merge"), "region"), "mixed-regions")

    def dealt(rows: DataFrame, outsider: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        own, other = ("outsider_blocks", "blocks") if outsider else ("blocks", "outsider_blocks")
        rows = rows.select("node", "component", "region", F.pmod(F.xxhash64("node"), own).alias("own"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("other"))
        block, outsider_block = ("other", "own") if outsider else ("own", "other")
        return rows.select("node", "component", F.lit(outsider).alias("outsider"),
                           F.xxhash64("region", block, outsider_block).alias("place"))

    entries = dealt(members, False).union(dealt(members.where("component <> main"), True))

    def likely(table: pa.Table) -> pa.Table:
        """The texts that seem to be linked with one of another component."""
        component, outsider = table["component"].to_numpy(), table["outsider"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(component), -1)
        inside, wanted = np.flatnonzero(~outsider), np.zeros(len(component), bool)
        for one in np.flatnonzero(outsider):
            others = inside[component[inside] != component[one]]
            alike = np.count_nonzero(sketches[others] == sketches[one], axis=1)
            others = others[alike >= (threshold / 100 - MARGIN) * SIGNATURE]
            wanted[others] = True
            wanted[one] = len(others) > 0
        return table.drop_columns(["sketch"]).filter(pa.array(wanted))

    def linked(table: pa.Table) -> pa.Table:
        """For each outsider one link, if there is any, with each other component."""
        ids, component, outsider = (table[c].to_numpy() for c in ("node", "component", "outsider"))
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        inside = np.flatnonzero(~outsider)
        found = [np.empty((0, 2), np.int64)]
        if len(inside):
            sizes = np.array([len(sets[k]) for k in inside])
            shingles, before = np.concatenate([sets[k] for k in inside]), np.cumsum(sizes) - sizes
            for one in np.flatnonzero(outsider):
                at = np.minimum(np.searchsorted(sets[one], shingles), len(sets[one]) - 1)
                common = np.add.reduceat(sets[one][at] == shingles, before, dtype=np.int64)
                near = 100 * common >= threshold * (sizes + len(sets[one]) - common)
                others = inside[near & (component[inside] != component[one])]
                others = ids[others[np.unique(component[others], return_index=True)[1]]]
                found.append(np.stack([np.full(len(others), ids[one]), others], 1))
        return pa.table([pa.array(c) for c in np.concatenate(found).T], names=["a", "b"])

    columns = "node long, component long, outsider boolean, place long"
    seen = materialise(entries.join(nodes.select("node", "sketch").hint("merge"), "node")
                       .repartition("place").sortWithinPartitions("place").mapInArrow(_by_place(likely), columns),
                       "likely-across")
    return (seen.join(_shingle_sets(docs, seen.select("node")).hint("merge"), "node")
            .repartition("place").sortWithinPartitions("place").mapInArrow(_by_place(linked), "a long, b long"))


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose full sets are alike: 100 * common >= threshold * united."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
                both = np.concatenate([np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)])
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= threshold * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked))

    return (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
            .mapInArrow(compare, "a long, b long"))


def _shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``shingles`` for each of ``nodes``, once."""
    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, before = shingle_sets(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(
                [shingles[i:j].tobytes() for i, j in zip(before[:-1], before[1:])], pa.binary())],
                names=["node", "shingles"])

    wanted = nodes.select(F.col("node").alias("doc_id")).distinct()
    return (docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
            .mapInArrow(collect_sets, "node long, shingles binary"))


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components that are left when ``links`` join some of them."""
    links = materialise(links, "links")
    if links.isEmpty():
        return components
    links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)
    return materialise(connected_components(links), "components")


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when 100 * common shingles >= ``threshold`` * united
    ones; ``component_id`` is the smallest ``doc_id`` that links lead to. Texts
    without words (or NULL) are linked with nothing. Rows without a ``doc_id``
    come back as their own, kept; rows that repeat one are judged alike. Further
    columns are ignored.
    """
    signed = materialise(signatures(docs), "signatures")
    # Documents with the same set are one node, named like the first of them.
    nodes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("low", "high")
             .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
                  F.first("sketch").alias("sketch")))
    nodes = materialise(nodes, "signature-nodes")
    pairs = materialise(candidate_pairs(nodes.drop("low", "high"), threshold / 100), "candidate-pairs")

    sets = materialise(_shingle_sets(docs, pairs.select(F.col("a").alias("node")).union(pairs.select("b"))), "shingle-sets")

    # The likeliest partner of each text links most of them. What is left is
    # confirmed only where it could join two components.
    both = pairs.union(pairs.select("b", "a", "alike"))
    likeliest = both.groupBy("a").agg(F.max_by("b", F.struct("alike", -F.col("b"))).alias("b"))
    likeliest = likeliest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialise(_confirmed(likeliest, sets, threshold), "links")
    found = materialise(connected_components(links), "components")
    side = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    apart = (pairs.join(likeliest, ["a", "b"], "left_anti").join(side("a"), "a", "left").join(side("b"), "b", "left")
             .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")))
    found = _joined(found, _confirmed(apart, sets, threshold))
    found = _joined(found, links_across(docs, nodes, found, threshold))

    named = nodes.select("low", "high", "node").join(found, "node", "left").select(
        "low", "high", F.coalesce("component", "node").alias("component"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(
        F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "low", "high").join(named, ["low", "high"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def keep_one_of_each(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """One row of ``docs``, all columns, of each group of near duplicates: the first by ``doc_id``.

    Rows are judged by their texts, so of rows with the same ``doc_id`` and text
    one stays, too. Texts without words are alike only where the ``doc_id`` is.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # Written once, so that every later step sees the same numbers.
    rows = materialise(docs.select(F.monotonically_increasing_id().alias("number"), columns.alias("columns")),
                       "numbered-rows")
    found = near_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("columns.text").alias("text")), threshold)
    found = found.select(F.col("doc_id").alias("number"), "n_shingles", "component_id").join(
        rows.select("number", F.col("columns.doc_id").alias("doc_id")), "number")
    blank = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    first = found.groupBy(F.when(blank, F.col("doc_id")).alias("blank"),
                          F.when(~blank, F.col("component_id")).alias("component")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("columns.*")
