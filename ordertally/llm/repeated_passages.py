"""Removal of passages that occur twice or more, by deep-shallow suffix sorting.

A byte goes when some string of a given length that covers it also starts
anywhere else. To find those strings without sorting every suffix of the
corpus, each string is filed under its anchor: the substring of a quarter of
its length with the smallest hash. Equal strings have equal anchors at equal
places, and neighbouring strings mostly share theirs, so a text falls into a few
runs of strings with one anchor each. Runs whose bytes occur elsewhere as a
whole repeat entirely. The others meet the different runs with their anchor,
and only there suffixes are sorted: by multikey quicksort to a shallow depth,
then by blind tries where long common prefixes remain. An anchor with more runs
than one task should sort, such as that of a passage found in every other text,
has its strings dealt out to all tasks by their hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.tables import materialise, read_table, slices, utf8
from ordertally.llm.words import BASE, BYTE_CODES, mix

# Bytes from which on a passage counts, unless told otherwise.
LENGTH = 400
# Suffixes that agree so far go to a blind trie.
SHALLOW = 32
# Different runs with one anchor that a task sorts together. More of them are compared
# string by string, which takes many more rows.
SORTED_TOGETHER = 16_384


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, base, np.uint64)]))


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` values in a row."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[size - 1:size - 1 + count])


def _substring_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each start on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers(int(BASE), len(data))[:-1], out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * _powers(pow(int(BASE), -1, 2 ** 64), len(data))[starts])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """The runs of strings of ``length`` bytes with one anchor, of all texts.

    For each run: number of its ``text``, ``begin`` of the first string, ``end`` of
    the last, place of the anchor (``at``), first place after which no string of
    the run starts (``last``), and hashes of the anchor and of the run's bytes.
    """
    names = ["text", "begin", "end", "at", "last", "anchor", "content"]
    anchor = max(length // 4, 1)
    if len(data) < length:
        return dict.fromkeys(names, np.empty(0, np.int64))
    powers, inverse = _powers(int(BASE), len(data)), _powers(pow(int(BASE), -1, 2 ** 64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[:-1], out=sums[1:])
    hashes = mix((sums[anchor:] - sums[:-anchor]) * inverse[:len(data) - anchor + 1])
    # The place in the lower bits tells which anchor won, the first among equals.
    low = np.uint64(2 ** len(data).bit_length() - 1)
    places = np.arange(len(hashes), dtype=np.uint64)
    at = (_window_minimum((hashes & ~low) | places, length - anchor + 1) & low).astype(np.int64)
    start = np.arange(len(at))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    inside = start + length <= offsets[1:][text]
    start, at, text = start[inside], at[inside], text[inside]
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(start))[:len(first)] - 1
    begin, end, at, text = start[first], start[last] + length, at[first], text[first]
    content = mix((sums[end] - sums[begin]) * inverse[begin] + (at - begin).astype(np.uint64) * BASE
                  + (end - begin).astype(np.uint64))
    origin = offsets[text]
    return dict(zip(names, [text, begin - origin, end - origin, at - origin, start[last] - origin,
                            hashes[at].view(np.int64), content.view(np.int64)]))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, at least ``known``."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Suffixes by the bytes at which they part; others are compared only once.

    A node is ``[depth, children]`` and a leaf is the number of a suffix. The
    parent of a leaf is where it parts from the suffix most like it.
    """

    def __init__(self, suffixes: list[bytes], members: list[int]):
        self.suffixes = suffixes
        self.root: list | int = members[0]
        for member in members[1:]:
            self._insert(member)

    def _branch(self, member: int, depth: int) -> int:
        # A suffix that ends at the depth has a branch of its own.
        suffix = self.suffixes[member]
        return suffix[depth] if depth < len(suffix) else -1 - member

    def _insert(self, member: int) -> None:
        # Go down blindly to some suffix; it shares the most that any does.
        node = self.root
        while isinstance(node, list):
            children = node[1]
            branch = self._branch(member, node[0])
            node = children[branch] if branch in children else next(iter(children.values()))
        other, depth = node, common_prefix(self.suffixes[member], self.suffixes[node])
        parent, node = None, self.root
        while isinstance(node, list) and node[0] < depth:
            parent, node = node, node[1][self._branch(member, node[0])]
        if isinstance(node, list) and node[0] == depth:
            node[1][self._branch(member, depth)] = member
            return
        split = [depth, {self._branch(other, depth): node, self._branch(member, depth): member}]
        if parent is None:
            self.root = split
        else:
            parent[1][self._branch(member, parent[0])] = split

    def partings(self) -> Iterator[tuple[int, int]]:
        """Each suffix and the longest prefix that it shares with another."""
        nodes = [self.root]
        while nodes:
            depth, children = nodes.pop()
            for child in children.values():
                if isinstance(child, list):
                    nodes.append(child)
                else:
                    yield child, depth


def longest_shared(suffixes: list[bytes], least: int = LENGTH) -> dict[int, int]:
    """For each suffix that shares ``least`` bytes or more with another: how many."""
    found: dict[int, int] = {}
    waiting = [(list(range(len(suffixes))), 0)]
    while waiting:
        members, depth = waiting.pop()
        if len(members) < 2:
            continue
        if depth >= SHALLOW:
            found.update((m, n) for m, n in BlindTrie(suffixes, members).partings() if n >= least)
            continue
        keys = [suffixes[m][depth:depth + 8] for m in members]
        pivot = keys[len(keys) // 2]
        waiting.append(([m for m, k in zip(members, keys) if k < pivot], depth))
        waiting.append(([m for m, k in zip(members, keys) if k == pivot], depth + 8))
        waiting.append(([m for m, k in zip(members, keys) if k > pivot], depth))
    return found


def _parting_depths(lefts: list[bytes]) -> list[set[int]]:
    """For each text before the anchor, read backwards: the lengths after which
    it parts from any of the others."""
    order = sorted(range(len(lefts)), key=lefts.__getitem__)
    shared = [common_prefix(lefts[a], lefts[b]) for a, b in zip(order[:-1], order[1:])]
    depths: list[set[int]] = [set() for _ in lefts]
    # Towards either side, only ever smaller values count; each side keeps them
    # as a chain of links.
    for members, values in ((order[1:], shared), (order[-2::-1], shared[::-1])):
        chain: tuple | None = None
        for member, value in zip(members, values):
            while chain and chain[0] >= value:
                chain = chain[1]
            chain = link = (value, chain)
            while link:
                depths[member].add(link[0])
                link = link[1]
    return depths


def repeated_parts(runs: list[tuple[bytes, int, int]], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """What repeats for ``length`` bytes or more among different runs with the same anchor.

    A run is its bytes, the place of the anchor, and the last place where a
    string may start. Gives the run's number, begin and end. Only suffixes that
    start where a run parts from another, going back from the anchor, need
    sorting: what starts later lies inside what they share.
    """
    depths = _parting_depths([run[:at][::-1] for run, at, _ in runs])
    starts = [(number, at - depth) for number, (_, at, last) in enumerate(runs)
              for depth in depths[number] if at - depth <= last]
    shared = longest_shared([runs[number][0][start:] for number, start in starts], length)
    for which, size in shared.items():
        number, start = starts[which]
        yield number, start, start + size


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs = anchored_runs(*utf8(part["text"]), length)
            text = runs.pop("text")
            yield pa.RecordBatch.from_arrays(
                [part["row_id"].take(pa.array(text)), *(pa.array(c, pa.int64()) for c in runs.values())],
                names=["row_id", *runs])

    return docs.mapInArrow(find, "row_id long, begin long, end long, at long, last long, anchor long, content long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Parts ``row_id, begin, end`` of the texts (``row_id, text``) that repeat
    for ``length`` bytes or more.

    Places count bytes. Parts may overlap.
    """
    runs = materialise(_runs(docs, length), "anchored-runs")
    # Most anchors occur once, and so does everything around them.
    # Once written, Spark can divide the runs of a frequent anchor when it joins them.
    shared = materialise(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                         "shared-anchors")
    runs = materialise(runs.join(shared.hint("merge"), "anchor", "left_semi"), "shared-runs")
    contents = materialise(runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_id", "begin", "end", "at", "last")).alias("first")),
        "run-contents")
    whole = (runs.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
             .select("row_id", "begin", "end"))

    # Different runs with one anchor: fetch their bytes, one copy of each.
    several = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")

    def wanted(anchors: DataFrame) -> DataFrame:
        return (contents.join(anchors.select("anchor"), "anchor", "left_semi").select("anchor", "copies", "first.*")
                .groupBy("row_id").agg(F.collect_list(F.struct("anchor", "copies", "begin", "end", "at", "last"))
                                       .alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for row, text, runs_ in zip(*(part[c].to_pylist() for c in ("row_id", "text", "runs"))):
                data = text.encode()
                rows += [(r["anchor"], r["copies"] > 1, row, r["begin"], r["at"] - r["begin"],
                          r["last"] - r["begin"], data[r["begin"]:r["end"]]) for r in runs_]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], names=list(fields))

    fields = {"anchor": pa.int64(), "known": pa.bool_(), "row_id": pa.int64(), "begin": pa.int64(),
              "at": pa.int64(), "last": pa.int64(), "run": pa.binary()}
    cuts = docs.join(wanted(several.where(F.col("n") <= SORTED_TOGETHER)), "row_id").mapInArrow(
        cut, "anchor long, known boolean, row_id long, begin long, at long, last long, run binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(group: list[tuple]) -> list[tuple[int, int, int]]:
            parts = repeated_parts([(g[6], g[4], g[5]) for g in group], length) if len(group) > 1 else ()
            return [(group[n][2], group[n][3] + b, group[n][3] + e) for n, b, e in parts if not group[n][1]]

        group: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if group and row[0] != group[0][0]:
                    found += spans(group)
                    group = []
                group.append(row)
            yield _span_batch(found)
        yield _span_batch(spans(group))

    parts = (cuts.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, "row_id long, begin long, end long"))
    return whole.union(parts).union(_crowded_parts(docs.join(
        wanted(several.where(F.col("n") > SORTED_TOGETHER)), "row_id"), length))


def _crowded_parts(docs: DataFrame, length: int) -> DataFrame:
    """What repeats among the ``runs`` of ``docs``, string by string.

    A string repeats when its hash occurs twice. Counting combines equal strings
    before they travel, so a passage of very many texts burdens no single task.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = utf8(part["text"])
            rows = [(row, origin, r["begin"], r["last"] + 1, r["copies"] > 1) for row, origin, runs in zip(
                part["row_id"].to_pylist(), offsets.tolist(), part["runs"].to_pylist()) for r in runs]
            row, origin, begin, end, known = (np.array(c) for c in zip(*rows))
            count = end - begin
            start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
            strings = _substring_hashes(data, start + np.repeat(origin, count), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (strings.view(np.int64), np.repeat(row, count), start, np.repeat(known, count))],
                names=["string", "row_id", "begin", "known"])

    strings = materialise(docs.mapInArrow(deal, "string long, row_id long, begin long, known boolean"),
                          "crowded-strings")
    repeated = materialise(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"),
                           "repeated-strings")
    return (strings.where("not known").join(repeated.hint("merge"), "string", "left_semi")
            .select("row_id", "begin", (F.col("begin") + length).alias("end")))


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*spans) if spans else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row_id", "begin", "end"])


def _removed(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching parts joined, in order."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if joined and begin <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((begin, end))
    return joined


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` (with ``row_id`` and ``text``) and the ``spans`` to remove from each."""
    spans = materialise(repeated_spans(docs.select("row_id", "text"), length), "repeated-spans")
    spans = spans.groupBy("row_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return docs.join(spans, "row_id", "left")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text`` for every row of ``docs``.

    Passages of ``length`` bytes or more that repeat are removed. ``text`` is what is left,
    without characters that are cut in the middle; the digest covers all bytes left.
    A NULL text counts as an empty one. A repeated row repeats all its passages.
    Rows need distinct ids; further columns are ignored.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for row, text, spans in zip(*(part[c].to_pylist() for c in ("row_id", "text", "spans"))):
                data, removed = (text or "").encode(), _removed(spans)
                ends = zip([0, *(e for _, e in removed)], [*(b for b, _ in removed), len(data)])
                kept = [data[begin:end] for begin, end in ends]
                rows.append((row, len(data), sum(e - b for b, e in removed), len(removed),
                             hashlib.sha256(b"".join(kept)).hexdigest(),
                             "".join(part.decode(errors="ignore") for part in kept)))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("row_id"), "text")
    return _with_spans(rows, length).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without repeated passages."""
    return without_repeats(read_table(spark, sf_dir, "documents"))


def drop_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs``, all columns, with repeated passages cut out of ``text``.

    A passage counts from ``length`` bytes on and, if ``words`` is given, also
    from so many words on, however short they are.
    ``n_chars``, if there, follows. A character that is cut in the middle goes as
    a whole. Rows without a ``doc_id`` stay as they are.
    """
    # So many words of one letter, with a space between them, are the shortest.
    least = min(length, 2 * words - 1) if words else length

    def long_enough(passage: bytes) -> bool:
        return len(passage) >= length or (words is not None and len(passage.split()) >= words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                if spans:
                    data, at, kept = text.encode(), 0, []
                    removed = [(b, e) for b, e in _removed(spans) if long_enough(data[b:e])]
                    for begin, end in [*removed, (len(data), len(data))]:
                        kept.append(data[at:begin].decode(errors="ignore"))
                        at = end
                    text = "".join(kept)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(texts, pa.string())], names=["row", "text"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").cast("long").alias("row_id"), "text")
    found = _with_spans(rows, least)
    rest = found.select("row", "text", "spans").mapInArrow(cut, found.select("row", "text").schema)
    rest = rest.withColumn("row", F.col("row").withField("text", F.col("text")))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("row", F.col("row").withField("n_chars", F.length("text").cast("long")))
    return rest.select("row.*")
