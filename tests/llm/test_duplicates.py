"""Near duplicates and repeated passages against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ordertally.llm import near_duplicates as module
from ordertally.llm import repeated_passages
from ordertally.llm.graph import connected_components
from ordertally.llm.near_duplicates import keep_one_of_each, near_duplicates
from ordertally.llm.repeated_passages import LENGTH, drop_repeats, longest_shared, without_repeats
from tests.llm.conftest import ODD_TEXTS, made_up_text

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
UPPER = str.maketrans(CAPITALS.lower(), CAPITALS)


def _shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(CAPITALS, CAPITALS.lower())))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts: list[str | None], threshold: int) -> list[int]:
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                one, other = sorted((group[a], group[b]))
                group = [one if g == other else g for g in group]
    return group


def test_components_reach_the_smallest_node(spark):
    chain = [(i + 1, i) for i in range(20)] + [(40, 41), (41, 42), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(21), 0), 40: 40, 41: 40, 42: 40}


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(3), []
    for base in range(12):
        words = made_up_text(base, 120).split()
        for copy in range(8):
            changed = words.copy()
            for _ in range(copy // 2):
                changed[rng.randrange(len(changed))] = f"other{rng.random()}"
            texts.append(" ".join(changed).translate(UPPER) if copy == 1 else " ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for threshold in (80, 85):
        rows = near_duplicates(docs, threshold).orderBy("doc_id").collect()
        assert [r.component_id for r in rows] == _groups(texts, threshold)


@pytest.mark.parametrize("stretch", [1024, 16])
def test_a_weak_link_joins_two_dense_groups(spark, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH", stretch)
    one = made_up_text(1, 400).split()
    # The other group differs in a passage of 28 words: 368 of 432 shingles in common.
    other = one[:100] + made_up_text(2, 28).split() + one[128:]
    texts = [" ".join(words[:at] + [f"w{at}"] + words[at + 1:]) if at else " ".join(words)
             for words in (one, other) for at in [0, *range(300, 390, 2)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.component_id for r in near_duplicates(docs, 85).orderBy("doc_id").collect()]
    assert found == _groups(texts, 85) == [0] * len(texts)
    apart = [r.component_id for r in near_duplicates(docs, 86).orderBy("doc_id").collect()]
    assert apart == _groups(texts, 86) and len(set(apart)) == 2


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = {r.doc_id: r for r in near_duplicates(odd_documents).collect()}
    assert [rows[i].n_shingles for i in range(len(ODD_TEXTS))] == [len(_shingles(t)) for t in ODD_TEXTS]
    assert [rows[i].component_id for i in range(len(ODD_TEXTS))] == [*range(len(ODD_TEXTS) - 1), len(ODD_TEXTS) - 2]
    left = keep_one_of_each(odd_documents)
    assert left.columns == odd_documents.columns and left.count() == len(ODD_TEXTS) - 1
    assert near_duplicates(no_documents).count() == 0


def test_a_repeated_row_keeps_its_text(spark):
    text = made_up_text(4, 200)
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "b"), (3, made_up_text(5, 200), "c"),
            (3, made_up_text(6, 200), "d"), (4, "", "e"), (4, "", "e"), (5, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = keep_one_of_each(docs)
    assert sorted(map(tuple, left.collect())) == sorted({*rows} - {rows[2]})
    assert sorted(map(tuple, drop_repeats(left.where("doc_id < 3")).collect())) == rows[:1]


def _without_repeats(texts: list[str | None]) -> list[tuple[int, int, int, str, str]]:
    data = [(t or "").encode() for t in texts]
    starts = defaultdict(list)
    for i, text in enumerate(data):
        for p in range(len(text) - LENGTH + 1):
            starts[text[p:p + LENGTH]].append((i, p))
    covered = [bytearray(len(text)) for text in data]
    for places in starts.values():
        if len(places) > 1:
            for i, p in places:
                covered[i][p:p + LENGTH] = b"x" * LENGTH
    kept = [bytes(b for b, gone in zip(t, c) if not gone) for t, c in zip(data, covered)]
    return [(len(t), c.count(b"x"), len(c.replace(b"\0", b" ").split()), hashlib.sha256(k).hexdigest(), k.decode())
            for t, c, k in zip(data, covered, kept)]


@pytest.mark.parametrize("together", [repeated_passages.SORTED_TOGETHER, 5, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", together)
    rng = random.Random(5)

    def noise(length: int) -> str:
        return "".join(rng.choices("ab ", k=length))

    passages = [noise(rng.randint(390, 800)) for _ in range(8)]
    texts = [None, "", "é" * 500, "!" * 1500, "xy" * 700]
    for _ in range(80):
        parts = [p[rng.randint(0, 40):len(p) - rng.randint(0, 40)] + noise(3) for p in rng.choices(passages, k=3)]
        texts.append(noise(rng.randint(0, 50)) + "".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r)[1:] for r in without_repeats(docs).orderBy("doc_id").collect()] == _without_repeats(texts)


def test_repeated_passages_of_odd_rows(odd_documents, no_documents):
    rows = without_repeats(odd_documents.dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == _without_repeats(ODD_TEXTS)
    left = drop_repeats(odd_documents)
    assert left.columns == odd_documents.columns and left.count() == len(ODD_TEXTS) + 1
    assert left.where("doc_id = 6").first().text == ""                 # one letter, 5000 times
    assert without_repeats(no_documents).count() == 0


def test_short_passages_go_by_their_words(spark):
    passage, fewer = " ".join("abcdefghijklmnopq" * 3), made_up_text(7, 40)
    texts = [f"{made_up_text(i, 30)} | {part} | {made_up_text(i + 50, 30)}"
             for i, part in enumerate([passage, passage, fewer, fewer])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.text for r in drop_repeats(docs, words=51).orderBy("doc_id").collect()]
    assert not any(passage in text for text in left) and left[2:] == texts[2:]
    assert [r.text for r in drop_repeats(docs).orderBy("doc_id").collect()] == texts


def test_suffixes_share_what_a_sorted_list_says():
    rng = random.Random(9)
    suffixes = [bytes(rng.choices(b"ab", k=rng.randint(0, 90))) for _ in range(60)] + [b"a" * 80, b"a" * 90, b"a" * 90]

    def shared(a: bytes, b: bytes) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    found = longest_shared(suffixes, least=40)
    for i, suffix in enumerate(suffixes):
        longest = max(shared(suffix, other) for j, other in enumerate(suffixes) if j != i)
        assert found.get(i, 0) == (longest if longest >= 40 else 0)
