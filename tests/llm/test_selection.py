"""Quality rules, source mixing, URL templates, languages and nearest vectors."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordertally.llm.languages import fit_languages, held_out, identify_languages
from ordertally.llm.mixing import mixed_documents, mixture, source_targets
from ordertally.llm.nearest_vectors import nearest_vectors
from ordertally.llm.quality_rules import fit_quality_rules, judge, keep_good_documents
from ordertally.llm.tables import read_table
from ordertally.llm.url_templates import BANDS, judge_urls
from tests.llm.conftest import ODD_TEXTS, made_up_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, repeated, lines, seen = WORD.findall(text), set(), 0, set()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    for i in range(len(words) - 4):
        if windows[tuple(words[i:i + 5])] > 1:
            repeated.update(range(i, i + 5))
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_text_statistics_equal_plain_counting(odd_documents, no_documents):
    rows = judge(odd_documents, []).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()
    for row in rows:
        expected = _statistics(ODD_TEXTS[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.kept == (expected[0] >= 10 and 100 * expected[4] <= 20 * expected[0])
    assert judge(no_documents, []).count() == 0


def test_quality_rules_find_what_sets_bad_texts_apart(spark):
    # Made up: bad texts carry signs behind their words.
    texts = [(i, " ".join(w + "#$" * (i % 4 == 0) for w in made_up_text(i, 60).split())) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 <> 0 as int) as quality")
    rules = fit_quality_rules(docs.where("doc_id < 150"), labels)
    assert rules
    kept = {r.doc_id for r in keep_good_documents(docs, labels.where("doc_id < 150")).collect()}
    assert kept == {i for i in range(200) if i % 4}
    assert fit_quality_rules(docs, labels.limit(0)) == []


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 90, "d": 0}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    targets, left, open_ = {}, sum(sizes.values()), set(sizes)
    while over := [s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 3 * sizes[s]]:
        for source in over:
            targets[source] = 3 * sizes[source]
            open_.remove(source)
        left = sum(sizes.values()) - sum(targets.values())
    targets |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert {r.source: round(r.target, 6) for r in rows} == {s: round(t, 6) for s, t in targets.items()}


def test_mixture_meets_the_targets_to_the_word(spark, odd_documents, no_documents):
    texts = [(i, made_up_text(i, i % 50), ["a", "b", None][i % 7 % 3], 0) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, n_chars long")
    rows = mixture(docs).join(docs, "doc_id").collect()
    taken = Counter()
    for row in rows:
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size == 3 * len(WORD.findall(row.text))
    assert all(abs(taken[row.source] - row.target) <= 0.5 for row in rows)
    mixed = mixed_documents(docs)
    words = Counter()
    for row in mixed.collect():
        words[row.source] += len(WORD.findall(row.text))
        assert row.n_chars == len(row.text)
    assert words == taken and mixed.columns == docs.columns
    assert mixture(odd_documents).count() == len(ODD_TEXTS) + 1
    assert mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixture(no_documents).count() == mixed_documents(no_documents).count() == 0


def test_url_rules_and_learned_templates(spark):
    rules = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("bad.org", "/spam/a", "block"))
    urls = [None, "no address", "http://A.NET", "http://a.net/", "x://b.example.net/en/1?u=/", "x://sexample.net/en/",
            "http://bad.org/news/1", *[f"http://bad.org/spam/a{i}" for i in range(30)], "http://bad.org/spam/b"]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, host int")
    rows = [tuple(r)[1:] for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert rows[:7] == [("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "", None, "allow"),
                        ("a.net", "/", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"),
                        ("sexample.net", "/en/", "net/", "block"), ("bad.org", "/news/1", None, "allow")]
    # The template /spam/* is blocked nearly everywhere, so the rest of it is too.
    assert rows[-1] == ("bad.org", "/spam/b", None, "block")
    assert judge_urls(pages.limit(0)).count() == 0


def templates_by_brute_force(paths):
    """The template of every path of one host: rare segments of each branch become wildcards."""
    def grow(branch, members, depth):
        ending = [m for m in members if len(m[1]) == depth]
        result = {path: branch for path, _ in ending}
        members = [m for m in members if len(m[1]) > depth]
        counts = Counter(segments[depth] for _, segments in members)
        groups = defaultdict(list)
        for path, segments in members:
            own = segments[depth]
            stays = own == "" and len(members) > 1 or counts[own] >= max(2, 0.02 * len(members))
            groups[own if stays else "*"].append((path, segments))
        for own, inside in groups.items():
            result |= grow(f"{branch}/{own}", inside, depth + 1)
        return result
    return grow("", [(path, path.removeprefix("/").split("/")) for path in paths], 0)


def test_templates_learn_from_the_text_of_pages(spark):
    # Made-up pages: texts full of symbols stand for junk.
    good, junk = "<p>some plain words &amp; more</p>", "<p>buy### now$$$ cheap&amp;&amp;&amp;</p>"
    rng = random.Random(4)
    urls = [f"/{rng.choice('ab')}/{rng.choice('xy')}/{rng.randrange(10**6)}/{rng.choice(['print', 'spam', 'spam/now'])}"
            for _ in range(400)] + ["/" + "/".join("deep" for _ in range(6)), "/" + "/".join(map(str, range(300))), "", "/"]
    pages = [(i, f"http://h.org{u}", junk if "/x/" in u and "spam" in u and rng.random() < 0.97 else good)
             for i, u in enumerate(urls)]
    pages.append((len(pages), "http://h.org/a/x/0/spam", None))
    urls.append("/a/x/0/spam")
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), ()).collect()

    templates = templates_by_brute_force(urls)
    labels = defaultdict(lambda: [0, 0])
    for (_, _, html), url in zip(pages, urls):
        if html:
            labels[templates[url]][html == junk] += 1
    bands = defaultdict(lambda: [0, 0])
    band = {t: (bad + 1) * BANDS // (good + bad + 2) for t, (good, bad) in labels.items()}
    for t, (good, bad) in labels.items():
        bands[band[t]][0] += good
        bands[band[t]][1] += bad
    rejected = {b for b, (good, bad) in bands.items() if (bad + 1) / (good + bad + 2) >= 0.8}
    expected = {i: "block" if band.get(templates[u]) in rejected else "allow" for i, u in enumerate(urls)}
    assert {row.page_id: row.verdict for row in found} == expected
    assert expected[len(urls) - 1] == "block" and list(expected.values()).count("block") > 50


def test_languages_of_held_out_documents(spark, sf001, odd_documents, no_documents):
    docs = read_table(spark, sf001, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.where(held_out()), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in identify_languages(odd_documents, model).collect()}
    assert [odd[i] for i in range(3)] == ["und"] * 3 and odd[10] in model[0]
    assert identify_languages(no_documents, model).count() == 0


def test_nearest_vectors_reach_the_exact_ones(spark, sf001):
    vectors = read_table(spark, sf001, "embeddings")
    table = vectors.toPandas()
    points, ids = np.stack(table["embedding"]).astype(float), table["vec_id"].to_numpy()
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = points @ points[ids == query][0]
        scores[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -scores))[:10]]) & set(rows["vec_id"]))
    assert hits >= 0.9 * len(found) and found["query_id"].nunique() == (ids % 20 == 0).sum()


@pytest.mark.parametrize("size", [25_000, 75_000])
def test_nearest_vectors_of_large_tables(spark, scratch, size):
    points = np.random.default_rng(size).normal(size=(size, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1)[:, None]
    pq.write_table(pa.table({"vec_id": np.arange(size), "embedding": list(points)}), f"{scratch}/vectors.parquet")
    vectors = spark.read.parquet(f"{scratch}/vectors.parquet").repartition(8)
    found = nearest_vectors(vectors, vectors.where("vec_id < 200")).toPandas()
    scores = points[:200] @ points.T
    scores[np.arange(200), np.arange(200)] = -np.inf
    exact = np.argpartition(-scores, 20, axis=1)[:, :20]
    hits = sum(len(set(exact[query]) & set(rows["vec_id"])) for query, rows in found.groupby("query_id"))
    assert hits >= 0.9 * exact.size


def test_nearest_vectors_leave_out_what_is_no_vector(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [-1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(vectors, vectors.where("vec_id in (0, 3, 4)")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 8, -1.0)]
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_nearest_vectors_among_many_equal_ones(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 8))
    points[::3] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(3000, [1.0]), (3001, [2.0, 1.0]), (0, points[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 30 = 0"), 5).toPandas().sort_values(["query_id", "rank"])
    equal = found[found["query_id"] == 0]
    assert equal["vec_id"].tolist() == [3, 6, 9, 12, 15] or equal["score"].min() > points[0] @ points[0]
    scores = points[::30] @ points.T
    scores[np.arange(100), np.arange(0, 3000, 30)] = -np.inf
    best = -np.sort(-scores, axis=1)[:, :5]
    assert len(found) == 500 and not found.duplicated(["query_id", "vec_id"]).any()
    assert np.isclose(found["score"].to_numpy().reshape(100, 5), best).mean() >= 0.9
