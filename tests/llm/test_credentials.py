"""Secrets against Python's own patterns, and the parts that belong to them."""

from __future__ import annotations

import random
import re

from ordertally.llm.credentials import REACH, find_secrets

# What counts by itself, said another way.
ALONE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24)}
# Pieces of made-up texts. None is a real credential.
PIECES = ["token", "Secret", "API_KEY", "apikey", "=", ":", " ", '"', "'", "abc", "a1b2c3", "AKIA", "AKIA" + "Q7" * 9, "0f" * 12,
          "0f" * 11, "😀", "é", "\n", "==", "passwd"]
RANDOM_WORD = "Zx9Kq2LmPq7RtYu3Vw"


def spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(rows).collect()}


def test_base_spans_are_those_of_the_patterns(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(3000)]
    found = spans(spark, texts)
    for i, text in enumerate(texts):
        wanted = sorted((m.start(), k, m.end()) for k, (pattern, least) in enumerate(ALONE.values())
                        for m in re.finditer(pattern, text) if len(m[1]) >= least)
        assert [s for s in found[i] if s[2] in ALONE] == [(a, b, list(ALONE)[k]) for a, k, b in wanted], text


def test_weak_parts_count_only_together(spark):
    user, url = "user: admin01", "https://db.example.com/x"
    texts = [user, RANDOM_WORD, url, f"{user} {url}", f"{user} {RANDOM_WORD}", f"{url} {user} {RANDOM_WORD}",
             f"{user} {'.' * (REACH - 2)} {RANDOM_WORD}", f"{user} {'.' * (REACH - 1)} {RANDOM_WORD}",
             f'{user} token="{RANDOM_WORD}"', f"user={RANDOM_WORD}"]
    kinds = [[s[2] for s in found] for _, found in sorted(spans(spark, texts).items())]
    assert kinds == [[], [], [], [], ["identifier", "secret"], ["endpoint", "identifier", "secret"],
                     ["identifier", "secret"], [], ["identifier", "assign"], []]


def test_odd_documents(odd_documents, no_documents):
    found = find_secrets(odd_documents).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in odd_documents.collect())
    assert not any(r.spans for r in found)
    assert find_secrets(no_documents).collect() == []
