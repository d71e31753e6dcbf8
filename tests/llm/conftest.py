"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

# Columns that documents may bring along and whose names the operators use too.
CLASHING = ["size", "taken", "row", "n_words", "spans", "node", "key", "kept"]


def made_up_text(seed: int, words: int) -> str:
    """Text of invented words, the same for the same seed."""
    rng = random.Random(seed)
    syllables = ["an", "the", "ri", "no", "ble", "st", "é", "ou", "ing", "ca"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "  two  spaces\n\n and  lines \n", "x" * 5000, "éè " * 400,
             "don't <|endoftext|> it's", "\x1c!\x00a b", made_up_text(1, 9000), made_up_text(2, 40), made_up_text(2, 40)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULL, empty, blank and very long texts, equal texts and a repeated row, with
    NULLs in every column and columns of clashing names."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"src{i % 2}", i, *[i] * len(CLASHING))
            for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[-1])
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, "
              + ", ".join(f"{name} int" for name in CLASHING))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
