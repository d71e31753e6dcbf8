"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordertally.llm import packing, token_files
from ordertally.llm.packing import best_fit, pack_documents
from ordertally.llm.token_counts import count_tokens
from ordertally.llm.token_files import PerfectHash, read_documents, token_file_contents, write_token_files
from ordertally.llm.tokenization import PieceTable, read_tokenizer
from tests.llm.conftest import ODD_TEXTS


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(_path(name)).encode(text or "", add_special_tokens=False).ids


@lru_cache
def _ids_of(name: str):
    tokenizer = Tokenizer.from_file(_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_are_those_of_the_library(odd_documents, no_documents):
    rows = {r.doc_id: r for r in count_tokens(odd_documents, _path("byte_bpe_50k.json"), limit=50).collect()}
    for doc, text in enumerate(ODD_TEXTS):
        expected = len(_ids("byte_bpe_50k.json", text))
        assert (rows[doc].n_bytes, rows[doc].n_tokens) == (len((text or "").encode()), expected)
        assert rows[doc].over_limit == (expected > 50)
    assert count_tokens(no_documents, _path("byte_bpe_50k.json")).count() == 0


def test_token_files_give_back_every_id(spark, odd_documents, no_documents, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_FILE", 20_000)
    # Two documents without an id, and an id that three texts share.
    more = [(None, "no id"), (None, None), (8, "other text"), (8, "third")]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    path = f"{scratch}/ids"
    width = write_token_files(docs, path, _path("byte_bpe_50k.json"), end_id=2)
    rows = token_file_contents(spark, path, width).orderBy("start").collect()
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id is None for r in rows] == [True] * 2 + [False] * (len(rows) - 2)
    assert [r.doc_id for r in rows[2:]] == sorted(r.doc_id for r in rows[2:])
    every = [(r.doc_id, [*_ids("byte_bpe_50k.json", r.text), 2]) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter((d, len(i), _crc(i)) for d, i in every)

    opened = []
    files = token_files._files
    monkeypatch.setattr(token_files, "_files", lambda spark, paths: opened.extend(paths) or files(spark, paths))
    found = read_documents(spark, path, width, [8, 77])
    assert {k: sorted(v) for k, v in found.items()} == {8: sorted(ids for doc, ids in every if doc == 8)}
    assert 1 <= len(opened) < token_files.file_summaries(spark, path).count()
    opened.clear()
    assert read_documents(spark, path, width, [3]) == {3: [ids for doc, ids in every if doc == 3]} and len(opened) == 1

    width = write_token_files(no_documents, f"{scratch}/none", _path("byte_bpe_50k.json"), end_id=2)
    assert token_file_contents(spark, f"{scratch}/none", width).count() == 0
    assert read_documents(spark, f"{scratch}/none", width, [1]) == {}


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).choice(10 ** 12, 5000, replace=False) - 10 ** 11
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(5000))


def test_packing_places_every_piece_without_gaps(odd_documents, no_documents):
    capacity = 256
    packed = pack_documents(odd_documents.repartition(5), _path("word_bpe_49k.json"), end_id=1, capacity=capacity)
    rows = packed.collect()
    expected = []
    for doc, text in enumerate([*ODD_TEXTS, ODD_TEXTS[-1]]):
        ids = [*_ids("word_bpe_49k.json", text), 1]
        expected += [(min(doc, len(ODD_TEXTS) - 1), k, at, ids[at:at + capacity])
                     for k, at in enumerate(range(0, len(ids), capacity))]
    assert sorted((r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted(expected)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        filled = 0
        for offset, length in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= capacity
    # Partly filled sequences of different tasks were merged.
    assert len(sequences) <= sum(r.length for r in rows) / capacity + 3
    assert pack_documents(no_documents, _path("word_bpe_49k.json"), end_id=1).count() == 0


def test_batches_of_one_task_are_merged(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 3)
    docs = spark.createDataFrame([(i, "one two three " * (i % 5)) for i in range(60)], "doc_id long, text string")
    rows = pack_documents(docs.coalesce(1), _path("word_bpe_49k.json"), end_id=1, capacity=64).collect()
    assert len({r.sequence_id for r in rows}) <= sum(r.length for r in rows) / 64 + 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_pieces_give_the_ids_of_whole_texts(name):
    rng = random.Random(11)
    table = PieceTable(read_tokenizer(_path(name)), list)
    parts = ["İ", "TÜRKİ", "I", "ß", "é", "abc", "ΑΣ", "!", "?!", ".", ",", "&", "'s", " ", "\n", "7"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert sum(table.values_of(text), []) == _ids_of(name)(text), text


@pytest.mark.parametrize("lengths", [[], [10], [4, 4, 3, 3, 6], [1] * 25])
def test_best_fit_never_overfills(lengths):
    bins, offsets, filled = best_fit(np.array(lengths, np.int64), 10)
    assert all(f <= 10 for f in filled) and len(filled) == -(-sum(lengths) // 10)
