"""Jobs that keep state by key, with timers, on made-up messages in various batches."""

from __future__ import annotations

import json
import random

import pytest
from ordertally.sources.messages import replay_source
from ordertally.streaming.job import  start_minute_files
from tests.replays import add_batches, order


def cut(rng, rows, parts):
    """Rows in up to ``parts`` batches, in order."""
    ends = sorted(rng.sample(range(1, len(rows)), parts - 1))
    return [rows[a:b] for a, b in zip([0, *ends], [*ends, len(rows)])]


def test_minute_files_keep_their_state_on_disk(spark, scratch):
    add_batches(f"{scratch}/in", [[(0, order(7))]])
    query = start_minute_files(spark, replay_source(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/checkpoint",
                               available_now=True, state_partitions=2)
    query.awaitTermination()
    assert all(any(m.startswith("rocksdb") for m in o["customMetrics"]) for o in query.lastProgress["stateOperators"])
