"""Working tables."""

from __future__ import annotations

import os

from ordertally.llm.tables import materialise, remove_tables, written_tables


def test_only_tables_of_this_process_are_removed(spark, scratch):
    before = len(written_tables())
    kept, gone = (materialise(spark.range(3), name) for name in ("kept", "gone"))
    spark.range(3).write.parquet(f"{scratch}/other")
    remove_tables(spark, [*written_tables()[before + 1:], f"{scratch}/other"])
    assert kept.count() == 3 and spark.read.parquet(f"{scratch}/other").count() == 3
    assert len(written_tables()) == before + 1
    assert not any(os.path.exists(path.removeprefix("file:").split("://")[-1]) for path in gone.inputFiles())
