"""Intermediate tables: what is left on disk besides them."""

from __future__ import annotations

from marketlens.llm.storage import CLEANUP, stored


def test_stored_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    before, setting = disk.getAllBlocks().size(), spark.conf.get(CLEANUP)
    rows = stored(spark.range(1000).repartition(4, "id"), "rows")
    assert disk.getAllBlocks().size() <= before
    assert rows.count() == 1000 and spark.conf.get(CLEANUP) == setting
