"""Avro streams whose writers add fields while in use, on made-up rows and on the enriched module loads."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventweave.jobs import storage, telemetry


def _bag(rows):
    return Counter(map(tuple, rows.collect()))


def test_upgraded_stream_holds_all_enriched_loads(spark, small):
    rows = storage.avro_stream_upgrade(spark, small)
    narrow = telemetry.modload_enriched(spark, small)
    added = ["ts_modload", "ts_procstart_parent", "parent_md5", "parent_process_guid", "agent_id"]
    assert rows.columns == narrow.columns + added
    assert _bag(rows.select(*narrow.columns)) == _bag(narrow)
    late = rows.where(F.col("ts_modload").isNotNull() | F.col("agent_id").isNotNull())
    assert 0 < late.count() < rows.count()
    wide = telemetry.modload_enriched_wide(spark, small)
    same = ["mod_md5", "mod_path", "command_line", *added]
    assert not _bag(late.select(*same)) - _bag(wide.select(*same))
