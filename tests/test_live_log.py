"""A live keyed log writes each record once, at a position that a repeated micro-batch gives it again."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from eventweave.jobs import streams
from eventweave.operators.project import rekey
from eventweave.plans import telemetry as T
from eventweave.schemas import LOG_SCHEMA
from eventweave.session import new_folder
from eventweave.sources.log import read_log

BASE = dt.datetime(2024, 3, 1)


def _starts(spark, path, number):
    """Made-up process starts, half of them on one host, some landed twice."""
    rows = [
        (None, json.dumps({"computer_name": "busy" if i % 2 else f"h{i}", "pid": str(i), "path": None}).encode(), "ingress", 0, 100 * number + i, BASE + dt.timedelta(seconds=7 * i))
        for i in range(40)
    ]
    spark.createDataFrame(rows + rows[:5], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_live_json_log_survives_a_restart(spark):
    path, store = new_folder(spark, "log"), new_folder(spark, "store")
    for number in range(2):
        _starts(spark, path, number)
        streams.json_sink(spark, {"ingress_topic": path}, store, partitions=3)
    log = streams.json_sink(spark, {"ingress_topic": path}, store, partitions=3)
    positions = log.select("partition", "offset").collect()
    assert len(set(positions)) == len(positions) == 90
    for partition, offsets in log.groupBy("partition").agg(F.sort_array(F.collect_list("offset"))).collect():
        assert offsets == list(range(len(offsets))), partition
    assert log.select("key", "partition").distinct().count() == log.select("key").distinct().count()
    source = rekey(T.procstarts(read_log(spark, path)), T.HOST).drop("_partition", "_offset")
    assert Counter(map(tuple, T.procstarts(log).select(*source.columns).collect())) == Counter(map(tuple, source.collect()))
