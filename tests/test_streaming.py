"""Streams equal their batch forms over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from eventweave.jobs import streams
from eventweave.plans import processes as PR
from eventweave.schemas import LOG_SCHEMA
from eventweave.session import new_folder
from eventweave.sinks.keyed_table import KeyedTable
from eventweave.streaming.runner import  append_end_markers

BASE = dt.datetime(2024, 3, 1)


def _rec(minutes, payload, offset, partition=0):
    value = None if payload is None else json.dumps(payload).encode()
    return (None, value, "t", partition, offset, BASE + dt.timedelta(minutes=minutes))


# Made-up events and host versions; versions arrive late within the lateness,
# one host has no version, and a NULL host name is present.
EVENTS = [
    [_rec(10, {"timestamp": "1", "hostname": "h1", "process_name": "a.exe", "process_pid": "1"}, 0),
     _rec(20, {"timestamp": "2", "hostname": "h2", "process_name": "b.exe", "process_pid": "2"}, 1)],
    [_rec(30, {"timestamp": "3", "hostname": "h1", "process_name": "c.dll", "process_pid": "x"}, 2),
     _rec(25, {"timestamp": "4", "hostname": None, "process_name": "d", "process_pid": "4"}, 3)],
    [_rec(300, {"timestamp": "5", "hostname": "h1", "process_name": "e.sys", "process_pid": " 5"}, 4),
     _rec(301, {"timestamp": "6", "hostname": "h3", "process_name": "f.exe", "process_pid": "6"}, 5)],
]
VERSIONS = [
    [_rec(5, {"hostname": "h1", "user": "u1", "ip": "10.0.0.1"}, 0)],
    [_rec(15, {"HOSTNAME": "h2", "user": "u2", "ip": "10.0.0.2"}, 1),
     _rec(25, {"hostname": "h1", "user": "u1b", "ip": "10.0.0.9"}, 2)],
    [_rec(299, {"hostname": "h1", "user": None, "ip": "10.0.0.3"}, 3), _rec(1, None, 4)],
]


def _folder(spark, batches, topic):
    path = new_folder(spark, "log")
    for rows in batches:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    append_end_markers(spark, path, topic)
    return path


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_live_lookup_equals_batch(spark):
    paths = {"ingress_topic": _folder(spark, EVENTS, "ingress"), "hostinfo_topic": _folder(spark, VERSIONS, "host_info")}
    live = streams.enriched_process_stream(spark, paths)
    batch = PR.enriched_process(
        spark.read.schema(LOG_SCHEMA).parquet(paths["ingress_topic"]),
        spark.read.schema(LOG_SCHEMA).parquet(paths["hostinfo_topic"]),
    )
    assert _bag(live) == _bag(batch)
    users = {r["process_name"]: r["user"] for r in live.collect()}
    assert users == {"a.exe": "u1", "b.exe": "u2", "c.dll": "u1b", "e.sys": None}


def test_stateless_stream_equals_batch(spark):
    paths = {"ingress_topic": _folder(spark, EVENTS, "ingress")}
    live = streams.process_events_stream(spark, paths)
    batch = PR.process_events(spark.read.schema(LOG_SCHEMA).parquet(paths["ingress_topic"]))
    assert _bag(live) == _bag(batch)


def test_restart_resumes_payment_table(spark):
    rows = [
        [_rec(1, {"transaction": "sale", "amount": "$1.00", "timestamp": "t1"}, 0)],
        [_rec(2, {"transaction": "sale", "amount": "$1.00", "timestamp": "t1"}, 1),
         _rec(3, {"transaction": "refund", "amount": "€2", "timestamp": "t2"}, 2)],
        [_rec(4, {"transaction": None, "amount": "$3", "timestamp": "t3"}, 3)],
    ]
    paths = {"ingress_topic": _folder(spark, rows, "ingress")}
    target = KeyedTable(spark, new_folder(spark, "pay"), ["tx_type", "tx_amount", "tx_timestamp"])
    checkpoint = streams.payments_to_table_live(spark, paths, target, stop_after_batches=1)
    streams.payments_to_table_live(spark, paths, target, checkpoint=checkpoint)
    streams.payments_to_table_live(spark, paths, target, checkpoint=checkpoint)
    got = sorted((r["tx_type"], str(r["tx_amount"]), r["tx_timestamp"]) for r in target.read().collect())
    assert got == [("refund", "2.00", "t2"), ("sale", "1.00", "t1")]
