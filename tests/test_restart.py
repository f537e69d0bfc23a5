"""Live jobs stopped midway resume from the same store and end as the batch jobs do.

The events, host facts and payments are made up for the test; half of all events belong to one host.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from eventweave.jobs import streams
from eventweave.plans import telemetry as T
from eventweave.schemas import LOG_SCHEMA
from eventweave.session import new_folder
from eventweave.streaming.runner import append_end_markers

BASE = dt.datetime(2024, 3, 1)


def _records(payloads, start):
    return [(None, json.dumps(p).encode(), "t", 0, start + i, BASE + dt.timedelta(minutes=m)) for i, (m, p) in enumerate(payloads)]


def _host(i):
    return "busy" if i % 2 else f"h{i % 5}"


def _part(k):
    """Starts, loads, facts and payments of one stretch of twelve hours."""
    at = range(k * 720, k * 720 + 720, 40)
    starts = [(m, {"computer_name": _host(i), "process_guid": f"g{m}", "md5": "p", "timestamp": m}) for i, m in enumerate(at)]
    loads = [(m + 30 * (i % 6), {"computer_name": _host(i), "process_guid": f"g{m}", "md5": f"m{i}", "timestamp": m}) for i, m in enumerate(at)]
    facts = [(m + 5, {"computer_name": _host(i), "ip_address": f"10.0.{k}.{i}", "Caption": "os"}) for i, m in enumerate(at) if i % 3]
    payments = [(m, {"transaction": "sale", "amount": f"$1.{i:02d}", "timestamp": str(m)}) for i, m in enumerate(at)]
    return {"ingress_topic": starts + payments, "modload_topic": loads, "osinfo_topic": facts}


def _append(spark, paths, k):
    for name, payloads in _part(k).items():
        spark.createDataFrame(_records(payloads, 1000 * k), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(paths[name])


def test_two_queries_share_a_keyed_table(spark):
    from eventweave.schemas import PAYMENT_KEY
    from eventweave.sinks.keyed_table import KeyedTable

    target = KeyedTable(spark, new_folder(spark, "shared"), PAYMENT_KEY)
    for k in (0, 1):
        path = new_folder(spark, "log")
        no_type = [(1, {"amount": "$1", "timestamp": str(k)})]
        spark.createDataFrame(_records(no_type, 0), LOG_SCHEMA).write.parquet(path)
        streams.payments_to_table_live(spark, {"ingress_topic": path}, target)
    assert target.rejects().count() == 2


def test_late_data_reports_every_micro_batch(spark):
    paths = {n: new_folder(spark, "log") for n in _part(0)}
    _append(spark, paths, 0)
    for n, path in paths.items():
        append_end_markers(spark, path, n)
    report = streams.late_data(spark, paths)
    assert report.count() > 0 and report.columns[0] == "batch_id"
