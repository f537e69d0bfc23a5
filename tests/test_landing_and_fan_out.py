"""Landing, fan-out and live table loads on the stored tables against plain forms."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import model
import pyarrow.parquet as pq
import pytest

from eventweave.jobs import storage, streams, telemetry
from eventweave.jobs.inputs import INGRESS, MODLOAD, OSINFO
from eventweave.plans import telemetry as T
from eventweave.schemas import LOG_SCHEMA, SERVING_KEY
from eventweave.session import new_folder
from eventweave.sinks.keyed_table import KeyedTable
from eventweave.sources.log import read_log
from eventweave.streaming.runner import append_end_markers


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _bag(rows):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in rows)


@pytest.fixture(scope="module")
def replay(spark, small):
    """The three logs of the telemetry flow as folders that two runs of a live job see growing."""
    paths = {}
    for name in (INGRESS, MODLOAD, OSINFO):
        paths[name] = new_folder(spark, name)
        read_log(spark, f"{small}/{name}.parquet").coalesce(1).write.parquet(paths[name])
        append_end_markers(spark, paths[name], name)
    return paths


def test_three_streams_share_one_topic(spark, small, replay):
    found = _bag(streams.topic_fan_out(spark, replay).collect())
    log = model.read_log(small, "ingress_topic")
    want = Counter()
    for name, schema, field in (("procstart", model.PROCSTART, "computer_name"), ("transaction", model.TRANSACTION, "timestamp"), ("process", model.PROCESS, "timestamp")):
        want += Counter((name, row["_partition"], row["_offset"]) for row in model.decode_log(log, schema) if row[field] is not None)
    assert found == want


def test_serving_table_keeps_stored_rows_and_adds_the_first_new_one(spark, folder):
    """The table after the load is the stored one, then the first pair of each new key."""
    stored = spark.read.parquet(f"{folder}/modload_store.parquet")
    target = KeyedTable(spark, new_folder(spark, "serving"), SERVING_KEY)
    target.create_from(stored)
    columns = storage.modload_to_table(spark, folder, target).columns
    want = {tuple(row[c] for c in SERVING_KEY): tuple(row[c] for c in columns) for row in stored.collect()}
    pairs = storage.serving_rows(spark, folder).collect()
    for row in sorted(pairs, key=lambda row: tuple(row[c] for c in storage.PAIR_ORDER)):
        key = tuple(row[c] for c in SERVING_KEY)
        if None not in key:
            want.setdefault(key, tuple(row[c] for c in columns))
    found = target.read().select(*columns).collect()
    assert len(found) == len(want) > stored.count() and {tuple(row) for row in found} == set(want.values())


def test_upsert_replaces_stored_rows_by_the_newest(spark, small):
    stored = spark.read.parquet(f"{small}/modload_store.parquet")
    target = KeyedTable(spark, new_folder(spark, "serving"), SERVING_KEY, "update")
    target.create_from(stored)
    columns = storage.modload_upsert(spark, small, target).columns
    want = {tuple(row[c] for c in SERVING_KEY): tuple(row[c] for c in columns) for row in stored.collect()}
    for row in sorted(storage.serving_rows(spark, small).collect(), key=lambda row: tuple(row[c] for c in storage.PAIR_ORDER)):
        key = tuple(row[c] for c in SERVING_KEY)
        if None not in key:
            want[key] = tuple(row[c] for c in columns)
    assert {tuple(row) for row in target.read().select(*columns).collect()} == set(want.values())


def test_snapshot_lookup_takes_facts_as_they_are_now(spark, folder):
    newest = {}
    for row in sorted(model.decode_log(model.read_log(folder, "osinfo_topic"), model.OSINFO), key=lambda row: row["_order"]):
        if row["computer_name"] is not None:
            newest[row["computer_name"]] = row
    want = Counter()
    for row in model.decode_log(model.read_log(folder, "ingress_topic"), model.PROCSTART):
        facts = newest.get(row["computer_name"])
        if facts:
            want[(row["computer_name"], row["process_guid"], row["pid"], facts["ip_address"], facts["caption"], facts["version"])] += 1
    found = telemetry.snapshot_lookup_join(spark, folder)
    assert _bag(found.select("p_computer_name", "process_guid", "pid", "ip_address", "caption", "version").collect()) == want


def test_envelopes_are_unwrapped(spark, folder):
    import base64

    want = Counter()
    for row in pq.read_table(f"{folder}/queue_messages.parquet").to_pylist():
        if row["payload"] is not None:
            text = base64.b64decode(row["payload"]).decode() if row["payload_encoding"] == "base64" else row["payload"]
            fields = model.parse_object(text.encode())
            want[(row["routing_key"], text, fields is not None, None if fields is None else len({name for name, _ in fields}))] += 1
    assert _bag(storage.envelope_unwrap(spark, folder).collect()) == want


def test_known_pair_of_the_sample_records(spark):
    """One process start, module load and host record, made up, give one row with all fourteen values."""
    import json

    at = dt.datetime(2020, 3, 1)
    payloads = {
        INGRESS: {"computer_name": "WIN-1", "process_guid": "g", "md5": "P", "path": "c:\\\\a.exe", "pid": 7, "timestamp": 1446753000, "username": "SYSTEM", "parent_path": "c:\\\\p.exe", "command_line": "a -x"},
        MODLOAD: {"computer_name": "WIN-1", "process_guid": "g", "md5": "M", "path": "c:\\\\m.dll", "timestamp": 1446753001},
        OSINFO: {"computer_name": "WIN-1", "ip_address": "10.0.0.5", "Caption": "Windows 10", "Version": "10.0"},
    }
    logs = [spark.createDataFrame([(None, json.dumps(payloads[name]).encode(), name, 0, 0, at)], LOG_SCHEMA) for name in (INGRESS, MODLOAD, OSINFO)]
    assert [tuple(row) for row in T.modload_enriched(*logs).collect()] == [
        ("a -x", "WIN-1", "P", "c:\\\\a.exe", 7, "g", 1446753000, "SYSTEM", "c:\\\\p.exe", "10.0.0.5", "Windows 10", "10.0", "M", "c:\\\\m.dll")
    ]
