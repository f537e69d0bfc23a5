"""What the writing jobs store, against the Python model."""

from __future__ import annotations

import base64
from collections import Counter

import model
import pyarrow.parquet as pq
import pytest

from eventweave.jobs import processes, storage
from eventweave.schemas import PROCSTART
from eventweave.session import new_folder
from eventweave.sources.decode import decode


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _bag(rows):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows)


def test_rekeyed_events_are_stored_by_host(spark, folder):
    want = [(r["hostname"], r["hostname"], r["process_name"], r["_rowkey"], r["_partition"], r["_offset"])
            for r in model.decode_log(model.read_log(folder, "ingress_topic"), model.PROCESS) if r["timestamp"] is not None]
    assert _bag(processes.rekey_job(spark, folder).collect()) == _bag(want)


def test_json_log_decodes_to_the_same_starts(spark, folder):
    names = [f.name for f in PROCSTART.fields]
    want = [tuple(r[c] for c in names) for r in model.decode_log(model.read_log(folder, "ingress_topic"), model.PROCSTART)
            if r["computer_name"] is not None]
    records = storage.json_sink(spark, folder)
    assert _bag(decode(records, PROCSTART).select(*names).collect()) == _bag(want)
    assert records.select("key", "partition").distinct().count() == records.select("key").distinct().count()


def test_rejects_are_appended_to_their_table(spark, small):
    store = new_folder(spark, "rejects")
    once = storage.processing_log(spark, small, store).count()
    assert once > 0 and storage.processing_log(spark, small, store).count() == 2 * once


def _payloads(folder, routing_key=None):
    for m in pq.read_table(f"{folder}/queue_messages.parquet").to_pylist():
        if m["payload"] is not None and routing_key in (None, m["routing_key"]):
            yield base64.b64decode(m["payload"]) if m["payload_encoding"] == "base64" else m["payload"].encode()


def test_payments_from_queue(spark, small):
    want = set()
    for payload in _payloads(small):
        d = model.decode_value(payload, model.TRANSACTION)
        if d and d["timestamp"] is not None and d["transaction"] is not None and d["amount"]:
            amount = model.to_money(d["amount"][1:])
            if amount is not None:
                want.add((d["transaction"], amount, d["timestamp"]))
    got = storage.payments_end_to_end(spark, small).select("tx_type", "tx_amount", "tx_timestamp").collect()
    assert Counter(map(tuple, got)) == Counter(want)
