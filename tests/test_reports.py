"""The reports on the stored tables against the Python model, and their laws."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import model
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventweave.jobs import reports, storage, telemetry
from eventweave.schemas import SERVING_KEY


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _plain(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else tuple(v) if isinstance(v, list) else v


def _bag(rows):
    return Counter(tuple(_plain(v) for v in r) for r in rows)


def _once(records):
    """Records with copies at one log position counted once."""
    return list({(r["_partition"], r["_offset"]): r for r in records}.values())


def _loads(folder):
    return _once(model.decode_log(model.read_log(folder, "modload_topic"), model.MODULELOAD))


def test_host_facts_history(spark, folder):
    versions = defaultdict(dict)
    for r in sorted(model.decode_log(model.read_log(folder, "osinfo_topic"), model.OSINFO), key=lambda r: r["_order"]):
        if r["computer_name"] is not None:
            versions[r["computer_name"]][r["_rowtime"]] = r
    want = []
    for by_time in versions.values():
        times = sorted(by_time)
        for t, end in zip(times, [*times[1:], None]):
            want.append(tuple(by_time[t][c] for c in model.OSINFO) + (t, end))
    assert _bag(reports.host_facts_history(spark, folder).collect()) == _bag(want)


def test_history_at_an_instant_is_the_table_as_of_it(spark, small):
    instant = F.lit("2024-03-15 00:00:00").cast("timestamp")
    history = reports.host_facts_history(spark, small)
    current = history.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))
    assert _bag(current.drop("valid_to").collect()) == _bag(telemetry.host_facts_as_of(spark, small).collect())


def test_module_prevalence(spark, folder):
    by_module = defaultdict(list)
    for r in _loads(folder):
        if r["computer_name"] is not None and r["md5"] is not None:
            by_module[r["md5"].upper()].append(r)
    want = []
    for md5, rows in by_module.items():
        first = min(rows, key=lambda r: r["_order"])
        processes = {(r["computer_name"], r["process_guid"]) for r in rows if r["process_guid"] is not None}
        times = [r["_rowtime"] for r in rows]
        want.append((md5, len({r["computer_name"] for r in rows}), len(processes), len(rows), min(times), max(times),
                     first["computer_name"], first["path"]))
    assert _bag(reports.module_prevalence(spark, folder).collect()) == _bag(want)


def test_modload_outcomes(spark, folder):
    key = ("computer_name", "process_guid")
    starts, facts = defaultdict(list), {}
    for r in model.decode_log(model.read_log(folder, "osinfo_topic"), model.OSINFO):
        host = r["computer_name"]
        facts[host] = min(facts.get(host, r["_rowtime"]), r["_rowtime"])
    for r in model.decode_log(model.read_log(folder, "ingress_topic"), model.PROCSTART):
        starts[tuple(r[c] for c in key)].append(r["_rowtime"])

    def outcome(r):
        if r["computer_name"] is None:
            return "no_host"
        if r["process_guid"] is None:
            return "no_guid"
        times = starts.get(tuple(r[c] for c in key))
        if not times:
            return "no_start"
        near = [t for t in times if abs(t - r["_rowtime"]) <= dt.timedelta(hours=2)]
        if not near:
            return "out_of_window"
        since = facts.get(r["computer_name"])
        return "paired" if since is not None and any(since <= t for t in near) else "no_host_facts"

    want = [("moduleload_raw", r["_partition"], r["_offset"], r["computer_name"], r["process_guid"], outcome(r)) for r in _loads(folder)]
    assert _bag(reports.modload_outcomes(spark, folder).collect()) == _bag(want)


def test_payment_totals(spark, folder):
    groups = defaultdict(list)
    for r in _once(model.decode_log(model.read_log(folder, "ingress_topic"), model.TRANSACTION)):
        if r["timestamp"] is None or r["transaction"] is None:
            continue
        amount = r["amount"] or ""
        sign = amount[:1] if amount and unicodedata.category(amount[0]) == "Sc" else None
        groups[(r["_rowtime"].date(), r["transaction"].strip(" ").upper(), sign)].append(model.to_money(amount[1:]) if sign else None)
    want = []
    for k, amounts in groups.items():
        read = [a for a in amounts if a is not None]
        want.append((*k, len(amounts), len(amounts) - len(read), sum(read) if read else None))
    assert _bag(reports.payment_totals(spark, folder).collect()) == _bag(want)


def test_fleet_coverage(spark, folder):
    seen = {}
    for name in ("ingress_topic", "modload_topic", "osinfo_topic", "hostinfo_topic"):
        for r in model.decode_log(model.read_log(folder, name), {"computer_name": "s", "hostname": "s"}):
            for machine in (r["computer_name"], r["hostname"]):
                if machine is not None:
                    machine = machine.strip(" ").lower()
                    seen[machine] = max(seen.get(machine, r["_rowtime"]), r["_rowtime"])
    want, registered = [], set()
    for a in pq.read_table(f"{folder}/asset_registry.parquet").to_pylist():
        machine = a["computer_name"].strip(" ").lower()
        registered.add(machine)
        want.append((a["asset_id"], a["computer_name"], a["owner"], a["department"], a["retired"], seen.get(machine)))
    want += [(None, m, None, None, None, t) for m, t in seen.items() if m not in registered]
    assert _bag(reports.fleet_coverage(spark, folder).collect()) == _bag(want)


def test_serving_table_audit(spark, small):
    rebuilt = storage.serving_table_rebuild(spark, small)
    assert reports.differences(rebuilt, rebuilt, SERVING_KEY).count() == 0
    expected = {tuple(r[k] for k in SERVING_KEY): r.asDict() for r in rebuilt.collect()}
    stored = {tuple(r[k] for k in SERVING_KEY): r for r in pq.read_table(f"{small}/modload_store.parquet").to_pylist()}
    want = []
    for k in expected.keys() | stored.keys():
        if k not in stored:
            want.append((*k, "missing", None))
        elif k not in expected:
            want.append((*k, "not_in_logs", None))
        elif changed := [c for c in sorted(expected[k]) if expected[k][c] != stored[k][c]]:
            want.append((*k, "stale", changed))
    assert _bag(reports.serving_table_audit(spark, small).collect()) == _bag(want)
