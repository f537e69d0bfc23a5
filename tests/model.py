"""A slow, obviously-correct Python model of the decoding and joins.

Tests compare the Spark jobs with this model row by row. It reads the same
Parquet tables with pyarrow and follows the documented rules one record at a
time, with no cleverness: nested loops for the joins, dictionaries for tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

INT_RE = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*$")
DEC_RE = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))[ \t\n\x0b\f\r]*$")

PROCSTART = {
    "publish_timestamp": "s", "cb_server": "s", "command_line": "s", "computer_name": "s",
    "event_type": "s", "expect_followon_w_md5": "s", "md5": "s", "parent_create_time": "i",
    "parent_md5": "s", "parent_path": "s", "parent_process_guid": "s", "path": "s", "pid": "i",
    "process_guid": "s", "sensor_id": "i", "timestamp": "i", "type": "s", "username": "s",
}
MODULELOAD = {
    "cb_server": "s", "computer_name": "s", "event_type": "s", "md5": "s", "path": "s",
    "pid": "i", "process_guid": "s", "sensor_id": "i", "timestamp": "i", "type": "s",
}
OSINFO = {
    "cb_server": "s", "computer_name": "s", "event_type": "s", "ip_address": "s", "agent_id": "s",
    "timestamp": "s", "type": "s", "osarchitecture": "s", "oslanguage": "i", "manufacturer": "s",
    "caption": "s", "installdate": "s", "currenttimezone": "i", "lastbootuptime": "s",
    "localdatetime": "s", "ostype": "i", "version": "s", "bootdevice": "s", "buildnumber": "i",
    "codeset": "i", "countrycode": "i",
}
TRANSACTION = {"transaction": "s", "amount": "s", "timestamp": "s"}
PROCESS = {"timestamp": "s", "process_pid": "s", "process_md5": "s", "process_name": "s", "hostname": "s"}
HOST_INFO = {"hostname": "s", "user": "s", "ip": "s", "host_id": "s", "event_timestamp": "s"}


class _Number(str):
    """A JSON number as it is written."""


class _Pairs(list):
    """Fields of one JSON object, in order, repeats kept."""


def _no_constants(name):
    raise ValueError(name)


def parse_object(value: bytes | None):
    """The top-level fields of a JSON object as (lower name, value) pairs, or None."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=_Pairs, parse_constant=_no_constants, parse_float=_Number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, _Pairs):
        return None
    return [(k.lower(), v) for k, v in pairs]


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return json.dumps(v)
    if isinstance(v, _Pairs):
        v = dict(v)
    return json.dumps(v, separators=(",", ":"))


def to_int(text):
    if text is None:
        return None
    m = INT_RE.match(text)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else None


def to_money(text):
    if text is None:
        return None
    m = DEC_RE.match(text)
    if not m:
        return None
    try:
        d = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("10000000") else None


def decode_value(value, schema):
    pairs = parse_object(value)
    if pairs is None:
        return None
    last = {}
    for k, v in pairs:
        last[k] = v
    out = {}
    for name, kind in schema.items():
        t = _text(last.get(name))
        if kind == "i":
            if isinstance(last.get(name), _Number):
                t = None
            out[name] = to_int(t)
        else:
            out[name] = t
    return out


def read_log(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return rows


def decode_log(rows, schema):
    out = []
    for r in rows:
        d = decode_value(r["value"], schema)
        if d is None:
            continue
        d["_rowkey"] = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        d["_rowtime"] = r["timestamp"]
        d["_partition"] = r["partition"]
        d["_offset"] = r["offset"]
        d["_order"] = (r["timestamp"], r["partition"], r["offset"])
        out.append(d)
    return out


def as_of(events, versions, key):
    """For each event, the version of its key newest at or before its time."""
    by_key = defaultdict(list)
    for v in versions:
        if v[key] is not None:
            by_key[v[key]].append(v)
    out = []
    for e in events:
        if e[key] is None:
            continue
        best = None
        for v in by_key.get(e[key], ()):
            if v["_rowtime"] <= e["_rowtime"] and (best is None or v["_order"] > best["_order"]):
                best = v
        if best is not None:
            out.append((e, best))
    return out


def latest(records, key):
    table = {}
    for r in records:
        k = r[key]
        if k is None:
            continue
        if k not in table or r["_order"] > table[k]["_order"]:
            table[k] = r
    return table


def procstart_enriched(folder):
    starts = [r for r in decode_log(read_log(folder, "ingress_topic"), PROCSTART) if r["computer_name"] is not None]
    hosts = [r for r in decode_log(read_log(folder, "osinfo_topic"), OSINFO) if r["computer_name"] is not None]
    return as_of(starts, hosts, "computer_name")


def enriched_rows(folder):
    return [
        (e["command_line"], e["computer_name"], e["md5"], e["path"], e["pid"], e["process_guid"],
         e["timestamp"], e["username"], e["parent_path"], h["ip_address"], h["caption"], h["version"])
        for e, h in procstart_enriched(folder)
    ]


def modload_pairs(folder):
    pairs = procstart_enriched(folder)
    loads = [r for r in decode_log(read_log(folder, "modload_topic"), MODULELOAD) if r["computer_name"] is not None]
    by_key = defaultdict(list)
    for m in loads:
        if m["process_guid"] is not None:
            by_key[(m["computer_name"], m["process_guid"])].append(m)
    out = []
    for e, h in pairs:
        for m in by_key.get((e["computer_name"], e["process_guid"]), ()):
            if abs((m["_rowtime"] - e["_rowtime"]).total_seconds()) <= 7200:
                out.append((e, h, m))
    return out


def modload_rows(folder):
    return [
        (e["command_line"], e["computer_name"], e["md5"], e["path"], e["pid"], e["process_guid"],
         e["timestamp"], e["username"], e["parent_path"], h["ip_address"], h["caption"], h["version"],
         m["md5"], m["path"])
        for e, h, m in modload_pairs(folder)
    ]


def transaction_rows(folder):
    out = []
    for r in decode_log(read_log(folder, "ingress_topic"), TRANSACTION):
        if r["timestamp"] is None:
            continue
        a = r["amount"]
        head = None if a is None else a[:1]
        tail = None if a is None else a[1:]
        out.append((r["transaction"], head, to_money(tail), r["timestamp"]))
    return out


def _extension(name):
    if name is None:
        return None
    pieces = name.split(".")
    return pieces[1] if len(pieces) > 1 else None


def process_rows(folder):
    out = []
    for r in decode_log(read_log(folder, "ingress_topic"), PROCESS):
        if r["timestamp"] is None:
            continue
        out.append((r["process_md5"], _extension(r["process_name"]), r["process_name"],
                    to_int(r["process_pid"]), r["timestamp"], r["hostname"]))
    return out


def enriched_process_rows(folder):
    events = [r for r in decode_log(read_log(folder, "ingress_topic"), PROCESS) if r["timestamp"] is not None]
    hosts = [r for r in decode_log(read_log(folder, "hostinfo_topic"), HOST_INFO) if r["hostname"] is not None]
    return [
        (e["hostname"], e["process_name"], to_int(e["process_pid"]), _extension(e["process_name"]), h["user"], h["ip"])
        for e, h in as_of(events, hosts, "hostname")
    ]


def latest_host_rows(folder):
    hosts = [r for r in decode_log(read_log(folder, "osinfo_topic"), OSINFO) if r["computer_name"] is not None]
    return [tuple(r[c] for c in OSINFO) + (r["_rowtime"],) for r in latest(hosts, "computer_name").values()]
