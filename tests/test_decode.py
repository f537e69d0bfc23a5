"""Lenient JSON decoding against the Python model, on made-up payloads."""

from __future__ import annotations

import datetime as dt

import model
import pytest
from pyspark.sql import functions as F

from eventweave.functions import json as J
from eventweave.schemas import LOG_SCHEMA, MODULELOAD, OSINFO
from eventweave.sources.decode import decode, rejects

# Made-up payloads, including deliberately broken ones.
PAYLOADS = [
    b'{"computer_name": "HOST-1", "pid": 12, "timestamp": "  42 ", "md5": "ab"}',
    b'{"Computer_Name": "host-1 ", "COMPUTER_NAME": "HOST-2", "pid": "x"}',
    b'{"computer_name": "H", "pid": 1.5, "sensor_id": "99999999999", "path": true}',
    b'{"computer_name": null, "pid": "-7", "path": {"a": [1, 2]}}',
    b'{"timestamp": 1709251200, "timestamp": "1709251201"}',
    b"{}",
    b"[1, 2]",
    b"42",
    b"",
    b'{"computer_name": "trunc',
    b'\xef\xbb\xbf{"computer_name": "bom"}',
    b'{"computer_name": "bad \xff utf8"}',
    b'{"computer_name": "x"} trailing',
    b'{"md5": 1.50, "path": 1E5, "type": -0.10, "process_guid": "v: 2.50", "cb_server": 0.12345678901234567890}',
    b'{"path": "C:\\\\lib\\\\1.50", "pid": 3.0, "md5": 12345678901234567890}',
    b'{"a":1} {"b":2}',
    b'{"a":1} x}',
    b'{"a":1}}',
    b'{"a":1}, {"b":2}',
    b'{"a":01.5}',
    b'{"md5":"x"},"path":2',
    b'{"md5":"x"},"value":{"md5":"y"}',
    b'{"md5":"x"},',
    b',{"md5":"x"}',
    b'{"md5":"x"}],[{"md5":"y"}',
    b'{"md5":"x"}]',
    b'null',
    b' {"md5":"x"} ',
    b'"md5"',
    None,
]


def _log(spark, payloads, topic="moduleload_raw"):
    t = dt.datetime(2024, 3, 1)
    rows = [(None, p, topic, 0, i, t + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_decode_matches_model(spark):
    got = decode(_log(spark, PAYLOADS), MODULELOAD).orderBy("_offset").collect()
    want = [(i, model.decode_value(p, model.MODULELOAD)) for i, p in enumerate(PAYLOADS)]
    want = [(i, d) for i, d in want if d is not None]
    assert [r["_offset"] for r in got] == [i for i, _ in want]
    for row, (_, d) in zip(got, want):
        for name in model.MODULELOAD:
            assert row[name] == d[name], (name, row, d)


def test_case_and_repeats(spark):
    row = decode(_log(spark, [PAYLOADS[1]]), MODULELOAD).first()
    assert row["computer_name"] == "HOST-2"
    assert row["pid"] is None


def test_numbers_and_booleans_as_text(spark):
    row = decode(_log(spark, [PAYLOADS[2]]), MODULELOAD).first()
    assert row["pid"] is None and row["sensor_id"] is None and row["path"] == "true"


def test_accepted_plus_rejects_is_input(spark):
    log = _log(spark, PAYLOADS)
    accepted = decode(log, MODULELOAD).count()
    rejected = rejects(log).count()
    assert accepted + rejected == len(PAYLOADS)
    assert accepted == 9


def test_tombstones_are_not_rejects(spark):
    log = _log(spark, [None, b'{"Caption": "Windows"}'], topic="osinfo_raw")
    assert rejects(log).count() == 0
    assert decode(log, OSINFO).first()["caption"] == "Windows"


@pytest.mark.parametrize(
    "text,value",
    [(" 12", 12), ("-2147483648", -2147483648), ("2147483648", None), ("1e3", None), ("1.5", None), ("", None), ("x", None)],
)
def test_parse_int(spark, text, value):
    assert spark.range(1).select(J.parse_int(F.lit(text)).alias("v")).first()["v"] == value
