"""The keyed table: first or last row per key, rejects, schema checks, replays."""

from __future__ import annotations

import random

import pytest

from eventweave.session import new_folder
from eventweave.sinks import keyed_table
from eventweave.sinks.keyed_table import KeyedTable, SchemaMismatch
from eventweave.sinks.manifest import WriteConflict

ROWS = [
    ("a", 1, "first", 1),
    ("a", 1, "second", 2),
    ("b", 2, "only", 3),
    (None, 3, "no key", 4),
    ("A", 1, "case differs", 5),
]
SCHEMA = "k STRING, n INT, v STRING, ord INT"


def test_ignore_keeps_first_and_is_idempotent(spark):
    t = KeyedTable(spark, new_folder(spark, "kt"), ["k", "n"])
    df = spark.createDataFrame(ROWS, SCHEMA)
    t.write(df, order=["ord"])
    t.write(df, order=["ord"])
    got = {(r["k"], r["n"]): r["v"] for r in t.read().collect()}
    assert got == {("a", 1): "first", ("b", 2): "only", ("A", 1): "case differs"}
    assert t.rejects().count() == 2


def test_update_keeps_last(spark):
    t = KeyedTable(spark, new_folder(spark, "kt"), ["k", "n"], on_conflict="update")
    t.write(spark.createDataFrame(ROWS, SCHEMA), order=["ord"])
    t.write(spark.createDataFrame([("b", 2, "newer", 9)], SCHEMA), order=["ord"])
    got = {(r["k"], r["n"]): r["v"] for r in t.read().collect()}
    assert got == {("a", 1): "second", ("b", 2): "newer", ("A", 1): "case differs"}


def test_schema_created_keys_first_and_checked(spark):
    t = KeyedTable(spark, new_folder(spark, "kt"), ["n", "k"])
    t.write(spark.createDataFrame(ROWS, SCHEMA).drop("ord"))
    report = [(r["column_name"], r["is_key"], r["nullable"]) for r in t.columns_report().orderBy("position").collect()]
    assert report == [("n", True, False), ("k", True, False), ("v", False, True)]
    with pytest.raises(SchemaMismatch):
        t.write(spark.createDataFrame([("a", 1, 2)], "k STRING, n INT, v INT"))
    assert t.read().count() == 3


@pytest.mark.parametrize("on_conflict", ["ignore", "update"])
def test_many_writes_equal_one_dictionary(spark, monkeypatch, on_conflict):
    """Random keys over many small writes, with compaction after every third piece of a bucket."""
    monkeypatch.setattr(keyed_table, "PIECES", 2)
    draw = random.Random(1)
    t = KeyedTable(spark, new_folder(spark, "kt"), ["k"], on_conflict, buckets=4)
    want = {}
    for number in range(8):
        rows = [(draw.randrange(12), f"{number}-{i}", i) for i in range(draw.randrange(6))]
        t.write(spark.createDataFrame(rows, "k INT, v STRING, ord INT"), order=["ord"], batch=f"query-{number}")
        for key, value, _ in rows:
            if on_conflict == "update" or key not in want:
                want[key] = value
        # A repeated micro-batch changes nothing, whatever it holds.
        t.write(spark.createDataFrame([(1, "again", 0)], "k INT, v STRING, ord INT"), order=["ord"], batch=f"query-{number}")
        assert sorted(map(tuple, t.read().collect())) == sorted(want.items())
    pieces = t._state()[1]["pieces"]
    assert max(sum(bucket in piece["buckets"] for piece in pieces) for bucket in range(4)) <= 2


def test_a_write_touches_only_the_buckets_of_its_keys(spark):
    t = KeyedTable(spark, new_folder(spark, "kt"), ["k"], "update")
    t.create_from(spark.range(200).selectExpr("id AS k", "'old' AS v"))
    t.write(spark.createDataFrame([(7, "new")], "k BIGINT, v STRING"))
    first, second = t._state()[1]["pieces"]
    assert (len(first["buckets"]), len(second["buckets"])) == (16, 1)
    assert {(r["k"], r["v"]) for r in t.read().collect()} == {(k, "new" if k == 7 else "old") for k in range(200)}


def test_second_writer_is_refused(spark):
    t = KeyedTable(spark, new_folder(spark, "kt"), ["k"])
    t.create(spark.createDataFrame([], "k INT").schema)
    number, state = t._state()
    t.versions.commit(number + 1, state)
    with pytest.raises(WriteConflict):
        t.versions.commit(number + 1, state)
    assert t.versions.latest()[0] == number + 1
