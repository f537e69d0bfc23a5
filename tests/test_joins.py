"""Lookup and interval joins against brute force on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from eventweave.operators.joins import MOST_BUCKETS, interval_join, lookup_join, time_span, validity_intervals, versions_by_bucket

BASE = dt.datetime(2024, 3, 1)
KEYS = ["A", "B", "a", "A ", None]


def rows(draw_list):
    return [(k, BASE + dt.timedelta(minutes=m), p, o, v) for (k, m, p, o, v) in draw_list]


record = st.tuples(st.sampled_from(KEYS), st.integers(0, 3000), st.integers(0, 1), st.integers(0, 50), st.integers(0, 9))
SCHEMA = "k STRING, _rowtime TIMESTAMP, _partition INT, _offset BIGINT, v INT"


def brute_lookup(events, versions):
    out = []
    for e in events:
        if e[0] is None:
            continue
        best = None
        for v in versions:
            if v[0] == e[0] and v[1] <= e[1] and (best is None or (v[1], v[2], v[3]) > (best[1], best[2], best[3])):
                best = v
        if best is not None:
            out.append((e[0], e[1], e[4], best[4]))
    return Counter(out)


@settings(max_examples=12, deadline=None)
@given(st.lists(record, max_size=25), st.lists(record, max_size=12))
def test_lookup_join(spark, events, versions):
    ev, vs = rows(events), rows(versions)
    e = spark.createDataFrame(ev, SCHEMA)
    v = spark.createDataFrame(vs, SCHEMA).withColumnRenamed("v", "fact")
    got = lookup_join(e, v, ["k"], bucket_seconds=3600)
    assert Counter((r["k"], r["_rowtime"], r["v"], r["fact"]) for r in got.collect()) == brute_lookup(ev, vs)


def brute_pairs(left, right, within):
    out = []
    for a in left:
        for b in right:
            if a[0] is not None and a[0] == b[0] and abs((a[1] - b[1]).total_seconds()) <= within:
                out.append((a[4], b[4], max(a[1], b[1])))
    return Counter(out)


@settings(max_examples=12, deadline=None)
@given(st.lists(record, max_size=25), st.lists(record, max_size=25))
def test_interval_join(spark, left, right):
    lt, rt = rows(left), rows(right)
    l_df = spark.createDataFrame(lt, "lk STRING, lt TIMESTAMP, lp INT, lo BIGINT, lv INT")
    r_df = spark.createDataFrame(rt, "rk STRING, rt TIMESTAMP, rp INT, ro BIGINT, rv INT")
    got = interval_join(l_df, r_df, [("lk", "rk")], left_time="lt", right_time="rt", within_seconds=7200, pair_time="pt")
    assert Counter((r["lv"], r["rv"], r["pt"]) for r in got.collect()) == brute_pairs(lt, rt, 7200)


def test_bounds_are_inclusive(spark):
    left = spark.createDataFrame([("h", BASE, 0, 0, 1)], "lk STRING, lt TIMESTAMP, lp INT, lo BIGINT, lv INT")
    right = spark.createDataFrame(
        [("h", BASE + dt.timedelta(hours=2), 0, 1, 2), ("h", BASE - dt.timedelta(hours=2), 0, 2, 3),
         ("h", BASE + dt.timedelta(hours=2, microseconds=1), 0, 3, 4)],
        "rk STRING, rt TIMESTAMP, rp INT, ro BIGINT, rv INT",
    )
    got = interval_join(left, right, [("lk", "rk")], left_time="lt", right_time="rt", within_seconds=7200)
    assert sorted(r["rv"] for r in got.collect()) == [2, 3]


def test_tie_in_time_counts_version_as_earlier(spark):
    e = spark.createDataFrame([("h", BASE, 0, 5, 1)], SCHEMA)
    v = spark.createDataFrame([("h", BASE, 0, 9, 7), ("h", BASE, 0, 8, 6)], SCHEMA).withColumnRenamed("v", "fact")
    assert [r["fact"] for r in lookup_join(e, v, ["k"]).collect()] == [7]


def brute_valid_to(versions):
    out = []
    for v in versions:
        later = [w[1] for w in versions if w[0] == v[0] and (w[1], w[2], w[3]) > (v[1], v[2], v[3])]
        out.append((v[0], v[1], v[2], v[3], min(later) if later else None))
    return Counter(out)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(KEYS[:4]), st.integers(0, 3000), st.integers(0, 1), st.integers(0, 50), st.integers(0, 9)), max_size=30, unique_by=lambda t: t[:4]),
)
def test_validity_intervals(spark, versions):
    vs = rows(versions)
    v = spark.createDataFrame(vs, SCHEMA)
    got = validity_intervals(v, ["k"], bucket_seconds=3600)
    assert Counter((r["k"], r["_rowtime"], r["_partition"], r["_offset"], r["_valid_to"]) for r in got.collect()) == brute_valid_to(vs)


def test_ten_years_of_events_and_few_versions(spark):
    """Buckets widen, so that one version makes few rows, and each event still finds its own."""
    events = [("h", BASE + dt.timedelta(days=d, seconds=d), 0, d, d) for d in range(0, 3650, 9)]
    facts = [("h", BASE + dt.timedelta(days=d), 0, d % 7, d) for d in (-900, 3, 2000, 2010, 5000)]
    e, v = spark.createDataFrame(events, SCHEMA), spark.createDataFrame(facts, SCHEMA).withColumnRenamed("v", "fact")
    found = lookup_join(e, v, ["k"])
    assert Counter((r["k"], r["_rowtime"], r["v"], r["fact"]) for r in found.collect()) == brute_lookup(events, facts)
    filed = versions_by_bucket(v, ["k"], time_span(e, "_rowtime")).groupBy("fact").count().collect()
    assert max(row["count"] for row in filed) <= MOST_BUCKETS + 1 and len(filed) == 4
