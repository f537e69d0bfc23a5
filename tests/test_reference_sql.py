"""Jobs whose result plain SQL states exactly, compared with that SQL run by DuckDB.

The SQL reads the same Parquet tables, each registered as a view under its
name; rows are compared as multisets after bringing times to UTC and bytes to
one type.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest

from eventweave.jobs import storage


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def spark_rows(df, columns: list[str]) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


CASES = [
    ("log_dedup", storage.log_dedup, storage.ONE_RECORD_PER_POSITION_SQL),
    ("replay_from_offset", storage.replay_from_offset, storage.MODLOAD_LOG_FROM_START_SQL),
    ("table_scan", storage.table_scan, storage.SERVING_TABLE_ROWS_SQL),
    ("publish_timestamp", storage.publish_timestamp, storage.PUBLISH_TIME_TEXTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, name, job, sql):
    folder = os.path.join(data_root, scale)
    columns, expected = duck_rows(folder, sql)
    got = job(spark, folder)
    assert sorted(c.lower() for c in got.columns) == sorted(c.lower() for c in columns)
    assert spark_rows(got, columns) == Counter(tuple(norm(v) for v in row) for row in expected)
