"""The flows on the stored tables, row for row against the Python model."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import model
import pytest

from eventweave.jobs import payments, processes, telemetry


def _norm(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


CASES = [
    (telemetry.procstart_enriched, model.enriched_rows),
    (telemetry.modload_enriched, model.modload_rows),
    (payments.transactions, model.transaction_rows),
    (processes.process_events, model.process_rows),
    (processes.enriched_process, model.enriched_process_rows),
    (telemetry.latest_by_key_job, model.latest_host_rows),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_model(spark, request, job, reference, which):
    folder = request.getfixturevalue(which)
    assert _bag(job(spark, folder).collect()) == _bag(reference(folder))


def test_same_process_pairs_equal_flagship(spark, small):
    pairs = telemetry.filter_columns_equal(spark, small)
    flagship = telemetry.modload_enriched(spark, small)
    cols = ["p_computer_name", "e_process_guid", "ts_procstart", "mod_md5"]
    assert _bag(pairs.select(*cols).collect()) == _bag(flagship.select(*cols).collect())


def test_as_of_after_everything_is_latest(spark, small):
    late = telemetry.host_facts_as_of(spark, small, "2100-01-01 00:00:00")
    assert _bag(late.collect()) == _bag(telemetry.latest_by_key_job(spark, small).collect())


def test_join_column_naming(spark, small):
    rows = telemetry.join_column_naming(spark, small).orderBy("position").collect()
    assert len(rows) == 39
    shared = {r["column_name"] for r in rows if r["column_name"].startswith(("p_", "h_"))}
    assert shared == {f"{a}_{c}" for a in "ph" for c in ["cb_server", "computer_name", "event_type", "timestamp", "type"]}
