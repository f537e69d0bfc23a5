"""Plan shape: batch jobs stay in the JVM, with no Python UDF and no cross product."""

from __future__ import annotations

import pytest

from eventweave.jobs import payments, processes, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [telemetry.modload_enriched, telemetry.procstart_enriched, telemetry.interval_join,
     telemetry.stream_table_join, payments.transactions, processes.enriched_process],
)
def test_no_python_and_no_cartesian(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(payments.transactions(spark, small))
    assert "ReadSchema: struct<value:binary>" in plan
