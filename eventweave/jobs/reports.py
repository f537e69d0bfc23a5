"""Reports over the logs: host history, module spread, lost module loads, payment totals and audits.

Each job takes ``(spark, folder)``. Records landed twice at one log position
count once; records that a sensor sent again, at a later position, count again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventweave.jobs.inputs import ASSETS, INGRESS, LOGS, MODLOAD, OSINFO, SERVING_STORE, log, table
from eventweave.jobs.storage import PAIR_ORDER, serving_rows
from eventweave.operators.joins import interval_join, validity_intervals
from eventweave.operators.tables import latest_by_key
from eventweave.plans import payments as P
from eventweave.plans import telemetry as T
from eventweave.schemas import MODULELOAD, OSINFO as OSINFO_SCHEMA, RECORD_ORDER, SERVING_KEY
from eventweave.sinks.keyed_table import null_key, one_per_key
from eventweave.sources.decode import decode

POSITION = ["topic", "_partition", "_offset"]


def host_facts_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's versions with the time span in which each was current.

    ``valid_from`` is included and ``valid_to`` excluded; the newest version has
    no end. Of records with one host and time, the last in record order stands.
    """
    facts = [f.name for f in OSINFO_SCHEMA.fields]
    versions = latest_by_key(T.host_versions(log(spark, folder, OSINFO)), [T.HOST, "_rowtime"])
    spans = validity_intervals(versions, [T.HOST], order=["_rowtime"])
    return spans.select(*facts, F.col("_rowtime").alias("valid_from"), F.col("_valid_to").alias("valid_to"))


def module_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """How many hosts and processes loaded each module, and where it appeared first.

    Counts are exact. Loads are reduced per process, then per host, then per
    module, so a module that every host loads is never gathered in one task.
    """
    loads = decode(log(spark, folder, MODLOAD), MODULELOAD, keep=["topic"]).where(
        F.col(T.HOST).isNotNull() & F.col("md5").isNotNull()
    )
    loads = loads.select(*POSITION, "_rowtime", T.HOST, "process_guid", "path", F.upper("md5").alias("mod_md5"))
    first = F.min(F.struct(*RECORD_ORDER, T.HOST, "path")).alias("first")
    by_process = loads.dropDuplicates(POSITION).groupBy("mod_md5", T.HOST, "process_guid").agg(
        F.count(F.lit(1)).alias("loads"), F.max("_rowtime").alias("last_seen"), first
    )
    merged = [F.sum("loads").alias("loads"), F.max("last_seen").alias("last_seen"), F.min("first").alias("first")]
    by_host = by_process.groupBy("mod_md5", T.HOST).agg(F.count("process_guid").alias("processes"), *merged)
    by_module = by_host.groupBy("mod_md5").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("processes").alias("processes"), *merged
    )
    return by_module.select(
        "mod_md5", "hosts", "processes", "loads", F.col("first._rowtime").alias("first_seen"), "last_seen",
        F.col(f"first.{T.HOST}").alias("first_host"), F.col("first.path").alias("first_path"),
    )


def modload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each module load was paired with an enriched process start, or where it was lost.

    The outcome is the first that holds: ``no_host``, ``no_guid``, ``no_start``
    (no start of that process), ``out_of_window`` (none within two hours),
    ``no_host_facts`` (none of those had host facts yet) or ``paired``.
    """
    loads = decode(log(spark, folder, MODLOAD), MODULELOAD, keep=["topic"]).select(*POSITION, "_rowtime", T.HOST, "process_guid")
    loads = loads.dropDuplicates(POSITION)
    first_facts = T.host_versions(log(spark, folder, OSINFO)).groupBy(T.HOST).agg(F.min("_rowtime").alias("facts_from"))
    starts = (
        T.procstarts(log(spark, folder, INGRESS))
        .where(F.col("process_guid").isNotNull())
        .select(T.HOST, "process_guid", F.col("_rowtime").alias("started"))
        .distinct()
        .join(first_facts, on=T.HOST, how="left")
        .select(
            F.col(T.HOST).alias("s_host"), F.col("process_guid").alias("s_guid"), "started",
            F.coalesce(F.col("facts_from") <= F.col("started"), F.lit(False)).alias("has_facts"),
        )
    )
    near = interval_join(
        starts, loads, [("s_host", T.HOST), ("s_guid", "process_guid")],
        left_time="started", right_time="_rowtime", within_seconds=T.PAIR_WITHIN_SECONDS,
    ).groupBy(*POSITION).agg(F.max("has_facts").alias("has_facts"))
    started = starts.select(F.col("s_host").alias(T.HOST), F.col("s_guid").alias("process_guid")).distinct()
    judged = loads.join(started.withColumn("has_start", F.lit(True)), on=[T.HOST, "process_guid"], how="left").join(
        near, on=POSITION, how="left"
    )
    outcome = (
        F.when(F.col(T.HOST).isNull(), "no_host")
        .when(F.col("process_guid").isNull(), "no_guid")
        .when(F.col("has_start").isNull(), "no_start")
        .when(F.col("has_facts").isNull(), "out_of_window")
        .when(~F.col("has_facts"), "no_host_facts")
        .otherwise("paired")
    )
    return judged.select(
        "topic", F.col("_partition").alias("partition"), F.col("_offset").alias("offset"),
        T.HOST, "process_guid", outcome.alias("outcome"),
    )


def payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per UTC day, type and currency: how many, how many unreadable, and their sum.

    An amount that does not start with a currency sign is unreadable, because
    its first digit may have been cut off as the sign.
    """
    payments = P.transactions(log(spark, folder, INGRESS), keep=["_rowtime", "_partition", "_offset"])
    payments = payments.where(F.col("tx_type").isNotNull()).dropDuplicates(["_partition", "_offset"])
    signed = payments.select(
        F.to_date("_rowtime").alias("day"),
        F.upper(F.trim("tx_type")).alias("tx_type"),
        F.when(F.col("currency").rlike(r"^\p{Sc}$"), F.col("currency")).alias("currency"),
        "tx_amount",
    )
    readable = F.when(F.col("currency").isNotNull(), F.col("tx_amount"))
    return signed.withColumn("readable", readable).groupBy("day", "tx_type", "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        (F.count(F.lit(1)) - F.count("readable")).alias("unreadable"),
        F.sum("readable").cast("decimal(19,2)").alias("total"),
    )


def fleet_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Registered machines with the last time any log named them, and unregistered ones that logs name.

    Machine names compare ignoring case and surrounding spaces.
    """
    names = StructType([StructField("computer_name", StringType()), StructField("hostname", StringType())])
    records = reduce(DataFrame.unionByName, [log(spark, folder, name) for name in LOGS])
    seen = (
        decode(records, names)
        .select("_rowtime", F.explode(F.array("computer_name", "hostname")).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy(F.lower(F.trim("name")).alias("machine"))
        .agg(F.max("_rowtime").alias("last_seen"))
    )
    assets = table(spark, folder, ASSETS).select("asset_id", "computer_name", "owner", "department", "retired")
    joined = assets.withColumn("machine", F.lower(F.trim("computer_name"))).join(seen, on="machine", how="full")
    return joined.select(
        "asset_id",
        F.when(F.col("asset_id").isNull(), F.col("machine")).otherwise(F.col("computer_name")).alias("computer_name"),
        "owner", "department", "retired", "last_seen",
    )


def differences(expected: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Keys on which two tables with one row per key disagree, with the reason.

    ``status`` is ``missing`` (not stored), ``not_in_logs`` (not expected) or
    ``stale``; then ``changed`` lists the differing columns by name.
    """
    others = sorted(c for c in expected.columns if c not in key)
    e = expected.select(*key, F.struct(*others).alias("expected"))
    s = stored.select(*key, F.struct(*others).alias("stored"))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"expected.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in others])
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "not_in_logs")
        .when(F.size("changed") > 0, "stale")
    )
    judged = e.join(s, on=key, how="full").withColumn("changed", changed).withColumn("status", status)
    return judged.where(F.col("status").isNotNull()).select(
        *key, "status", F.when(F.col("status") == "stale", F.col("changed")).alias("changed")
    )


def serving_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the serving table that are missing, stale or unexplained by the logs."""
    rows = serving_rows(spark, folder)
    expected = one_per_key(rows.where(~null_key(SERVING_KEY)), SERVING_KEY, PAIR_ORDER, "first")
    return differences(expected, table(spark, folder, SERVING_STORE), SERVING_KEY)
