"""Batch jobs of the telemetry flow, each taking ``(spark, folder)``.

``folder`` holds the input tables (see :mod:`eventweave.jobs.inputs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.jobs.inputs import INGRESS, MODLOAD, OSINFO, log
from eventweave.operators.project import join_output_names, rekey
from eventweave.operators.tables import as_of, latest_by_key
from eventweave.plans import telemetry as T
from eventweave.schemas import MODULELOAD, OSINFO as OSINFO_SCHEMA, PROCSTART
from eventweave.sources.decode import decode


def procstart_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Process starts with the host address, OS caption and version current at their time."""
    return T.procstart_enriched(log(spark, folder, INGRESS), log(spark, folder, OSINFO))


def modload_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Module loads paired with their enriched process start within two hours."""
    return T.modload_enriched(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO))


def modload_enriched_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The 18-column enriched module-load record."""
    return T.modload_enriched_wide(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO))


def stream_table_join(spark: SparkSession, folder: str) -> DataFrame:
    """Module loads with the host facts current at their record time."""
    return T.loads_with_host_facts(log(spark, folder, MODLOAD), log(spark, folder, OSINFO))


def snapshot_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Process starts with host facts as they are now."""
    return T.snapshot_enriched(log(spark, folder, INGRESS), log(spark, folder, OSINFO))


def interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched starts and module loads of one host within two hours, any process."""
    return T.host_pairs(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO))


def filter_columns_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Host-level pairs kept when both process guids are equal."""
    return T.same_process_pairs(interval_join(spark, folder))


def latest_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest whole host-fact record per host."""
    return T.host_table(log(spark, folder, OSINFO))


def host_facts_as_of(spark: SparkSession, folder: str, instant: str = "2024-03-15 00:00:00") -> DataFrame:
    """Each host's facts as they stood at ``instant`` (UTC)."""
    versions = T.host_versions(log(spark, folder, OSINFO))
    cols = [f.name for f in OSINFO_SCHEMA.fields] + ["_rowtime"]
    return as_of(versions, [T.HOST], instant, columns=cols).select(*cols)


def json_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Module-load payloads under the declared schema, with system columns."""
    return decode(log(spark, folder, MODLOAD), MODULELOAD)


def json_field_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Host-fact payloads decoded with case-blind names and numbers from text."""
    return decode(log(spark, folder, OSINFO), OSINFO_SCHEMA)


def record_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each module load's log time beside its payload time and their difference."""
    loads = decode(log(spark, folder, MODLOAD), MODULELOAD)
    payload_time = F.timestamp_seconds(F.col("timestamp").cast("long"))
    skew = (F.unix_micros(payload_time) - F.unix_micros(F.col("_rowtime"))) / F.lit(1_000_000)
    return loads.select(
        "_partition",
        "_offset",
        "_rowtime",
        payload_time.alias("payload_time"),
        F.when(payload_time.isNotNull(), skew.cast("long")).alias("skew_seconds"),
    )


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Process starts with a host name; empty or blank names pass."""
    starts = T.procstarts(log(spark, folder, INGRESS))
    return starts.select("computer_name", "process_guid", "timestamp", "_partition", "_offset")


def select_system_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Host facts rekeyed by computer name, the new key beside the old one."""
    versions = T.host_versions(log(spark, folder, OSINFO))
    keyed = rekey(versions.withColumnRenamed("_rowkey", "original_key"), T.HOST, "rowkey")
    return keyed.select("rowkey", "computer_name", "original_key", "_partition", "_offset")


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Module-load columns picked, computed and renamed, system columns carried."""
    loads = decode(log(spark, folder, MODLOAD), MODULELOAD)
    return loads.select(
        F.col("computer_name").alias("host"),
        F.col("process_guid").alias("guid"),
        F.col("md5").alias("mod_md5"),
        F.col("path").alias("mod_path"),
        F.col("pid").alias("load_pid"),
        F.col("timestamp").alias("ts_modload"),
        F.length("path").alias("path_len"),
        "_rowkey",
        "_rowtime",
        "_partition",
        "_offset",
    )


def join_column_naming(spark: SparkSession, folder: str) -> DataFrame:
    """Output column names of the host lookup selecting both sides unaliased.

    The schemas are those of the decoded process starts and host facts, taken
    from the DataFrames the lookup reads.
    """
    starts = decode(log(spark, folder, INGRESS), PROCSTART).select(*[f.name for f in PROCSTART.fields])
    hosts = decode(log(spark, folder, OSINFO), OSINFO_SCHEMA).select(*[f.name for f in OSINFO_SCHEMA.fields])
    names = join_output_names(starts.schema, hosts.schema, "p", "h")
    rows = [(i + 1, name, alias, field) for i, (name, alias, field) in enumerate(names)]
    return spark.createDataFrame(rows, "position INT, column_name STRING, source STRING, field STRING")
