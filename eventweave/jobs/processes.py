"""Batch jobs of the simple process flow and its string and cast functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions.text import byte_length, char_length, int32
from eventweave.jobs.inputs import HOSTINFO, INGRESS, log
from eventweave.jobs.storage import keyed_json_log
from eventweave.operators.project import rekey
from eventweave.operators.tables import with_deletes
from eventweave.plans import processes as PR
from eventweave.plans import telemetry as T
from eventweave.schemas import HOST_INFO
from eventweave.session import new_folder
from eventweave.sinks.log_writer import write_log
from eventweave.sources.decode import decode
from eventweave.sources.log import read_log
from eventweave.functions import json as J


def process_events(spark: SparkSession, folder: str) -> DataFrame:
    """Process events with file extension and integer pid."""
    return PR.process_events(log(spark, folder, INGRESS))


def enriched_process(spark: SparkSession, folder: str) -> DataFrame:
    """Process events with the host's user and address current at their time."""
    return PR.enriched_process(log(spark, folder, INGRESS), log(spark, folder, HOSTINFO))


def fn_cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Pid text read as a 32-bit integer."""
    records = PR.process_records(log(spark, folder, INGRESS))
    return records.select("process_pid", int32(F.col("process_pid")).alias("pid"))


def fn_split(spark: SparkSession, folder: str) -> DataFrame:
    """Process names split on each literal dot."""
    records = PR.process_records(log(spark, folder, INGRESS))
    return records.select("process_name", PR.name_pieces(F.col("process_name")).alias("pieces"))


def fn_array_index(spark: SparkSession, folder: str) -> DataFrame:
    """The second piece of each split process name."""
    records = PR.process_records(log(spark, folder, INGRESS))
    return records.select("process_name", PR.file_extension(F.col("process_name")).alias("second"))


def fn_len(spark: SparkSession, folder: str) -> DataFrame:
    """Each process start's command line length in characters and in bytes."""
    starts = T.procstarts(log(spark, folder, INGRESS))
    return starts.select(
        "process_guid",
        char_length(F.col("command_line")).alias("cmd_chars"),
        byte_length(F.col("command_line")).alias("cmd_bytes"),
    )


def rekey_job(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Process events keyed by host name, NULL host names kept, stored as a log partitioned by that key."""
    columns = ["hostname", "process_name", "old_key", "source_partition", "source_offset"]
    records = PR.process_records(log(spark, folder, INGRESS)).withColumnRenamed("_rowkey", "old_key")
    keyed = rekey(records, "hostname").withColumns({"source_partition": F.col("_partition"), "source_offset": F.col("_offset")})
    out = new_folder(spark, "process_by_host")
    write_log(keyed_json_log(keyed, "_rowkey", columns, topic="process_by_host", partitions=partitions), out)
    stored = decode(read_log(spark, out), keyed.select(*columns).schema)
    return stored.select(
        "_rowkey", "hostname", "process_name", "old_key",
        F.col("source_partition").alias("_partition"), F.col("source_offset").alias("_offset"),
    )


def select_star(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the decoded host-user stream, system columns included."""
    return decode(log(spark, folder, HOSTINFO), HOST_INFO).select("*")


def host_table_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record per log key, where a NULL value deletes the key.

    The last record per key decides: a tombstone or a value that is not a JSON
    object removes the key; otherwise its decoded value is the row.
    """
    records = log(spark, folder, HOSTINFO).where(F.col("key").isNotNull())
    fields = J.object_fields(F.col("value").cast("string"))
    staged = records.select(
        F.col("key").cast("string").alias("rowkey"),
        F.col("timestamp").alias("_rowtime"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        fields.alias("_fields"),
    ).withColumn("_alive", F.col("_fields").isNotNull())
    table = with_deletes(staged, ["rowkey"], "_alive", columns=["_fields"])
    return table.select("rowkey", *J.decode_fields(F.col("_fields"), HOST_INFO))
