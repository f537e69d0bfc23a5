"""Reading a job's input tables from a folder of Parquet tables.

A job receives the folder that holds its tables; each table is
``<folder>/<name>.parquet``. Logs are read in the log layout with a declared
schema, so no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweave.session import table_path
from eventweave.sources.log import read_log

INGRESS = "ingress_topic"
MODLOAD = "modload_topic"
OSINFO = "osinfo_topic"
HOSTINFO = "hostinfo_topic"
QUEUE = "queue_messages"
UPLOADS = "upload_lines"
SERVING_STORE = "modload_store"
ASSETS = "asset_registry"
# Session setting: the number of tasks to deal each log's records to before
# decoding. Set it for logs of one large row group each; unset, scans stay as they are.
SPREAD_LOGS = "spark.eventweave.spreadLogs"
LOGS = [INGRESS, MODLOAD, OSINFO, HOSTINFO]


def log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A log table of ``folder`` in the log layout, spread over tasks if the session asks for it."""
    return read_log(spark, table_path(folder, name), int(spark.conf.get(SPREAD_LOGS, "0")))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any other table of ``folder``, with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, name))
