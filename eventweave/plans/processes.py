"""Simple process events and the host facts of who uses each machine.

Process events share the ingress log; any record with a non-NULL
``timestamp`` counts. Each gets a file extension (the second piece of its name
split on literal dots) and an integer pid, and may be enriched with the host's
user and address current at its record time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.functions.text import int32, piece, split_literal
from eventweave.operators.joins import lookup_join, time_span
from eventweave.operators.project import require
from eventweave.schemas import HOST_INFO, PROCESS_RAW, RECORD_ORDER
from eventweave.sources.decode import decode

PROCESS_EVENT_COLUMNS = ["md5", "file_extension", "process_name", "pid", "ts_timestamp", "hostname"]
ENRICHED_PROCESS_COLUMNS = ["p_hostname", "process_name", "pid", "file_extension", "user", "ip"]


def process_records(ingress: DataFrame) -> DataFrame:
    """Ingress records decoded as simple process events, timestamp not NULL."""
    return require(decode(ingress, PROCESS_RAW), ["timestamp"])


def name_pieces(name):
    """The pieces of a process name split on each literal dot."""
    return split_literal(name, ".")


def file_extension(name):
    """Second piece of the name split on dots; NULL when there is none."""
    return piece(name_pieces(name), 1)


def derive(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The six process-event columns from decoded process records."""
    return records.select(
        F.col("process_md5").alias("md5"),
        file_extension(F.col("process_name")).alias("file_extension"),
        "process_name",
        int32(F.col("process_pid")).alias("pid"),
        F.col("timestamp").alias("ts_timestamp"),
        "hostname",
        *(keep or []),
    )


def process_events(ingress: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Process events with file extension and integer pid."""
    return derive(process_records(ingress), keep)


def host_users(hostinfo: DataFrame) -> DataFrame:
    """Decoded host-user records with a host name; tombstones give no row."""
    return require(decode(hostinfo, HOST_INFO), ["hostname"])


def enriched_process(ingress: DataFrame, hostinfo: DataFrame) -> DataFrame:
    """Process events with the user and address current for their host."""
    events = process_events(ingress, keep=list(RECORD_ORDER)).where(F.col("hostname").isNotNull())
    versions = host_users(hostinfo).select("hostname", *RECORD_ORDER, "user", "ip")
    joined = lookup_join(events, versions, ["hostname"], span=time_span(ingress))
    return joined.select(
        F.col("hostname").alias("p_hostname"), "process_name", "pid", "file_extension", "user", "ip"
    )
