"""Declared record schemas and the names of the log and system columns.

Payload schemas are always declared, never inferred: one topic carries several
record shapes, and each reader lays its own schema over it. Every payload
column is nullable. Column names are lower case; JSON field names are matched
to them ignoring case (see :mod:`eventweave.functions.json`).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Layout of a replayable log, the same as Spark's Kafka source.
LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# System columns added to every decoded record.
ROWKEY = "_rowkey"
ROWTIME = "_rowtime"
PARTITION = "_partition"
OFFSET = "_offset"
SYSTEM_COLUMNS = [ROWKEY, ROWTIME, PARTITION, OFFSET]
# Record order: the order in which a newer record replaces an older one.
RECORD_ORDER = [ROWTIME, PARTITION, OFFSET]


def _struct(spec: str) -> StructType:
    """Builds a nullable struct from 'name type, ...' with types STRING or INT."""
    types = {"STRING": StringType(), "INT": IntegerType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind]))
    return StructType(fields)


# Process starts, as sent by endpoint sensors.
PROCSTART = _struct(
    "publish_timestamp STRING, cb_server STRING, command_line STRING, computer_name STRING, "
    "event_type STRING, expect_followon_w_md5 STRING, md5 STRING, parent_create_time INT, "
    "parent_md5 STRING, parent_path STRING, parent_process_guid STRING, path STRING, pid INT, "
    "process_guid STRING, sensor_id INT, timestamp INT, type STRING, username STRING"
)

# Module (DLL) loads of a running process.
MODULELOAD = _struct(
    "cb_server STRING, computer_name STRING, event_type STRING, md5 STRING, path STRING, "
    "pid INT, process_guid STRING, sensor_id INT, timestamp INT, type STRING"
)

# Host facts: address, agent and operating system of a machine.
OSINFO = _struct(
    "cb_server STRING, computer_name STRING, event_type STRING, ip_address STRING, "
    "agent_id STRING, timestamp STRING, type STRING, osarchitecture STRING, oslanguage INT, "
    "manufacturer STRING, caption STRING, installdate STRING, currenttimezone INT, "
    "lastbootuptime STRING, localdatetime STRING, ostype INT, version STRING, "
    "bootdevice STRING, buildnumber INT, codeset INT, countrycode INT"
)

# Payments that share the ingress topic with process starts.
TRANSACTION_RAW = _struct("transaction STRING, amount STRING, timestamp STRING")

# Simple process events that share the ingress topic.
PROCESS_RAW = _struct(
    "timestamp STRING, process_pid STRING, process_md5 STRING, process_name STRING, "
    "hostname STRING"
)

# Host facts of the simple process flow: who uses a machine and its address.
HOST_INFO = _struct("hostname STRING, user STRING, ip STRING, host_id STRING, event_timestamp STRING")

# Primary key of the serving table of enriched module loads.
SERVING_KEY = ["ts_procstart", "mod_md5", "e_process_guid", "proc_md5", "p_computer_name"]
# Primary key of the payment table.
PAYMENT_KEY = ["tx_type", "tx_amount", "tx_timestamp"]

# Topic names of the four telemetry logs and whether each one is keyed. On a
# keyed topic a NULL value is a tombstone; on an unkeyed one it is a bad record.
TOPICS = {
    "ingress": False,
    "moduleload_raw": False,
    "osinfo_raw": True,
    "host_info": True,
}
