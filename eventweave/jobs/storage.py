"""Batch jobs over logs, stored streams and keyed tables, each taking ``(spark, folder)``.

Jobs that write keep their output below the session's checkpoint folder (see
:mod:`eventweave.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions.text import date_command_text, epoch_text
from eventweave.jobs.inputs import HOSTINFO, INGRESS, LOGS, MODLOAD, OSINFO, QUEUE, SERVING_STORE, UPLOADS, log, table
from eventweave.operators.project import drop_fields, rekey
from eventweave.plans import payments as P
from eventweave.plans import processes as PR
from eventweave.plans import telemetry as T
from eventweave.schemas import PAYMENT_KEY, PROCSTART, RECORD_ORDER, SERVING_KEY
from eventweave.session import new_folder
from eventweave.sinks.avro import AvroStream, read_avro, write_avro
from eventweave.sinks.keyed_table import KeyedTable
from eventweave.sinks.log_writer import as_log, json_value, key_partition, next_offsets, write_log
from eventweave.sources import queue
from eventweave.sources.decode import decode, rejects
from eventweave.sources.jsonl import lines_as_log
from eventweave.sources.log import as_text, drop_landed_twice, from_offsets, read_log

# Record order of a pair: the module load first, then the process start.
PAIR_ORDER = ["m__rowtime", "m__partition", "m__offset", "p__rowtime", "p__partition", "p__offset"]
# Load time of the host-fact upload backfill.
BACKFILL_TIME = "2024-04-01 00:00:00"

# Reference SQL (DuckDB dialect, tables as views under their names) for the
# jobs whose result plain SQL states exactly; tests compare the jobs with it.

# The module-load log with one record per (topic, partition, offset): rows at
# one position are copies, so any copy stands for it.
ONE_RECORD_PER_POSITION_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM modload_topic
"""

# The module-load log read from the beginning of every partition.
MODLOAD_LOG_FROM_START_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM modload_topic
"""

# Every row of the serving table.
SERVING_TABLE_ROWS_SQL = """
SELECT * FROM modload_store
"""

# Each ingress record's publish time as epoch-second text and date-command text.
PUBLISH_TIME_TEXTS_SQL = """
SELECT "partition", "offset",
       CAST(CAST(floor(epoch("timestamp")) AS BIGINT) AS VARCHAR) AS publish_epoch,
       strftime(timezone('UTC', "timestamp"), '%a %b ')
         || lpad(CAST(day(timezone('UTC', "timestamp")) AS VARCHAR), 2, ' ')
         || strftime(timezone('UTC', "timestamp"), ' %H:%M:%S UTC %Y') AS publish_date
FROM ingress_topic
"""


def _all_logs(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [log(spark, folder, name) for name in LOGS])


def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the four logs with key and value as text, nothing parsed."""
    return as_text(_all_logs(spark, folder))


def replay_from_offset(spark: SparkSession, folder: str, starts: dict | None = None, default="earliest") -> DataFrame:
    """Module-load records at or after a start offset per partition."""
    return from_offsets(log(spark, folder, MODLOAD), starts, default)


def log_dedup(spark: SparkSession, folder: str, name: str = MODLOAD) -> DataFrame:
    """One record per log position, written back as a clean log and read back."""
    out = new_folder(spark, "dedup")
    write_log(drop_landed_twice(log(spark, folder, name)), out, mode="errorifexists")
    return read_log(spark, out)


def publish_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each ingress record's time as epoch-second text and as date-command text."""
    return log(spark, folder, INGRESS).select(
        "partition", "offset",
        epoch_text(F.col("timestamp")).alias("publish_epoch"),
        date_command_text(F.col("timestamp")).alias("publish_date"),
    )


def processing_log(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Records of the four logs that do not decode, with the reason, appended to the rejects table ``store``."""
    store = store or new_folder(spark, "processing-log")
    rejects(_all_logs(spark, folder)).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def envelope_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Queue payloads restored to text, with a JSON object test and field count."""
    return queue.unwrap(table(spark, folder, QUEUE))


def jsonl_load(
    spark: SparkSession, folder: str, topic: str = "osinfo_raw", load_time: str = BACKFILL_TIME, log_path: str | None = None
) -> DataFrame:
    """Uploaded JSON lines appended to the log of ``topic``; returns the appended records.

    ``log_path`` is the log folder to append to. Its records stay as they are,
    and new offsets start above them. By default the host log is copied to a new
    folder first, because the input folder is only read.
    """
    if log_path is None:
        log_path = new_folder(spark, topic)
        write_log(log(spark, folder, OSINFO), log_path)
    existing = read_log(spark, log_path)
    lines = lines_as_log(
        table(spark, folder, UPLOADS), topic=topic, load_time=load_time, base_offsets=next_offsets(existing)
    )
    # Positions are assigned once, in a stored copy, so that the log and the result agree.
    loaded = new_folder(spark, "jsonl")
    write_log(lines, loaded)
    write_log(read_log(spark, loaded), log_path)
    return read_log(spark, loaded)


def inventory_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded host facts appended to the host log; the host table rebuilt from it.

    The upload lands after every existing record, with offsets above each
    partition's last, so the record order puts it last. Within the upload the
    last line by (file, line number) wins. The host table is then the latest
    record per host over the whole log.
    """
    existing = log(spark, folder, OSINFO)
    partitions = 1
    appended_path = new_folder(spark, "backfill")
    appended = lines_as_log(
        table(spark, folder, UPLOADS),
        topic="osinfo_raw",
        load_time=BACKFILL_TIME,
        partitions=partitions,
        base_offsets=next_offsets(existing),
    )
    write_log(appended, appended_path)
    whole = existing.unionByName(read_log(spark, appended_path))
    return T.host_table(whole).drop("_rowtime")


def host_facts_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Latest host facts stored in a table keyed by computer name; a later load replaces a host's facts."""
    rows = T.host_table(log(spark, folder, OSINFO)).drop("_rowtime")
    target = KeyedTable(spark, new_folder(spark, "hosts"), ["computer_name"], on_conflict="update")
    target.write(rows)
    return target.read()


def derived_rows(ingress: DataFrame) -> DataFrame:
    """Process starts with a host, keyed by host: the stored process-start stream."""
    return rekey(T.procstarts(ingress), "computer_name")


def drop_system_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The stored process starts without record key and record time."""
    return drop_fields(derived_rows(log(spark, folder, INGRESS)), ["_rowkey", "_rowtime"])


def keyed_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Process starts stored one row per (computer_name, process_guid), first arrival kept."""
    rows = derived_rows(log(spark, folder, INGRESS)).drop("_rowkey")
    payload = [f.name for f in PROCSTART.fields]
    target = KeyedTable(spark, new_folder(spark, "procstarts"), ["computer_name", "process_guid"])
    target.write(rows.select(*payload, *RECORD_ORDER), order=RECORD_ORDER)
    return target.read().select(*payload)


def serving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched module loads of the logs with the record order that decides between rows of one key."""
    pairs = T.modload_pairs(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO))
    return T.modload_enriched_from_pairs(pairs, keep=PAIR_ORDER)


def store_enriched_loads(rows: DataFrame, target: KeyedTable) -> DataFrame:
    """Writes enriched module loads into a serving table and returns the table."""
    target.write(rows, order=PAIR_ORDER)
    return target.read().select(*T.MODLOAD_ENRICHED_COLUMNS)


def sink_primary_key(spark: SparkSession, folder: str, key=(*SERVING_KEY, "mod_path")) -> DataFrame:
    """Enriched module loads keyed by a caller-given field list, first row kept."""
    target = KeyedTable(spark, new_folder(spark, "serving-by-key"), list(key))
    return store_enriched_loads(serving_rows(spark, folder), target)


def serving_table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table rebuilt from the first offset of every log into an empty table."""
    target = KeyedTable(spark, new_folder(spark, "serving"), SERVING_KEY)
    target.create(serving_rows(spark, folder).drop(*PAIR_ORDER).schema)
    out = store_enriched_loads(serving_rows(spark, folder), target)
    out.createOrReplaceTempView("serving_table")
    return spark.sql("SELECT * FROM serving_table")


def modload_to_table(spark: SparkSession, folder: str, target: KeyedTable) -> DataFrame:
    """Enriched module loads written into an existing serving table, stored rows kept."""
    out = store_enriched_loads(serving_rows(spark, folder), target)
    out.createOrReplaceTempView("serving_table")
    return spark.sql("SELECT * FROM serving_table")


def modload_upsert(spark: SparkSession, folder: str, target: KeyedTable) -> DataFrame:
    """Enriched module loads upserted into the serving table, newest row winning."""
    assert target.on_conflict == "update"
    return store_enriched_loads(serving_rows(spark, folder), target)


def _payment_table(spark: SparkSession, folder: str, on_conflict: str) -> DataFrame:
    rows = P.transactions(log(spark, folder, INGRESS), keep=list(RECORD_ORDER))
    target = KeyedTable(spark, new_folder(spark, "payments"), PAYMENT_KEY, on_conflict)
    target.write(rows, order=RECORD_ORDER)
    return target.read().select(*P.TRANSACTION_COLUMNS)


def transactions_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Split payments stored in a new table keyed by (type, amount, timestamp), first kept."""
    return _payment_table(spark, folder, "ignore")


def transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Split payments upserted into the keyed payment table, last record kept."""
    return _payment_table(spark, folder, "update")


def sink_auto_create(spark: SparkSession, folder: str) -> DataFrame:
    """Creates the payment table from the rows' schema and reports its columns."""
    rows = P.transactions(log(spark, folder, INGRESS))
    target = KeyedTable(spark, new_folder(spark, "payments"), PAYMENT_KEY)
    target.write(rows)
    return target.columns_report()


def payments_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Queue messages landed as they came, split as payments and stored by key.

    The landed log keeps each payload's bytes, base64 included, with the
    encoding as the record key; reading the log restores the payload text.
    """
    messages = table(spark, folder, QUEUE).where(F.col("payload").isNotNull())
    landed = as_log(
        messages.select("payload", "payload_encoding"),
        key=F.encode(F.col("payload_encoding"), "UTF-8"),
        value=F.encode(F.col("payload"), "UTF-8"),
        topic="ingress",
        timestamp=F.current_timestamp(),
        partition=F.lit(0),
        order=["payload", "payload_encoding"],
    )
    log_path = new_folder(spark, "landed")
    write_log(landed, log_path)
    text = queue.payload_text(F.col("value").cast("string"), F.col("key").cast("string"))
    rows = P.transactions(read_log(spark, log_path).withColumn("value", text), keep=list(RECORD_ORDER))
    target = KeyedTable(spark, new_folder(spark, "payments"), PAYMENT_KEY)
    target.write(rows, order=RECORD_ORDER)
    return target.read().select(*P.TRANSACTION_COLUMNS)


def json_sink(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Host-keyed process starts written back as a keyed JSON log of ``partitions`` log partitions."""
    rows = derived_rows(log(spark, folder, INGRESS))
    payload = [f.name for f in PROCSTART.fields]
    out = new_folder(spark, "procstart_by_host")
    write_log(keyed_json_log(rows, "_rowkey", payload, topic="procstart_by_host", partitions=partitions), out)
    return read_log(spark, out)


def keyed_json_log(rows: DataFrame, key: str, payload: list[str], *, topic: str, partitions: int) -> DataFrame:
    """Decoded rows as log records keyed by ``key``, with ``payload`` as a JSON object."""
    return as_log(
        rows,
        key=F.encode(F.col(key), "UTF-8"),
        value=F.encode(json_value(payload), "UTF-8"),
        topic=topic,
        timestamp=F.col("_rowtime"),
        partition=key_partition(F.col(key), partitions),
        order=list(RECORD_ORDER),
    )


def avro_transcode(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched module loads rewritten as Avro files and read back."""
    out = new_folder(spark, "avro")
    write_avro(T.modload_enriched(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO)), out)
    return read_avro(spark, out)


def avro_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored Avro stream read with the schema from its files only."""
    out = new_folder(spark, "avro")
    write_avro(T.modload_enriched(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO)), out)
    return read_avro(spark, out)


def avro_stream_upgrade(spark: SparkSession, folder: str, switch: str = "2024-03-15 00:00:00", store: str | None = None) -> DataFrame:
    """Enriched module loads kept as an Avro stream that gains five fields while in use; returns the whole stream.

    Pairs whose module load is older than ``switch`` (UTC) come from a first writer that knows
    the 14 columns, all others from a second one that also writes what only the wide record has.
    """
    stream = AvroStream(spark, store or new_folder(spark, "avro-stream"))
    pairs = T.modload_pairs(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO), ("ip_address", "caption", "version", "agent_id"))
    before = F.col("m__rowtime") < F.lit(f"{switch} UTC").cast("timestamp")
    stream.append(T.modload_enriched_from_pairs(pairs.where(before)), "narrow")
    added = {"m_timestamp": "ts_modload", "p_parent_create_time": "ts_procstart_parent", "p_parent_md5": "parent_md5", "p_parent_process_guid": "parent_process_guid", "p_agent_id": "agent_id"}
    stream.append(T.modload_enriched_from_pairs(pairs.where(~before), keep=[F.col(c).alias(name) for c, name in added.items()]), "wide")
    return stream.read()


def enriched_process_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched process events written as Avro records and read back."""
    out = new_folder(spark, "avro")
    write_avro(PR.enriched_process(log(spark, folder, INGRESS), log(spark, folder, HOSTINFO)), out)
    return read_avro(spark, out)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``SELECT *`` over the serving table registered for SQL."""
    table(spark, folder, SERVING_STORE).createOrReplaceTempView("modload_store")
    return spark.sql("SELECT * FROM modload_store")


def table_limit(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Any ``n`` rows of the serving table."""
    table(spark, folder, SERVING_STORE).createOrReplaceTempView("modload_store")
    return spark.sql(f"SELECT * FROM modload_store LIMIT {int(n)}")
