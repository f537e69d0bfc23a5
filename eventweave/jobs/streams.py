"""Streaming jobs: each reads logs as streams and runs to the end of them.

A job takes ``logs``, mapping each input table name to a stream in the log
layout or to a log folder whose new files are new records. It runs its query
with the ``availableNow`` trigger and returns what the query wrote, read back.

``store`` names the folder that keeps a job's output and, beside it, its
progress and state. A job called again with the same ``store`` resumes where it
stopped and adds to the same output, and other jobs can read that output as a
stream. Without ``store`` a run keeps its output in a new folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventweave.jobs.inputs import HOSTINFO, INGRESS, MODLOAD, OSINFO
from eventweave.operators.project import rekey
from eventweave.operators.tables import latest_by_key
from eventweave.plans import payments as P
from eventweave.plans import processes as PR
from eventweave.plans import telemetry as T
from eventweave.schemas import PAYMENT_KEY, PROCSTART, RECORD_ORDER
from eventweave.session import new_folder
from eventweave.sinks.avro import AVRO_FORMAT, AvroStream, read_avro_stream
from eventweave.sinks.jdbc import LiveTable
from eventweave.sinks.keyed_table import KeyedTable, null_key
from eventweave.sinks.log_writer import LiveLog, json_value, key_partition
from eventweave.sources.log import read_log, read_log_stream
from eventweave.sources.queue import payload_text
from eventweave.streaming import flow, live
from eventweave.streaming.late import PunctualLog
from eventweave.streaming.runner import DEFAULT_LATENESS, ProgressLog, query_id, run_to_end, start, watermarked
from eventweave.streaming.stored import StoredStreams

# Allowed lateness when replaying stored logs, wide enough for their disorder.
REPLAY_LATENESS = "4 days"
# Name of the stored stream of process starts keyed by host.
PROCSTART_BY_HOST = "procstart_by_host"

# Input table name to a stream in the log layout, or to a log folder.
Logs = Mapping[str, "str | DataFrame"]


def _stream(spark: SparkSession, logs: Logs, name: str, lateness: str | None = REPLAY_LATENESS) -> DataFrame:
    source = logs[name]
    return watermarked(read_log_stream(spark, source) if isinstance(source, str) else source, lateness)


def _store(spark: SparkSession, store: str | None) -> str:
    return store.rstrip("/") if store else new_folder(spark, "live")


def run_and_read(stream: DataFrame, name: str, store: str | None = None) -> DataFrame:
    """Runs ``stream`` to the end into the Parquet folder ``name`` of ``store`` and reads the folder."""
    store = _store(stream.sparkSession, store)
    run_to_end(stream, checkpoint=f"{store}/{name}-checkpoint", path=f"{store}/{name}")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{store}/{name}")


def procstart_enriched_stream(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Live process starts enriched with the host facts current at their time."""
    s = live.live_procstart_enriched(_stream(spark, logs, INGRESS), _stream(spark, logs, OSINFO))
    return run_and_read(s, "procstart-enriched", store)


def stateful_lookup(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Live module loads with the host facts current at their time."""
    s = live.live_loads_with_host_facts(_stream(spark, logs, MODLOAD), _stream(spark, logs, OSINFO))
    return run_and_read(s, "loads-with-hosts", store)


def enriched_process_stream(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Live process events with their host's user and address."""
    s = live.live_enriched_process(_stream(spark, logs, INGRESS), _stream(spark, logs, HOSTINFO))
    return run_and_read(s, "enriched-process", store)


def _live_inputs(spark: SparkSession, logs: Logs, lateness: str = REPLAY_LATENESS):
    return (
        _stream(spark, logs, INGRESS, lateness),
        _stream(spark, logs, MODLOAD, lateness),
        _stream(spark, logs, OSINFO, lateness),
    )


def modload_enriched_stream(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Live module loads paired with live enriched process starts."""
    return run_and_read(live.live_modload_enriched(*_live_inputs(spark, logs)), "modload-enriched", store)


def modload_enriched_wide_stream(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """The 18-column enriched module-load records from live streams."""
    return run_and_read(live.live_modload_enriched_wide(*_live_inputs(spark, logs)), "modload-wide", store)


def stateful_interval_join(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Live enriched starts and module loads of one host within two hours."""
    return run_and_read(live.live_host_pairs(*_live_inputs(spark, logs)), "host-pairs", store)


def late_data(spark: SparkSession, logs: Logs, lateness: str = "10 minutes") -> DataFrame:
    """The live pairing under a short lateness, with the rows dropped as too late.

    Returns one row per stateful operator and micro-batch: rows dropped by the
    watermark, rows still held in state and rows emitted by the query.
    """
    stream = live.live_modload_enriched(*_live_inputs(spark, logs, lateness))
    name = f"late-pairs-{uuid.uuid4().hex[:12]}"
    progress_log = ProgressLog(name)
    spark.streams.addListener(progress_log)
    try:
        store = _store(spark, None)
        run_to_end(stream, checkpoint=f"{store}/late-pairs-checkpoint", path=f"{store}/late-pairs", name=name)
        progress_log.ended.wait(timeout=60)
    finally:
        spark.streams.removeListener(progress_log)
    rows = []
    for progress in progress_log.batches:
        for i, op in enumerate(progress.get("stateOperators", [])):
            rows.append(
                (
                    int(progress["batchId"]),
                    f"{i}:{op.get('operatorName', '')}",
                    int(op.get("numRowsDroppedByWatermark", 0)),
                    int(op.get("numRowsTotal", 0)),
                    int(progress.get("sink", {}).get("numOutputRows", 0) or 0),
                )
            )
    return spark.createDataFrame(
        rows, "batch_id INT, operator STRING, rows_dropped_by_watermark BIGINT, rows_in_state BIGINT, rows_emitted BIGINT"
    )


def _run(queries: StoredStreams, stop_after_batches: int | None) -> None:
    """Runs ``queries`` to the end of their input, or stops all once the first has finished so many micro-batches."""
    try:
        queries.catch_up() if stop_after_batches is None else queries.run_for(stop_after_batches)
    finally:
        queries.stop()


def telemetry_flow_live(spark: SparkSession, logs: Logs, store: str | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """The telemetry flow as a chain of named stored streams; returns its last one, enriched module loads kept as Avro."""
    store = _store(spark, store)
    ingress, modload, osinfo = (_stream(spark, logs, name, None) for name in (INGRESS, MODLOAD, OSINFO))
    _run(flow.start_telemetry_flow(spark, ingress, modload, osinfo, store, REPLAY_LATENESS), stop_after_batches)
    return flow.enriched_loads(spark, store)


def late_rows(spark: SparkSession, logs: Logs, store: str | None = None, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The telemetry flow under a short lateness, with the records that came too late for it kept.

    Returns those records: topic, partition, offset, timestamp and value. What
    the flow made of all others is its last stream in ``store``.
    """
    store = _store(spark, store)
    split = {name: PunctualLog(spark, f"{store}/arrivals/{name}", lateness) for name in (INGRESS, MODLOAD, OSINFO)}
    for name, log in split.items():
        log.take(_stream(spark, logs, name, None), f"{store}/arrivals-checkpoint/{name}")
    _run(flow.start_telemetry_flow(spark, *(log.in_time() for log in split.values()), store, lateness), None)
    late = [log.records().where("late").select("topic", "partition", "offset", "timestamp", "value") for log in split.values()]
    return reduce(DataFrame.unionByName, late)


def processing_log_live(spark: SparkSession, logs: Logs, store: str | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """All records of the logs kept with what became of them; returns the counts per topic and partition."""
    store = _store(spark, store)
    _run(flow.start_processing_log(spark, {name: _stream(spark, logs, name, None) for name in logs}, store), stop_after_batches)
    return flow.record_accounts(spark, store, list(logs))


def transactions_stream(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Live payments split into currency sign and decimal value; no state."""
    return run_and_read(P.transactions(_stream(spark, logs, INGRESS, None)), "transactions", store)


def process_events_stream(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Live process events with file extension and integer pid; no state."""
    return run_and_read(PR.process_events(_stream(spark, logs, INGRESS, None)), "process-events", store)


def derived_stream(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Host-keyed process starts kept as a stored stream, then read as a stream."""
    starts = rekey(T.procstarts(_stream(spark, logs, INGRESS, None)), T.HOST)
    store = _store(spark, store)
    run_and_read(starts, PROCSTART_BY_HOST, store)
    reader = spark.readStream.schema(starts.schema).parquet(f"{store}/{PROCSTART_BY_HOST}")
    return run_and_read(reader, f"{PROCSTART_BY_HOST}-copy", store)


def json_sink(spark: SparkSession, logs: Logs, store: str | None = None, partitions: int = 8, stop_after_batches: int | None = None) -> DataFrame:
    """Live process starts written back as a JSON log keyed by host, in ``partitions`` log partitions; returns the log."""
    starts = rekey(T.procstarts(_stream(spark, logs, INGRESS, None)), T.HOST)
    records = starts.select(
        F.encode("_rowkey", "UTF-8").alias("key"),
        F.encode(json_value([f.name for f in PROCSTART.fields]), "UTF-8").alias("value"),
        F.lit(PROCSTART_BY_HOST).alias("topic"),
        key_partition(F.col("_rowkey"), partitions).alias("partition"),
        F.col("_rowtime").alias("timestamp"),
        "_partition", "_offset",
    )
    store = _store(spark, store)
    log = LiveLog(spark, f"{store}/{PROCSTART_BY_HOST}_json")
    _run_maybe_interrupted(records, f"{store}/{PROCSTART_BY_HOST}_json-checkpoint", lambda batch, number: log.append(batch, number, ["_partition", "_offset"]), stop_after_batches)
    return read_log(spark, log.batches.path)


def push_query(
    spark: SparkSession,
    logs: Logs,
    callback: Callable[[DataFrame, int], None] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Hands every new split-payment row to ``callback``, micro-batch by micro-batch.

    Without a callback the rows are kept in a folder, one sub-folder per
    micro-batch, which a replayed batch overwrites; the folder is returned.
    """
    stream = P.transactions(_stream(spark, logs, INGRESS, None))
    store = _store(spark, store)
    out = f"{store}/pushed"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_to_end(stream, checkpoint=f"{store}/pushed-checkpoint", foreach_batch=callback or keep)
    if callback is not None:
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(out).select(*P.TRANSACTION_COLUMNS)


def table_changelog(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """The latest-per-host table kept live; returns the last change emitted per host.

    Each micro-batch emits one row per host it touched (update mode). The
    changes are kept by micro-batch; the newest change per host is the table.
    """
    changes = live.host_changelog(_stream(spark, logs, OSINFO))
    store = _store(spark, store)
    out = f"{store}/host-changes"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/_batch={batch_id}")

    run_to_end(changes, checkpoint=f"{store}/host-changes-checkpoint", foreach_batch=keep, output_mode="update")
    emitted = spark.read.schema(StructType(changes.schema.fields + [StructField("_batch", LongType())])).parquet(out)
    return latest_by_key(emitted, [T.HOST], order=["_batch"], columns=T.host_table_columns()).select(*T.host_table_columns())


def topic_fan_out(spark: SparkSession, logs: Logs, store: str | None = None) -> DataFrame:
    """Three typed streams over one topic, each with its own query and checkpoint."""
    ingress = _stream(spark, logs, INGRESS, None)
    members = {
        "procstart": T.procstarts(ingress),
        "transaction": P.payment_records(ingress),
        "process": PR.process_records(ingress),
    }
    store = _store(spark, store)
    outs = []
    for name, stream in members.items():
        rows = stream.select(F.lit(name).alias("stream"), F.col("_partition").alias("partition"), F.col("_offset").alias("offset"))
        outs.append(run_and_read(rows, f"fan-out-{name}", store))
    return outs[0].unionByName(outs[1]).unionByName(outs[2])


def payments_to_table_live(spark: SparkSession, logs: Logs, target: KeyedTable, stop_after_batches: int | None = None, checkpoint: str | None = None) -> str:
    """Streams split payments into a keyed table; returns the checkpoint used.

    With ``stop_after_batches`` the query is stopped once that many
    micro-batches have committed, as an interrupted run would be.
    """
    rows = P.transactions(_stream(spark, logs, INGRESS, None), keep=list(RECORD_ORDER))
    checkpoint = checkpoint or new_folder(spark, "payments-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        target.write(batch, order=RECORD_ORDER, batch=f"{query_id(batch)}-{batch_id}")

    _run_maybe_interrupted(rows, checkpoint, write, stop_after_batches)
    return checkpoint


def payments_flow_live(spark: SparkSession, messages: DataFrame, target: LiveTable, store: str, stop_after_batches: int | None = None, partitions: int = 8) -> DataFrame:
    """Queue messages carried live through a landed log and an Avro stream of payments into a database table.

    Each step resumes from ``store``. Rows with a NULL key part go to the folder
    ``payment_rejects`` of the store. Returns the database table.
    """
    landed = LiveLog(spark, f"{store}/landed")
    records = messages.where(F.col("payload").isNotNull()).select(
        F.encode("payload_encoding", "UTF-8").alias("key"), F.encode("payload", "UTF-8").alias("value"),
        F.lit("ingress").alias("topic"), F.pmod(F.xxhash64("payload"), F.lit(partitions)).cast("int").alias("partition"), F.current_timestamp().alias("timestamp"),
    )
    _run_maybe_interrupted(records, f"{store}/landed-checkpoint", lambda batch, number: landed.append(batch, number, ["value", "key"]), stop_after_batches)

    text = payload_text(F.col("value").cast("string"), F.col("key").cast("string"))
    payments = P.transactions(read_log_stream(spark, landed.batches.path).withColumn("value", text))
    stream = AvroStream(spark, f"{store}/payments")
    folder = stream.open("queue", payments.schema)
    run_to_end(payments, checkpoint=f"{store}/payments-checkpoint", path=folder, fmt=AVRO_FORMAT)

    def deliver(batch: DataFrame, number: int) -> None:
        batch.where(null_key(target.key)).write.mode("overwrite").parquet(f"{store}/payment_rejects/batch={number}")
        target.deliver(batch, number)

    delivered = spark.readStream.format(AVRO_FORMAT).schema(stream.schema()).load(folder)
    _run_maybe_interrupted(delivered, f"{store}/delivered-checkpoint", deliver, stop_after_batches)
    return target.read().select(*P.TRANSACTION_COLUMNS)


def _run_maybe_interrupted(stream: DataFrame, checkpoint: str, write, stop_after_batches: int | None) -> None:
    if stop_after_batches is None:
        run_to_end(stream, checkpoint=checkpoint, foreach_batch=write)
        return
    query = start(stream.sparkSession, stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True))
    while query.isActive and len(query.recentProgress) < stop_after_batches:
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def resume_from_checkpoint(spark: SparkSession, logs: Logs) -> DataFrame:
    """The keyed payment table streamed, stopped after one micro-batch and resumed."""
    target = KeyedTable(spark, new_folder(spark, "payments"), PAYMENT_KEY)
    checkpoint = payments_to_table_live(spark, logs, target, stop_after_batches=1)
    payments_to_table_live(spark, logs, target, checkpoint=checkpoint)
    return target.read().select(*P.TRANSACTION_COLUMNS)


PAIR_ORDER = ["m__rowtime", "m__partition", "m__offset", "p__rowtime", "p__partition", "p__offset"]


def serving_table_live(spark: SparkSession, logs: Logs, target: KeyedTable, stop_after_batches: int | None = None, checkpoint: str | None = None) -> str:
    """Streams enriched module loads into the serving table; returns the checkpoint."""
    rows = live.live_modload_enriched(*_live_inputs(spark, logs), keep=PAIR_ORDER)
    checkpoint = checkpoint or new_folder(spark, "serving-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        target.write(batch, order=PAIR_ORDER, batch=f"{query_id(batch)}-{batch_id}")

    _run_maybe_interrupted(rows, checkpoint, write, stop_after_batches)
    return checkpoint


def avro_scan_stream(spark: SparkSession, avro_path: str) -> DataFrame:
    """A stored Avro stream read to its end, schema taken from its files."""
    return run_and_read(read_avro_stream(spark, avro_path), "avro-copy")
