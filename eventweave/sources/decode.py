"""Typed streams over a JSON log, and the processing log of records that fail.

``decode`` lays a declared schema over a log's JSON values: one row per value
that is a JSON object, with the payload columns and the record's system columns
``_rowkey``, ``_rowtime``, ``_partition`` and ``_offset``. Records that fail go
to :func:`rejects`, so that accepted rows plus rejects plus tombstones always
account for every input record. Both work on batch and streaming DataFrames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweave.functions import json as J
from eventweave.schemas import TOPICS
from eventweave.sources.log import record_columns

_FIELDS = "_fields"
# What became of a record; see with_outcome().
ACCEPTED, REJECTED, TOMBSTONE, MARKER = "accepted", "rejected", "tombstone", "marker"


def decode(log: DataFrame, schema: StructType, *, value: str = "value", keep: list[str] | None = None, payload_time: str | None = None) -> DataFrame:
    """Decodes each JSON value of ``log`` under ``schema``.

    Field names match columns ignoring case; of repeated names the last wins;
    absent fields and JSON null are NULL; extra fields are ignored. A STRING
    column takes text as is and numbers or booleans as their JSON text; an INT
    column takes a whole number, or text holding one, within range, else NULL.
    A NULL value or one that is not a JSON object yields no row.

    ``keep`` lists further input columns to carry through unchanged.
    ``payload_time`` names a payload field of epoch seconds that becomes the
    record time, for records whose log time is only the time they were landed.
    """
    fields = J.object_fields(F.col(value).cast("string"))
    parsed = log.select(*record_columns(log), *(keep or []), fields.alias(_FIELDS))
    # Parse each value once: a filter on a decoded column would otherwise be
    # pushed below this projection with the parse copied into it. The optimizer
    # pushes no filter through an observed row count.
    parsed = parsed.observe(f"decoded-{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("records"))
    parsed = parsed.where(F.col(_FIELDS).isNotNull())
    carried = [c for c in parsed.columns if c != _FIELDS]
    decoded = parsed.select(*J.decode_fields(F.col(_FIELDS), schema), *carried)
    return decoded.withColumn("_rowtime", F.timestamp_seconds(payload_time)) if payload_time else decoded


def _reject_reason(value: Column, keyed: Column, is_object: Column) -> Column:
    text = value.cast("string")
    return (
        F.when(value.isNull() & keyed, F.lit(None))
        .when(value.isNull(), F.lit("null value on an unkeyed topic"))
        .when(~F.is_valid_utf8(text), F.lit("invalid UTF-8"))
        .when(text.startswith("﻿"), F.lit("leading byte-order mark"))
        .when(F.trim(text) == "", F.lit("empty value"))
        .when(~is_object, F.lit("not one JSON object"))
    )


def _keyed_topic(topic: Column, keyed_topics: list[str] | None) -> Column:
    names = keyed_topics if keyed_topics is not None else [t for t, keyed in TOPICS.items() if keyed]
    return topic.isin(names) if names else F.lit(False)


def rejects(log: DataFrame, *, keyed_topics: list[str] | None = None, stage: str = "decode") -> DataFrame:
    """The processing log: one row per record that does not decode.

    A NULL value on a keyed topic is a tombstone, not a reject; on an unkeyed
    topic it is a reject. Columns: topic, partition, offset, stage, reason, raw
    (the value as text, NULL for a NULL value).
    """
    reason = _reject_reason(F.col("value"), _keyed_topic(F.col("topic"), keyed_topics), J.is_json_object(F.col("value").cast("string")))
    return log.select(
        "topic",
        "partition",
        "offset",
        F.lit(stage).alias("stage"),
        reason.alias("reason"),
        F.col("value").cast("string").alias("raw"),
    ).where(F.col("reason").isNotNull())


def with_outcome(log: DataFrame, schema: StructType | None = None, *, keyed_topics: list[str] | None = None, stage: str = "decode") -> DataFrame:
    """Every record of ``log`` with what became of it, so that one pass feeds a typed stream and its processing log.

    ``outcome`` is ``accepted`` for a value that is one JSON object, ``rejected``
    for one that :func:`rejects` would report, ``tombstone`` for a NULL value on a
    keyed topic and ``marker`` for the control records that end a replay (their
    partition is negative). Before it come the system columns, ``topic``,
    ``stage``, ``reason`` and ``raw``, the value of a rejected record as text, and
    then the payload: the columns of ``schema``, all NULL unless accepted, or
    without a schema the untouched ``value`` of accepted records.
    """
    fields = J.object_fields(F.col("value").cast("string"))
    parsed = log.select(*record_columns(log), "topic", "value", fields.alias(_FIELDS))
    # As in decode(), the observed count keeps later filters from repeating the parse.
    parsed = parsed.observe(f"sorted-{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("records"))
    reason = _reject_reason(F.col("value"), _keyed_topic(F.col("topic"), keyed_topics), F.col(_FIELDS).isNotNull())
    marker = F.col("_partition") < 0
    told = parsed.withColumn("reason", F.when(~marker, reason)).withColumn(
        "outcome",
        F.when(marker, MARKER).when(F.col("reason").isNotNull(), REJECTED).when(F.col("value").isNull(), TOMBSTONE).otherwise(ACCEPTED),
    )
    rejected = F.col("reason").isNotNull()
    payload = J.decode_fields(F.col(_FIELDS), schema) if schema else [F.when(~rejected, F.col("value")).alias("value")]
    return told.select(
        "_rowkey", "_rowtime", "_partition", "_offset", "topic",
        F.when(rejected, F.lit(stage)).alias("stage"), "reason", F.when(rejected, F.col("value").cast("string")).alias("raw"),
        *payload, "outcome",
    )


def tombstones(log: DataFrame, *, keyed_topics: list[str] | None = None) -> DataFrame:
    """Records with a NULL value on a keyed topic."""
    return log.where(F.col("value").isNull() & _keyed_topic(F.col("topic"), keyed_topics))
