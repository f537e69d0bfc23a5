"""Lookup (as-of) joins and interval joins between keyed record streams.

Both joins here are inner equi-joins on a key with a condition on record time.
Neither lets one busy key gather in one task:

* :func:`lookup_join` turns each table version into a validity interval,
  ordering versions within ``(key, time bucket)`` rather than per key, and
  joins on ``(key, time bucket)``, so a busy key spreads over its buckets.
* :func:`interval_join` adds a time bucket twice as wide as the bound to the
  join key and copies each row of one side into the buckets it can reach, at
  most two, so pairs are only formed within reach of each other.

Adaptive execution chooses by measured bytes whether a side is broadcast, and
splits what is still skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweave.schemas import RECORD_ORDER, ROWTIME

_MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400
# Time buckets of a lookup join: as many at most, or one a day if those are fewer.
MOST_BUCKETS = 32


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _bucket(micros: Column, width_us: int | Column) -> Column:
    return F.floor(micros / (width_us if isinstance(width_us, Column) else F.lit(width_us))).cast("long")


def time_bucket(micros: Column, seconds: int) -> Column:
    """Number of the stretch of ``seconds`` that a time in microseconds falls into."""
    return _bucket(micros, seconds * _MICROS_PER_SECOND)


def validity_intervals(
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str = ROWTIME,
    order: Sequence[str] = RECORD_ORDER,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Adds ``_valid_to``: the record time of the key's next version, NULL for the newest.

    A version applies to times ``t`` with ``_rowtime <= t < _valid_to``. Among
    versions with equal record time the later one in ``order`` wins, because
    the earlier one gets an empty interval. Key columns must not be NULL.

    The next version is found in two steps so that a key with very many
    versions never sorts in one task: versions are ordered within
    ``(key, time bucket)``, and the last version of a bucket ends where the
    key's next non-empty bucket begins. That hand-over uses a table of one row
    per key and bucket, which stays small however many versions a key has.
    """
    keys = list(keys)
    v = versions.withColumn("_vb", _bucket(_micros(time_col), bucket_seconds * _MICROS_PER_SECOND))
    in_bucket = Window.partitionBy(*keys, "_vb").orderBy(*order)
    v = v.withColumn("_valid_to", F.lead(F.col(time_col)).over(in_bucket))
    starts = v.groupBy(*keys, "_vb").agg(F.min(time_col).alias("_vb_start"))
    next_start = starts.withColumn(
        "_next_start", F.lead("_vb_start").over(Window.partitionBy(*keys).orderBy("_vb"))
    ).drop("_vb_start")
    return (
        v.join(next_start, on=[*keys, "_vb"], how="inner")
        .withColumn("_valid_to", F.coalesce(F.col("_valid_to"), F.col("_next_start")))
        .select(*versions.columns, "_valid_to")
    )


def lookup_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    span: Column | None = None,
    time_col: str = ROWTIME,
    version_time_col: str = ROWTIME,
    order: Sequence[str] = RECORD_ORDER,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Gives each event the version of its key that was newest at the event's time.

    An event takes the newest version with record time at or before its own; on
    equal times the version counts as earlier, and among versions the later one
    in ``order`` wins. Events without a version drop, and events with a NULL key
    never match. ``versions`` holds the key columns, its ordering columns and the
    columns to attach, which must not clash with event columns except the keys.

    ``span`` holds the times between which all events lie, such as the oldest
    and newest record time of their log (see :func:`time_span`); by default the
    events are read once more to find them.

    Returns the event columns followed by the version's non-key columns,
    without the version's ordering columns.

    Plan: versions become validity intervals within ``span``. Intervals are cut
    into time buckets and joined on ``(key, bucket)``, so a busy key spreads over
    its buckets. Buckets widen with the span: a version never has more than
    ``MOST_BUCKETS`` rows and one, so the table that Spark may broadcast stays in
    proportion to the versions that it measured.
    """
    keys = list(keys)
    span = time_span(events, time_col) if span is None else span
    v = versions_by_bucket(versions, keys, span, version_time_col, order, bucket_seconds).alias("_v")
    e = events.withColumn("_t_us", _micros(time_col)).withColumn("_bucket", _bucket(F.col("_t_us"), _bucket_width(span, bucket_seconds))).alias("_e")
    cond = [F.col(f"_e.{k}") == F.col(f"_v.{k}") for k in [*keys, "_bucket"]]
    cond += [F.col("_e._t_us") >= F.col("_v._from_us"), F.col("_e._t_us") < F.col("_v._to_us")]
    payload = [c for c in versions.columns if c not in keys and c not in order and c != version_time_col]
    return e.join(v, on=cond, how="inner").select(*[F.col(f"_e.{c}") for c in events.columns], *[F.col(f"_v.{c}") for c in payload])


def _bucket_width(span: Column, least_seconds: int) -> Column:
    return F.greatest(F.lit(least_seconds * _MICROS_PER_SECOND), F.ceil((_micros(span["last"]) - _micros(span["first"])) / F.lit(MOST_BUCKETS)))


def versions_by_bucket(
    versions: DataFrame,
    keys: Sequence[str],
    span: Column,
    time_col: str = ROWTIME,
    order: Sequence[str] = RECORD_ORDER,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Each version once per time bucket of ``span`` in which it is valid: ``_bucket``, ``_from_us``, ``_to_us`` and its columns."""
    keys, width = list(keys), _bucket_width(span, bucket_seconds)
    live = versions
    for k in keys:
        live = live.where(F.col(k).isNotNull())
    intervals = validity_intervals(live, keys, time_col, order, bucket_seconds).select(
        *keys,
        F.greatest(_micros(time_col), _micros(span["first"])).alias("_from_us"),
        F.least(_micros("_valid_to"), _micros(span["last"]) + F.lit(1)).alias("_to_us"),
        *[c for c in versions.columns if c not in keys and c not in order and c != time_col],
    ).where(F.col("_to_us") > F.col("_from_us"))
    return intervals.withColumn("_bucket", F.explode(F.sequence(_bucket(F.col("_from_us"), width), _bucket(F.col("_to_us") - F.lit(1), width))))


def time_span(rows: DataFrame, time_col: str = "timestamp") -> Column:
    """The smallest and largest ``time_col`` of ``rows``, ``first`` and ``last``, as a scalar subquery, which reads that column alone."""
    return rows.agg(F.struct(F.min(time_col).alias("first"), F.max(time_col).alias("last"))).scalar()


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    *,
    left_time: str,
    right_time: str,
    within_seconds: int,
    pair_time: str | None = None,
) -> DataFrame:
    """Every pair with equal keys and record times at most ``within_seconds`` apart.

    The bound is inclusive and symmetric. Repeated rows give repeated pairs;
    NULL keys never match. ``keys`` pairs a left column with a right column;
    the two inputs must not share other column names. ``pair_time`` names an
    added column holding the later of the two record times.

    Buckets are ``2 * within_seconds`` wide. The left side, usually the smaller,
    is copied into the one or two buckets that its bound touches; each right row
    lands in one, so each pair is formed once.
    """
    width = within_seconds * _MICROS_PER_SECOND
    l_us, r_us = "_l_us", "_r_us"
    first, last = (_bucket(F.col(l_us) + F.lit(reach), 2 * width) for reach in (-width, width))
    lb = left.withColumn(l_us, _micros(left_time)).withColumn("_l_bucket", F.explode(F.sequence(first, last)))
    rb = right.withColumn(r_us, _micros(right_time)).withColumn("_r_bucket", _bucket(F.col(r_us), 2 * width))
    cond = [lb[lk] == rb[rk] for lk, rk in keys]
    cond += [
        lb["_l_bucket"] == rb["_r_bucket"],
        F.abs(lb[l_us] - rb[r_us]) <= F.lit(width),
    ]
    joined = lb.join(rb, on=cond, how="inner")
    out = [lb[c] for c in left.columns] + [rb[c] for c in right.columns]
    if pair_time:
        out.append(F.greatest(lb[left_time], rb[right_time]).alias(pair_time))
    return joined.select(*out)
