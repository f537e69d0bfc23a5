"""Tables over keyed streams: the newest whole record per key.

A table is the latest record per key of a keyed stream, in record order
``(_rowtime, _partition, _offset)``. A newer record replaces the whole row, so
a NULL field never falls back to an older value. The reduction is a
``max_by`` aggregate, which Spark runs as a partial aggregate before the
shuffle: a busy key is reduced map-side to one row per input partition and
never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.schemas import RECORD_ORDER

_ROW = "_row"
_ORDER = "_order"


def latest_by_key(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = RECORD_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-NULL key: the record last in ``order``, whole row.

    ``columns`` chooses what is kept (default: every column). Key columns come
    first in the output, then the kept columns in their input order.
    """
    keys = list(keys)
    cols_in_order = [c for c in (columns or records.columns) if c not in keys]
    keyed = records
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    reduced = keyed.groupBy(*keys).agg(
        F.max_by(F.struct(*cols_in_order), F.struct(*order)).alias(_ROW)
    )
    return reduced.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in cols_in_order])


def as_of(records: DataFrame, keys: Sequence[str], instant, time_col: str = "_rowtime", **kwargs) -> DataFrame:
    """The table as it stood at ``instant``: only records at or before it count."""
    return latest_by_key(records.where(F.col(time_col) <= F.lit(instant).cast("timestamp")), keys, **kwargs)


def with_deletes(
    records: DataFrame,
    keys: Sequence[str],
    alive: str,
    order: Sequence[str] = RECORD_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Latest record per key, where a last record with ``alive`` false deletes the key.

    ``records`` includes tombstones (and other deleting records) with
    ``alive = false``. A later live record brings the key back.
    """
    table = latest_by_key(records, keys, order, columns=[*(columns or records.columns), alive])
    return table.where(F.col(alive)).drop(alive)
