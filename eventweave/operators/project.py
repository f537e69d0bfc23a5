"""Row filters, rekeying and column naming for record streams.

These are narrow transformations: Spark fuses them into the scan's stage and
pushes the filters as far down as the decoded columns allow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweave.schemas import ROWKEY


def require(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keeps rows where every listed column is not NULL; empty text passes."""
    out = records
    for c in columns:
        out = out.where(F.col(c).isNotNull())
    return out


def rekey(records: DataFrame, column: str, key: str = ROWKEY) -> DataFrame:
    """Makes ``column`` (as text) the record key. Rows with a NULL value stay."""
    return records.withColumn(key, F.col(column).cast("string"))


def drop_fields(records: DataFrame, names: Iterable[str]) -> DataFrame:
    """Removes the listed columns; names that are absent are ignored."""
    present = [n for n in names if n in records.columns]
    return records.drop(*present)


def join_output_names(left: StructType, right: StructType, left_alias: str, right_alias: str) -> list[tuple[str, str, str]]:
    """Names of an unaliased join output selecting every column of both sides.

    A name present in both schemas (ignoring case) becomes
    ``<alias>_<name>`` in lower case; others keep their lower-case name. Both
    full schemas decide, so a shared name is prefixed even when only one side's
    column is later selected. Returns ``(output name, alias, field)`` in order:
    left columns first, then right.
    """
    shared = {f.name.lower() for f in left.fields} & {f.name.lower() for f in right.fields}
    out = []
    for schema, alias in ((left, left_alias), (right, right_alias)):
        for f in schema.fields:
            low = f.name.lower()
            out.append((f"{alias}_{low}" if low in shared else low, alias, f.name))
    return out
