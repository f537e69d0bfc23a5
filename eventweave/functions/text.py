"""String, number and time helpers used by the record transforms.

All are built-in Spark expressions: positions count Unicode characters,
splits are literal, and failed conversions give NULL instead of stopping a job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweave.functions.json import parse_decimal, parse_int


def char_length(s: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(s)


def byte_length(s: Column) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(s)


def slice_text(s: Column, pos: int | Column, length: int | Column) -> Column:
    """Substring by 1-based character position."""
    pos = pos if isinstance(pos, Column) else F.lit(pos)
    length = length if isinstance(length, Column) else F.lit(length)
    return F.substring(s, pos, length)


def split_literal(s: Column, delimiter: str) -> Column:
    """Splits on every occurrence of a literal delimiter, keeping empty pieces."""
    return F.split(s, re.escape(delimiter), -1)


def piece(pieces: Column, index: int) -> Column:
    """Element at a 0-based index, NULL when the array is shorter or NULL."""
    return F.get(pieces, index)


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Splits amount text such as ``'$125.0'`` into its first character and rest.

    The first character is taken whatever it is, so ``'125.0'`` gives ``'1'``
    and ``'25.0'``.
    """
    head = slice_text(amount, 1, 1)
    tail = slice_text(amount, 2, char_length(amount) - 1)
    return head, tail


def money(text: Column) -> Column:
    """Plain decimal text as ``DECIMAL(9,2)``, rounded half away from zero."""
    return parse_decimal(text, 9, 2)


def int32(text: Column) -> Column:
    """Whole-number text as a 32-bit integer, NULL when it is not one."""
    return parse_int(text)


def epoch_text(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down, as decimal text."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("string")


def date_command_text(ts: Column) -> Column:
    """A timestamp written like the ``date`` command in UTC.

    Example: ``'Fri Mar  1 00:00:05 UTC 2024'``; the day is padded with a blank.
    The session time zone must be UTC.
    """
    day = F.lpad(F.dayofmonth(ts).cast("string"), 2, " ")
    return F.concat(
        F.date_format(ts, "EEE MMM "),
        day,
        F.date_format(ts, " HH:mm:ss 'UTC' yyyy"),
    )
