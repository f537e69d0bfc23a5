"""Lenient JSON decoding as Spark column expressions.

Telemetry arrives as JSON text written by many sensors. Field names come in
mixed case, a field may be given twice (the last one counts), numbers arrive as
text and some values are not JSON objects at all. Spark's struct-typed
``from_json`` matches names by case and turns ``"12"`` into NULL for an INT
column, so decoding here parses each value once into an ordered list of
``(lower-cased name, JSON text)`` pairs and picks every declared column from
that list. Everything stays inside the JVM; no Python runs per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, IntegerType, LongType, MapType, StringType, StructType

# Strict JSON: no single quotes, no NaN or Infinity.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A name that no payload can hold: it marks the end of a payload and numbers kept as text.
_MARK = uuid.uuid4().hex
_WRAPPED = ArrayType(MapType(StringType(), StringType()))
# A number whose text Spark's JSON parser does not keep.
_REWRITTEN_NUMBER = r"[:,\[]\s*(?:-?[0-9]+[.eE]|-0)"
# What precedes the next number outside strings, then that number.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
)

# Whole numbers with optional sign and surrounding blanks; ASCII digits only.
INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Plain decimal numbers: digits with an optional point and fraction digits, or
# a point and digits, with optional sign and surrounding blanks.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$"


def _exact_numbers(text: Column) -> Column:
    """``text`` with its JSON numbers as marked strings, if any number has a fraction, an exponent or is ``-0``.

    Spark's parser rewrites such numbers (``1.50`` becomes ``1.5``); strings stay as they are.
    """
    return F.when(text.rlike(_REWRITTEN_NUMBER), F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2"')).otherwise(text)


def _unmarked(value: Column) -> Column:
    """A field's text with the marks of :func:`_exact_numbers` removed, also inside nested values."""
    return F.when(value.contains(_MARK), F.regexp_replace(value, f'"{_MARK}([^"]*)"|{_MARK}', "$1")).otherwise(value)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is valid UTF-8 holding exactly one JSON object.

    A leading byte-order mark, an array, a bare scalar, empty or truncated text
    and text after the object are not objects. NULL text gives false.
    """
    return object_fields(text).isNotNull()


def object_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as ``array<struct<k, v>>``.

    ``k`` is the field name in lower case and ``v`` its value as text: strings
    unescaped, numbers and booleans exactly as written, nested values as JSON,
    JSON null as NULL. Fields keep their order, repeats included. The result is
    NULL when ``text`` is not one JSON object (see :func:`is_json_object`).

    Spark's parser stops after the first value and ignores the rest, so the
    text is parsed as the first element of a list whose second and last element
    is a mark: it is found there only when the text is one complete value.
    """
    wrapped = F.concat(F.lit("["), _exact_numbers(text), F.lit(f',{{"{_MARK}":1}}]'))
    parsed = F.from_json(wrapped, _WRAPPED, _JSON_OPTIONS)
    # A lambda over a one-element array names the parsed value, so that it is parsed once.
    entries = F.transform(
        F.array(parsed),
        lambda p: F.when(
            (F.size(p) == 2) & F.get(p, F.lit(1))[_MARK].isNotNull(),
            F.transform(
                F.map_entries(F.get(p, F.lit(0))),
                lambda e: F.struct(F.lower(e["key"]).alias("k"), _unmarked(e["value"]).alias("v")),
            ),
        ),
    )
    return F.when(F.is_valid_utf8(text), entries[0])


def field_text(fields: Column, name: str) -> Column:
    """The text of field ``name`` (any case) in ``fields``; the last repeat wins."""
    matches = F.filter(fields, lambda e: e["k"] == F.lit(name.lower()))
    return F.try_element_at(matches, F.lit(-1))["v"]


def parse_int(text: Column, data_type: DataType = IntegerType()) -> Column:
    """Whole-number text as an integer, NULL when it is not one or out of range.

    Accepts optional surrounding blanks and a sign, then ASCII digits: ``' 12'``
    gives 12; ``'x'``, ``'1.5'``, ``'1e3'`` and ``''`` give NULL.
    """
    return F.regexp_extract(text, INT_TEXT, 1).try_cast(data_type)


def parse_decimal(text: Column, precision: int = 9, scale: int = 2) -> Column:
    """Plain decimal text as exact ``DECIMAL(precision, scale)``.

    Rounds half away from zero (``'1.005'`` gives 1.01, ``'-0.125'`` gives
    -0.13) and gives NULL when the value does not fit, or when the text is not a
    plain decimal (thousands separators, exponents, stray characters).
    """
    return F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast(DecimalType(precision, scale))


def coerce(text: Column, data_type: DataType) -> Column:
    """Converts field text to a column type under the lenient rules."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (IntegerType, LongType)):
        return parse_int(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type.precision, data_type.scale)
    return text.try_cast(data_type)


def decode_fields(fields: Column, schema: StructType) -> list[Column]:
    """One column per field of ``schema``, read from ``fields`` by name."""
    return [coerce(field_text(fields, f.name), f.dataType).alias(f.name.lower()) for f in schema.fields]


def distinct_field_count(fields: Column) -> Column:
    """Number of distinct field names, compared ignoring case."""
    return F.size(F.array_distinct(F.transform(fields, lambda e: e["k"])))
