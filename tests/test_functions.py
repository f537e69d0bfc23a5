"""String, cast and time functions on the documented examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventweave.functions import text as X
from eventweave.plans.processes import file_extension, name_pieces


def one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "amount,head,tail,value",
    [
        ("$125.0", "$", "125.0", Decimal("125.00")),
        ("$1.005", "$", "1.005", Decimal("1.01")),
        ("125.0", "1", "25.0", Decimal("25.00")),
        ("€12.5", "€", "12.5", Decimal("12.50")),
        (" $5", " ", "$5", None),
        ("$1,250.00", "$", "1,250.00", None),
        ("$-0.125", "$", "-0.125", Decimal("-0.13")),
        ("$12345678.00", "$", "12345678.00", None),
        ("$", "$", "", None),
        ("", "", "", None),
    ],
)
def test_split_amount(spark, amount, head, tail, value):
    h, t = X.split_amount(F.lit(amount))
    assert one(spark, h) == head
    assert one(spark, t) == tail
    assert one(spark, X.money(t)) == value


@pytest.mark.parametrize(
    "name,pieces,ext",
    [
        ("a.b.exe", ["a", "b", "exe"], "b"),
        ("a.exe", ["a", "exe"], "exe"),
        ("a.", ["a", ""], ""),
        (".a", ["", "a"], "a"),
        ("a..b", ["a", "", "b"], ""),
        ("abc", ["abc"], None),
        ("", [""], None),
        ("ａ．ｅｘｅ", ["ａ．ｅｘｅ"], None),
    ],
)
def test_split_and_extension(spark, name, pieces, ext):
    assert one(spark, name_pieces(F.lit(name))) == pieces
    assert one(spark, file_extension(F.lit(name))) == ext


def test_lengths(spark):
    assert one(spark, X.char_length(F.lit("résumé 文档"))) == 9
    assert one(spark, X.byte_length(F.lit("résumé 文档"))) == len("résumé 文档".encode())


def test_publish_times(spark):
    ts = F.lit(dt.datetime(2024, 3, 1, 0, 0, 5)).cast("timestamp")
    assert one(spark, X.epoch_text(ts)) == "1709251205"
    assert one(spark, X.date_command_text(ts)) == "Fri Mar  1 00:00:05 UTC 2024"
