"""Batch jobs of the payment flow and the string and cast functions it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweave.jobs.inputs import INGRESS, log
from eventweave.plans import payments as P


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Payments split into currency sign and exact decimal value."""
    return P.transactions(log(spark, folder, INGRESS))


def fn_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Amount text sliced into its first character and the rest."""
    return P.amount_parts(log(spark, folder, INGRESS))


def fn_len_minus_one(spark: SparkSession, folder: str) -> DataFrame:
    """Amount length in characters minus one."""
    return P.amount_rest_length(log(spark, folder, INGRESS))


def fn_cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Text after the currency sign read as DECIMAL(9,2)."""
    return P.amount_values(log(spark, folder, INGRESS))
