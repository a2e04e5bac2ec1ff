"""Shared setup for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.session import use_utc
from matchday.sources import read_table


def prepare(spark: SparkSession) -> None:
    """Session settings every query relies on.

    Days and hours are UTC, and a JSON object that repeats a key keeps the
    last value, as standard JSON readers do, instead of being unreadable.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)
