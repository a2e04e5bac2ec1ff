"""Incremental loads: high-water marks, appends, upserts and schema guards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a full result as a temporary view, or as a Parquet table at ``path``."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    raise ValueError(f"unknown materialization {kind!r}")


def high_water_mark(df: DataFrame, col: str) -> Column:
    """Greatest value of ``col``, as a scalar subquery (null when empty)."""
    return df.select(F.max(col)).scalar()


def newer_than(df: DataFrame, col: str, mark: Column | None) -> DataFrame:
    """Rows strictly past the mark; a missing or null mark keeps everything.

    ``mark`` is a column expression, such as :func:`high_water_mark` of the
    target (a scalar subquery) or a constant.
    """
    if mark is None:
        return df
    return df.where(mark.isNull() | (F.col(col) > mark))


def days_of(df: DataFrame, col: str) -> list[str | None]:
    """UTC days of a time column in order, as text; null first if there is any.

    This is the list of daily loads, not data."""
    days = df.select(F.to_date(col).cast("string").alias("day")).distinct().orderBy("day")
    return [row.day for row in days.collect()]


def rows_of_day(df: DataFrame, col: str, day: str | None) -> DataFrame:
    """Rows of one of :func:`days_of`, as a range that the scan can push down."""
    if day is None:
        return df.where(F.col(col).isNull())
    start = F.lit(day).cast("date").cast("timestamp")
    return df.where((F.col(col) >= start) & (F.col(col) < start + F.expr("INTERVAL 1 DAY")))


def guard_schema(target_schema, batch: DataFrame, on_change: str = "fail") -> DataFrame:
    """Check a batch against the target's columns before loading it.

    ``fail`` raises when columns were added, removed or retyped (nullability
    is ignored); ``ignore`` keeps the target's columns.
    """
    want = [(f.name, f.dataType) for f in target_schema.fields]
    have = [(f.name, f.dataType) for f in batch.schema.fields]
    if on_change == "fail":
        if want != have:
            raise ValueError(f"schema change: target {want} vs new rows {have}")
        return batch
    if on_change == "ignore":
        return batch.select(*[F.col(n).cast(t) for n, t in want])
    raise ValueError(f"unknown on_change {on_change!r}")


def upsert(previous: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows whose key is in the batch and keep all others."""
    if previous is None:
        return batch
    return previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
