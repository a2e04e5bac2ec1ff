"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampNTZType, TimestampType

TABLES = [
    "feed_lines", "feed_rules", "tweet_records", "player_states", "teams", "player_changes",
    "listing_states", "sample_lines", "ticket_events",
]


def canon(value):
    """A comparable form: times as UTC text, numbers rounded, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    """Rows of a Spark result with times rendered as UTC wall-clock text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, (TimestampType, TimestampNTZType)):
            cols.append(F.transform(F.col(f"`{f.name}`"), lambda x: F.date_format(x, "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    rows = df.select(*cols).collect()
    return df.columns, Counter(tuple(canon(v) for v in r) for r in rows)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = list(rel.columns)
    table = rel.arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    rows = table.to_pylist()
    return names, Counter(tuple(canon(r[n]) for n in names) for r in rows)


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {sum((expected - actual).values())}: {missing}\nextra {sum((actual - expected).values())}: {extra}"


def write_tables(spark, folder: str, tables: dict[str, tuple[list, str]]) -> str:
    """Write small built tables as ``folder/<name>.parquet`` and return ``folder``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
