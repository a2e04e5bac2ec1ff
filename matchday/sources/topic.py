"""The message topic as a source and a sink.

With a Kafka connector on the classpath the topic is a Kafka topic: values
are JSON records, keys the quoted post ids. Without one, the topic is a
folder of Parquet files with the same record columns, which is how the
warehouse's own jobs and tests exchange records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Record layout carried in each message value.
RECORD_SCHEMA = "id string, tweet string, created_at string, players array<string>"


def read_topic(spark: SparkSession, location: str, fmt: str = "parquet", schema: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of records.

    ``fmt="kafka"`` reads ``location`` as the topic name (pass
    ``kafka.bootstrap.servers`` and ``startingOffsets`` in ``options``) and
    decodes each value; any file format reads the folder at ``location``
    with ``schema``.
    """
    options = options or {}
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").option("subscribe", location).options(**options).load()
        return raw.select(
            "topic", "partition", "offset", F.col("timestamp").alias("ts"),
            F.col("key").cast("string").alias("key"),
            F.from_json(F.col("value").cast("string"), RECORD_SCHEMA).alias("r"),
        ).select("topic", "partition", "offset", "ts", "key", "r.*")
    reader = spark.readStream.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.load(location)


def publish_records(records: DataFrame, location: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> None:
    """Publish one batch of records, each keyed by its quoted post id.

    ``fmt="kafka"`` writes ``key`` and a JSON ``value`` to the topic named
    ``location``; a file format appends the record columns to the folder.
    """
    options = options or {}
    if fmt == "kafka":
        records.select(
            F.col("key"),
            F.to_json(F.struct("id", "tweet", "created_at", "players")).alias("value"),
        ).write.format("kafka").option("topic", location).options(**options).save()
    else:
        records.write.mode("append").format(fmt).options(**options).save(location)
