"""Landed feed files: one JSON object per line, as delivered by the provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed(spark: SparkSession, path: str, streaming: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of landed feed files with their arrival metadata.

    Returns ``received_at`` (the file's landing time), ``source_file`` and
    ``value`` (the raw line, blank and broken lines included), ready for
    :func:`matchday.operators.feed.parse_lines`. In streaming mode new files
    are picked up as they land.
    """
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.load(path)
    else:
        lines = spark.read.format("text").load(path)
    return lines.select(
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_path").alias("source_file"),
        "value",
    )
