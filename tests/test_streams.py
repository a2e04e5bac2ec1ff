"""Streaming jobs: restarts, replays, file limits and stream-equals-batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from matchday.sources import read_table, read_table_stream
from matchday.sources.tables import TABLE_SCHEMAS


def _split_copy(src_file: str, folder: str, parts: int) -> list[str]:
    """Copy a table file into ``parts`` files of ``folder``, returned in order."""
    table = pq.read_table(src_file)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _batch_counts(df, clock, size, key):
    return Counter(
        (r.window_start, r.player, r.mentions)
        for r in df.groupBy(F.window(clock, size).alias("w"), F.col(key).alias("player"))
        .agg(F.count(F.lit(1)).alias("mentions"))
        .select(F.col("w.start").alias("window_start"), "player", "mentions")
        .collect()
    )


def test_read_landed_feed_files_and_parse(spark, scratch_dir):
    from matchday.operators.feed import accepted, parse_lines
    from matchday.sources.feed import read_feed

    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    # Made-up feed lines for the test: one good post, a blank and a broken line.
    good = '{"data": {"id": "7", "text": "a \\\\ b", "created_at": "2026-03-01T00:00:00Z", "context_annotations": []}}'
    with open(os.path.join(folder, "stream-000.jsonl"), "w") as out:
        out.write(good + "\n\n{broken\n")
    batch = read_feed(spark, folder)
    assert batch.count() == 3
    parsed = parse_lines(batch)
    assert [r.text for r in accepted(parsed).collect()] == ["a \\ b"]
    assert sorted(r.reason for r in parsed.where("reason IS NOT NULL").collect()) == ["blank", "malformed"]
    stream = read_feed(spark, folder, streaming=True)
    q = stream.writeStream.format("memory").queryName("landed_feed").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("landed_feed").count() == 3


def _one_message_a_batch(spark, folder, rows):
    """Made-up messages of one player, each in a file of its own, read in the given order."""
    os.makedirs(f"{folder}/tweet_records.parquet")
    for i, (ts, created) in enumerate(rows):
        record = [("tweets", 0, i, ts, '"k"', f'"{i}"', '"t"', f'"{created:%Y-%m-%dT%H:%M:%S}.000Z"', ['"Ann"'])]
        spark.createDataFrame(record, TABLE_SCHEMAS["tweet_records"]).coalesce(1).write.parquet(f"{folder}/staged/{i}")
        part = next(name for name in os.listdir(f"{folder}/staged/{i}") if name.endswith(".parquet"))
        shutil.copy(f"{folder}/staged/{i}/{part}", f"{folder}/tweet_records.parquet/{i}.parquet")
        os.utime(f"{folder}/tweet_records.parquet/{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    return read_table_stream(spark, folder, "tweet_records", max_files_per_trigger=1)
