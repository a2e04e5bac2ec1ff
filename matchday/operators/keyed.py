"""A stored table with one row per key, kept current batch by batch.

Rows are dealt into buckets by a hash of their key. A batch rewrites only the
buckets that hold its keys, so the work follows the batch and not the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import filesystem, fingerprint, read_markers, write_marker

FIRST_BUCKETS = 16
BUCKET_BYTES = 256_000_000  # buckets are split in two when they are larger than this on average


class KeyedTable:
    """Current rows by ``key`` under ``root``, for one writer at a time.

    ``_version=N/_bucket=B`` holds bucket B as batch N left it, and ``_commits/N``
    says which version of each bucket counts after batch N and which batches are
    in. A batch that stops half-way leaves the table as it was and can be run
    again. Older versions stay for readers that already started.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, bucket_bytes: int = BUCKET_BYTES):
        self.spark, self.root, self.key, self.bucket_bytes = spark, root.rstrip("/"), key, bucket_bytes
        commits = read_markers(spark, f"{self.root}/_commits")
        last = max(commits, default=None)
        state = json.loads(commits[last]) if last else {"versions": [0] * FIRST_BUCKETS, "batches": [], "bytes": 0}
        self.number = int(last or 0)
        self.versions: list[int] = state["versions"]  # of each bucket; 0 for one without rows
        self.batches: list[str] = state["batches"]
        self.bytes: int = state["bytes"]  # of a bucket, on average over those written last

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Rows of the given buckets (default all); ``None`` if there are none."""
        some = range(len(self.versions)) if buckets is None else buckets
        paths = [f"{self.root}/_version={self.versions[b]}/_bucket={b}" for b in some if self.versions[b]]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("_version", "_bucket")

    def apply(self, name: str, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Bring in a batch once; a ``name`` that was applied before changes nothing.

        ``merge(stored, batch)`` gets the stored rows of the buckets that the
        batch touches and returns what they hold from now on."""
        if name in self.batches:
            return
        count, touched = len(self.versions), None
        if self.bytes > self.bucket_bytes:
            count *= 2
        else:
            touched = [row[0] for row in batch.select(self._bucket(count)).distinct().collect()]
        number = self.number + 1
        path = f"{self.root}/_version={number}"
        merged = merge(self.read(touched), batch).withColumn("_bucket", self._bucket(count))
        merged.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(path)
        folder, files = filesystem(self.spark, path)
        written = [int(x.getPath().getName().partition("=")[2]) for x in files.listStatus(folder) if x.isDirectory()]
        versions = [0] * count if touched is None else [0 if b in touched else v for b, v in enumerate(self.versions)]
        for bucket in written:
            versions[bucket] = number
        size = fingerprint(self.spark, path)[2] // max(len(written), 1)
        state = {"versions": versions, "batches": [*self.batches, name], "bytes": size}
        write_marker(self.spark, f"{self.root}/_commits/{number:09d}", json.dumps(state))
        self.number, self.versions, self.batches, self.bytes = number, versions, state["batches"], size
