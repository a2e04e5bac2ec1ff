"""The feed side as one job, and the change of its rule set."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.feed import accepted, matching_tags, parse_lines, rules_literal, topic_records
from matchday.plans.common import prepare, table
from matchday.plans.streams import DEFAULT_RECORDS_PER_FILE, feed_counts_job
from matchday.session import new_run_dir
from matchday.sources import read_table_stream
from matchday.sources.topic import publish_records, read_topic
from matchday.streaming.jobs import (
    LANDING_SCHEMA,
    TOPIC_RECORD_COLUMNS,
    TOPIC_RECORD_SCHEMA,
    archive_stream,
    compact_archive_files,
    ingest_feed_stream,
    land_stream,
    read_archive,
)

TOPIC = "tweets"
TOPIC_PARTITIONS = 6
COMPACT_EVERY_SECONDS = 600.0


def topic_messages(records: DataFrame) -> DataFrame:
    """Address the records of a topic kept as files like messages of a broker.

    Posts are spread over the partitions by key, and the number of the feed line
    is the offset, so a record that is published again keeps its address."""
    partition = F.pmod(F.xxhash64("key"), F.lit(TOPIC_PARTITIONS)).cast("int")
    return records.withColumns({"topic": F.lit(TOPIC), "partition": partition, "offset": F.col("line_id")})


def deliver_feed(lines: DataFrame, rules: DataFrame, root: str,
                 compact_every: float = COMPACT_EVERY_SECONDS) -> DataFrame:
    """Run every job of the feed side below ``root`` until the feed is drained.

    Feed lines go to the topic or the rejects, and the topic to the landing
    table, the archive and the live counts, which are returned. The archive is
    compacted every ``compact_every`` seconds while it is written, and at the
    end. Each job has a checkpoint of its own: a run after a stop, or on the same
    lines, goes on where the last one ended and repeats nothing."""
    spark = lines.sparkSession
    ingest_feed_stream(lines, rules, f"{root}/topic", f"{root}/checkpoints/ingest")

    def records() -> DataFrame:
        return read_topic(spark, f"{root}/topic/records", schema=TOPIC_RECORD_SCHEMA)

    land_stream(topic_messages(records()), f"{root}/landed", f"{root}/checkpoints/land")
    with ThreadPoolExecutor(1) as pool:
        writing = pool.submit(archive_stream, topic_messages(records()), f"{root}/archive",
                              f"{root}/checkpoints/archive", DEFAULT_RECORDS_PER_FILE)
        while wait([writing], compact_every).not_done:
            compact_archive_files(spark, f"{root}/archive")
        writing.result()
    compact_archive_files(spark, f"{root}/archive")
    return feed_counts_job(records(), f"{root}/counts", f"{root}/checkpoints/counts")


def delivery_report(lines: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """What became of the lines of each landing file, by the outputs of :func:`deliver_feed`.

    Filtered lines leave no output, so they are found by the rules again: a line
    that a job loses is missing from the report's sums instead of hidden in them.
    All outputs are added up by line before they are by file, without a join."""
    spark = lines.sparkSession
    counts = ["lines", "rejected", "filtered", "published", "landed", "archived", "mentions"]

    def part(rows: DataFrame, line: str, *ones: str, source: str | None = None, mentions: str | None = None) -> DataFrame:
        values = {name: F.lit(1 if name in ones else 0).cast("bigint") for name in counts}
        if mentions:
            values["mentions"] = F.size(mentions).cast("bigint")
        file = F.col(source) if source else F.lit(None).cast("string")
        return rows.select(F.col(line).alias("line_id"), file.alias("source_file"), *[v.alias(k) for k, v in values.items()])

    unmatched = accepted(parse_lines(lines)).where(F.size(matching_tags(rules_literal(rules))) == 0)
    landed = spark.read.schema(LANDING_SCHEMA).parquet(f"{root}/landed")
    rejects = spark.read.schema("line_id bigint").parquet(f"{root}/topic/rejects")
    published = spark.read.schema("line_id bigint").parquet(f"{root}/topic/records")
    parts = part(lines, "line_id", "lines", source="source_file")
    for other in (
        part(rejects, "line_id", "rejected"),
        part(unmatched, "line_id", "filtered"),
        part(published, "line_id", "published"),
        part(landed, "__connect_offset", "landed", mentions="players"),
        part(read_archive(spark, f"{root}/archive"), "offset", "archived"),
    ):
        parts = parts.unionByName(other)
    sums = [F.sum(name).alias(name) for name in counts]
    per_line = parts.groupBy("line_id").agg(F.max("source_file").alias("source_file"), *sums)
    return per_line.groupBy("source_file").agg(*sums)


def feed_delivery(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The whole feed side as one job at ``root`` (by default a new folder), and
    per landing file how many lines were rejected, filtered and published, how
    many messages reached the landing table and the archive, and their mentions."""
    prepare(spark)
    root = root or new_run_dir(spark, "feed_delivery")
    rules = table(spark, tables_dir, "feed_rules")
    deliver_feed(read_table_stream(spark, tables_dir, "feed_lines"), rules, root)
    return delivery_report(table(spark, tables_dir, "feed_lines"), rules, root)


def rule_changes(lines: DataFrame, old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Records of the accepted lines that only one of two rule sets keeps.

    ``change`` is ``gained`` or ``lost``; ``tags`` are those of the new rules. One
    pass over the lines decides both sets."""
    posts = accepted(parse_lines(lines)).withColumns({
        "tags": matching_tags(rules_literal(new_rules)), "_old": matching_tags(rules_literal(old_rules)),
    })
    gained, kept = F.size("tags") > 0, F.size("_old") > 0
    changed = posts.where(gained != kept).withColumn("change", F.when(gained, "gained").otherwise("lost"))
    return topic_records(changed.withColumnRenamed("received_at", "ts"), "ts", "tweet_id", "change")


def backfill(changes: DataFrame, topic: str) -> None:
    """Publish the gained lines that the topic does not hold yet, each once.

    They get a folder beside those of the ingest job's batches."""
    held = changes.sparkSession.read.schema("line_id bigint").parquet(topic).select("line_id")
    gained = changes.where(F.col("change") == "gained").join(held, "line_id", "left_anti")
    publish_records(gained.select(*TOPIC_RECORD_COLUMNS), f"{topic}/batch=backfill")


def rule_change_backfill(spark: SparkSession, tables_dir: str, old_rules: list[int] | None = None,
                         new_rules: list[int] | None = None, root: str | None = None) -> DataFrame:
    """Replace the feed's rule set, publish the earlier posts that only the new
    rules keep, and list every post line whose fate changes.

    The topic below ``root`` (by default a new folder) is filled by the old rules
    first. Both sets are given by ``rule_id``; without them the smallest
    ``rule_id`` is the old set and all others are the new one."""
    prepare(spark)
    root = root or new_run_dir(spark, "rule_change_backfill")
    rules, lines = table(spark, tables_dir, "feed_rules"), table(spark, tables_dir, "feed_lines")
    first = rules.agg(F.min("rule_id")).scalar()
    old = rules.where(F.col("rule_id") == first if old_rules is None else F.col("rule_id").isin(old_rules))
    new = rules.where(F.col("rule_id") != first if new_rules is None else F.col("rule_id").isin(new_rules))
    ingest_feed_stream(read_table_stream(spark, tables_dir, "feed_lines"), old, f"{root}/topic", f"{root}/checkpoints/ingest")
    changes = f"{root}/changes"
    rule_changes(lines, old, new).write.mode("overwrite").parquet(changes)
    stored = spark.read.parquet(changes)
    backfill(stored, f"{root}/topic/records")
    return stored.select("line_id", "tweet_id", "change", "tags")
