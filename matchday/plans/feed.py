"""Queries over the landed post feed (``feed_lines``, ``feed_rules``).

The feed is parsed once per line with row-local expressions; only the
reports that group (per hour, per entity, per post id) shuffle, and they
pre-aggregate map-side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.functions import iso_instant, remove_quotes, strict_cast, surrogate_key
from matchday.operators.feed import (
    accepted,
    athlete_names,
    matching_tags,
    parse_lines,
    rejected,
    rules_literal,
    topic_records,
)
from matchday.operators.incremental import materialize
from matchday.plans.common import table
from matchday.session import new_run_dir


def parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(table(spark, tables_dir, "feed_lines"))


def tagged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted posts with the tags of the rules they match."""
    rules = rules_literal(table(spark, tables_dir, "feed_rules"))
    return accepted(parsed_feed(spark, tables_dir)).withColumn("tags", matching_tags(rules))


REJECT_COLUMNS = ["line_id", "received_at", "value", "reason"]


def route_feed(spark: SparkSession, tables_dir: str) -> str:
    """Parse the feed once and write each line where it belongs: topic records
    of accepted lines that match a rule to ``route=records``, rejected lines
    with their reason to ``route=rejects``. Returns the new folder of both."""
    job = new_run_dir(spark, "feed_routing")
    rules = rules_literal(table(spark, tables_dir, "feed_rules"))
    rejects = F.col("reason").isNotNull()
    tagged = parsed_feed(spark, tables_dir).withColumn("tags", F.when(~rejects, matching_tags(rules)))
    lines = topic_records(tagged.where(rejects | (F.size("tags") > 0)), "received_at", "value", "reason")
    routed = lines.withColumn("value", F.when(rejects, F.col("value"))).withColumn(
        "route", F.when(rejects, "rejects").otherwise("records")
    )
    routed.write.partitionBy("route").parquet(job)
    return job


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot become records, each with the first failing reason,
    written to a table of their own."""
    target = new_run_dir(spark, "feed_rejects")
    rejects = rejected(parsed_feed(spark, tables_dir)).select(*REJECT_COLUMNS)
    return materialize(rejects, "feed_rejects", "table", target)


def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat typed row per accepted line; rules play no part."""
    return accepted(parsed_feed(spark, tables_dir)).select(
        "line_id",
        "tweet_id",
        "text",
        iso_instant("created_at_text").alias("created_at"),
        "lang",
        F.size("annotations").alias("annotations"),
        "received_at",
    )


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted line with the tags of all rules it matches (maybe none)."""
    return tagged_feed(spark, tables_dir).select("line_id", "tags")


def extract_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete names of every accepted line, in order, repeats kept."""
    return accepted(parsed_feed(spark, tables_dir)).select(
        "line_id", athlete_names().alias("players")
    )


def kept_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records of accepted lines matching at least one rule (batch form)."""
    tagged = tagged_feed(spark, tables_dir).where(F.size("tags") > 0)
    return topic_records(tagged)


def fact_rows(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Mention fact rows from topic records: one per players element.

    Quotes are removed everywhere (backslashes stay), the id becomes a
    bigint (a non-integer fails the job) and the key hashes id and player.
    ``carry`` columns of the records follow the fact columns.
    """
    carry = carry or []
    exploded = records.select(
        *carry,
        strict_cast(remove_quotes("id"), "bigint", "post id").alias("tweet_id"),
        remove_quotes("tweet").alias("tweet"),
        F.explode("players").alias("_player"),
    )
    return exploded.select(
        surrogate_key(F.col("tweet_id").cast("string"), remove_quotes("_player")).alias("tweet_key"),
        "tweet_id",
        "tweet",
        remove_quotes("_player").alias("player"),
        *carry,
    )


def feed_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which athletes each kept post mentions, as cleaned fact rows, built
    from the records table of the routing step (rejects go to their own)."""
    routed = spark.read.parquet(route_feed(spark, tables_dir))
    return fact_rows(routed.where(F.col("route") == "records"))


def feed_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept posts per rule tag and UTC arrival hour."""
    tagged = tagged_feed(spark, tables_dir)
    return (
        tagged.select(
            F.date_trunc("hour", "received_at").alias("hour_start"),
            F.explode("tags").alias("tag"),
        )
        .groupBy("hour_start", "tag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def feed_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour, lines kept, filtered by the rules, or rejected by reason."""
    rules = rules_literal(table(spark, tables_dir, "feed_rules"))
    parsed = parsed_feed(spark, tables_dir)
    outcome = F.coalesce(
        F.col("reason"),
        F.when(F.size(matching_tags(rules)) > 0, F.lit("kept")).otherwise(F.lit("filtered")),
    )
    return (
        parsed.select(F.date_trunc("hour", "received_at").alias("hour_start"), outcome.alias("outcome"))
        .groupBy("hour_start", "outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _annotation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted(parsed_feed(spark, tables_dir)).select(
        "line_id", "received_at", F.explode("annotations").alias("a")
    ).select(
        "line_id",
        "received_at",
        F.col("a.domain_id").alias("domain_id"),
        F.col("a.entity_id").alias("entity_id"),
        F.col("a.name").alias("name"),
    )


def entity_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated entities with their usual name and activity span.

    Annotations are counted by entity and name first, so only one row per
    spelling is left to choose the usual name from: the most frequent one that
    is not null, ties going to the smallest in code point order. A line counts as
    a post of an entity at the entity's first annotation in it.
    """
    entity = F.transform("annotations", lambda a: F.struct(a["domain_id"], a["entity_id"]))
    anns = accepted(parsed_feed(spark, tables_dir)).select(
        "received_at", entity.alias("entities"), F.posexplode("annotations").alias("pos", "a")
    ).select(
        "received_at", "a.domain_id", "a.entity_id", "a.name",
        (F.array_position("entities", F.get("entities", "pos")) == F.col("pos") + 1).cast("int").alias("first"),
    )
    per_name = anns.groupBy("domain_id", "entity_id", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("first").alias("posts"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    usual = F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name"))
    return per_name.groupBy("domain_id", "entity_id").agg(
        F.sum("n").alias("annotations"),
        F.sum("posts").alias("posts"),
        F.min_by("name", usual).alias("name"),
        F.count("name").alias("names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def player_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes whose name is written in two or more exact forms."""
    anns = _annotation_rows(spark, tables_dir).where(
        (F.col("domain_id") == "60") & F.col("name").isNotNull()
    )
    per_name = anns.groupBy("entity_id", "name").agg(F.count(F.lit(1)).alias("annotations"))
    w = Window.partitionBy("entity_id")
    return (
        per_name.withColumn("_names", F.count(F.lit(1)).over(w))
        .where(F.col("_names") >= 2)
        .select("entity_id", "name", "annotations")
    )


def resent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids that arrived on two or more accepted lines."""
    posts = accepted(parsed_feed(spark, tables_dir))
    return (
        posts.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            # All copies are identical exactly when the least and greatest agree.
            (F.min("value") == F.max("value")).alias("identical"),
        )
        .where(F.col("copies") >= 2)
        .select("tweet_id", "copies", "first_line_id", "last_line_id", "identical")
    )


def dedup_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its first accepted arrival, with the copy count."""
    posts = accepted(parsed_feed(spark, tables_dir))
    first = F.min_by(
        F.struct(
            "line_id",
            "received_at",
            "text",
            iso_instant("created_at_text").alias("created_at"),
        ),
        "line_id",
    )
    return (
        posts.groupBy("tweet_id")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select(
            "tweet_id",
            "f.line_id",
            "f.received_at",
            "f.text",
            "f.created_at",
            "copies",
        )
    )


# Rank accuracy of the latency percentiles.
LATENCY_ACCURACY = 10_000


def feed_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour, how long kept posts took from creation to
    arrival: the count of kept lines and approximate p50/p95 of
    ``received_at - created_at`` in seconds (posts whose creation time
    cannot be read are counted but have no latency)."""
    tagged = tagged_feed(spark, tables_dir).where(F.size("tags") > 0)
    latency = (F.unix_micros("received_at") - F.unix_micros(iso_instant("created_at_text"))) / F.lit(1e6)
    q = F.percentile_approx(latency, [0.5, 0.95], LATENCY_ACCURACY)
    return (
        tagged.groupBy(F.date_trunc("hour", "received_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
        .select("hour_start", "posts", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))
    )
