"""Exact duplicate texts, found by comparing content-defined chunk recipes.

Every text is cut into chunks at places that its own words choose, so equal
passages give equal chunks wherever they stand. A text's recipe is the ordered
list of its chunk identifiers, a few bytes for each kilobyte of text. Texts are
read once; only recipes are shuffled and compared.

A 64-bit chunk hash is an identifier only while it stands for one content. The
distinct pairs of hash and SHA-256 digest verify that; recipes that hold a hash
of two contents are told apart by the digest of the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import new_run_dir
from matchday.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk has 256 to 4096 characters and ends after a word that ends in one of
# these letter pairs, or at the longest length, or with the text.
CHUNK = r"(?s).{256,4096}?(?:(?<=ng|re|st|en|au|os|té) |\z)|.{4096}|.+\z"


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 of the normalised text, and its chunks' hashes
    and digests in order. Null counts as the empty text, which has no chunk."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    chunks = F.transform(
        F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
        lambda chunk: F.struct(F.xxhash64(chunk).alias("hash"), F.unhex(F.sha2(chunk, 256)).alias("digest")),
    )
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), chunks.alias("chunks")
    )


def exact_copy_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to the kind and amount of white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of the equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` (of the text with each
    run of white space as one space). Null and empty texts are equal. A row
    without a doc_id is kept only if no equal text has one. Rows that share
    both doc_id and text share their decision. An empty table gives no rows."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "exact_copies")
    chunk_recipes(docs).write.parquet(f"{folder}/recipes")
    recipes = spark.read.parquet(f"{folder}/recipes")
    contents = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.hash", "chunk.digest").distinct()
    shared = contents.groupBy("hash").agg(F.count("*").alias("contents")).where("contents > 1")
    # About one hash in 2^64 / chunks stands for two contents, so this list stays short.
    unverified = shared.agg(F.collect_list("hash")).scalar()
    texts = recipes.select(
        "doc_id", "text_sha256", F.col("chunks.hash").alias("recipe"),
        F.when(F.arrays_overlap("chunks.hash", unverified), F.col("text_sha256")).otherwise("").alias("tie"),
    )
    groups = texts.groupBy("recipe", "tie").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Written, so that the join deals out both sides anew and can split a large group.
    groups.write.parquet(f"{folder}/groups")
    return texts.join(spark.read.parquet(f"{folder}/groups"), ["recipe", "tie"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    return exact_copy_groups(read_table(spark, tables, "documents"))
