"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns documents
again; the last returns where each piece of them goes. Every stage's result is
written as Parquet and read back, so a stage that fails can be run again from
files, and no plan grows longer than one stage.

Every row is a document of its own, also if it has no doc_id or shares one; of
rows that are equal in text, one stays. A null text counts as empty. Columns
other than doc_id, text and source pass through, whatever their names. An empty
table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.exact_copies import exact_copy_groups
from matchday.llm.mixing import mixed_sizes
from matchday.llm.near_copies import near_copy_groups
from matchday.llm.packing import TOKENIZER_FILE, pack_documents
from matchday.llm.toxicity import fit_toxicity, toxicity
from matchday.session import new_run_dir
from matchday.sources.tables import read_table


def _new_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not use."""
    while name in docs.columns:
        name += "_"
    return name


def _with_row_ids(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a column that names each row, and that column's name.

    It is doc_id as long as no row lacks one or shares it. Otherwise rows are
    numbered, and written so that the numbers last."""
    row = _new_name(docs, "row")
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    path = new_run_dir(spark, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def _kept(spark: SparkSession, docs: DataFrame, grouping: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The one document of each group that a grouping keeps."""
    rows, row = _with_row_ids(spark, docs)
    groups = grouping(rows.select(F.col(row).alias("doc_id"), "text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    model = fit_toxicity(docs, read_table(spark, tables, "labels"))
    return docs.where(toxicity("text", model, spark) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(spark, docs, exact_copy_groups)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, which share 80 % of their shingles or more."""
    return _kept(spark, docs, lambda rows: near_copy_groups(rows, percent=80))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights.

    A document that the mix takes in part stays if that is at least half of it.
    One without words has nothing to take and goes."""
    rows, row = _with_row_ids(spark, docs)
    number = _new_name(docs, "times")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = mixed_sizes(rows.select(F.col(row).alias("doc_id"), "text", "source")).where("taken > 0")
    taken = mixed.select(F.col("doc_id").alias(row), times.alias(number)).where(F.col(number) > 0)
    repeated = rows.join(taken, row).withColumn(number, F.explode(F.sequence(F.lit(1), number)))
    return repeated.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, folder = read_table(spark, tables, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
