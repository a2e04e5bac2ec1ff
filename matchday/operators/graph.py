"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the least vertex around it."""
    around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (
        around.where("b > a").join(least.withColumnRenamed("a", "u"), F.col("a") == F.col("u"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    smaller = (
        edges.join(least.withColumnRenamed("a", "u"), F.col("a") == F.col("u"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    )
    return least.select("a", F.col("m").alias("b")).union(smaller).where("a > b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    Alternates the large-star and small-star steps until every vertex points
    straight at the least vertex of its component. Stars fold onto each
    other, so the number of rounds grows with the logarithm of the longest
    chain, not with its length. Each round is checkpointed, which keeps plans
    short and lets a lost executor's work be redone from files. An edge with
    a null end is ignored; a vertex linked only to itself is its own component.
    Returns ``(vertex, component)``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    given = given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    stars, before = given.where("a > b"), None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        state = stars.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == before or state.n == 0:
            break
        before = state
    roots = given.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    return roots.join(stars.withColumnRenamed("a", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("b", "vertex").alias("component")
    )
