"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, digits and signs
that stand for letters, and case. The lexicon holds word beginnings that are much
more common in toxic documents, each weighted by its log-odds. One Aho-Corasick
automaton finds them all, and exception phrases that cover a match cancel it.
The sum of weights and its share of the text's length give the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import new_run_dir
from matchday.sources.tables import read_table

TRAINING_DOCUMENTS = 10_000
LEXICON = 5000
SHORTEST, LONGEST = 4, 8  # letters of a word's beginning
LEAST_DOCUMENTS = 5
LEAST_ODDS = 20.0
# Letters of other alphabets that look like a-z, and what they look like.
LOOK_ALIKES = dict(zip("аеорсухікмтнвѕјԁɡαορνικτυ", "aeopcyxikmthbsjdgaopvikty", strict=True))
# Digits and signs that are written for letters.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))
INVISIBLE = "­​‌‍⁠﻿"
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES | dict.fromkeys(INVISIBLE, ""))
BETWEEN_WORDS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower-case words of a text between single spaces, disguises undone."""
    return BETWEEN_WORDS.sub(" ", f" {(text or '').lower().translate(FOLD)} ")


@dataclass
class ToxicityModel:
    """Weights of word beginnings, exception phrases and the score's coefficients."""

    lexicon: dict[str, float]
    exceptions: list[str]
    coefficients: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found


def features(texts: list[str | None], automaton: ahocorasick.Automaton) -> np.ndarray:
    """Per text: 1, the log of the weight found, and the log of its share of the length."""
    out = np.zeros((len(texts), 3))
    out[:, 0] = 1
    for row, text in enumerate(texts):
        folded = fold(text)
        hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)] if len(automaton) else []
        if hits:
            safe = [(low, high) for low, high, weight in hits if not weight]
            total = sum(w for low, high, w in hits if w and not any(a <= low and high <= b for a, b in safe))
            out[row, 1:] = np.log1p(total), np.log1p(1000 * total / len(folded))
    return out


def _terms(text: str | None) -> set[str]:
    """Beginnings of a text's words, and its whole words with the space after them."""
    words = set(fold(text).split())
    return {f" {word[:n]}" for word in words for n in range(SHORTEST, min(LONGEST, len(word)) + 1)} | {f" {w} " for w in words}


def fit_toxicity(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> ToxicityModel:
    """Learn lexicon, exceptions and coefficients from at most 10,000 labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``;
    rows without a label are left out. The labels are those with the smallest
    hash of doc_id. ``exceptions`` adds phrases that are never toxic. Without
    examples of both classes the lexicon stays empty and all scores are low."""
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'toxicity')}/sample"
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), "toxic")
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "toxic").limit(TRAINING_DOCUMENTS)
    # At most 10,000 pairs of numbers, whatever the size of the tables.
    texts = docs.select("doc_id", "text")
    texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic").write.parquet(path)
    sample = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found[int(toxic > 0)].update(_terms(text))
        for toxic, terms in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array([toxic] * len(terms), pa.int64()), pa.array(terms.values(), pa.int64())],
                names=["term", "toxic", "n"],
            )

    sizes = {row.toxic: row["count"] for row in sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
    odds = (F.col("bad") + 0.5) / (F.col("good") + 0.5) * (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)
    terms = sample.mapInArrow(count, "term string, toxic long, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    ).withColumn("weight", F.log(odds))
    bad = terms.where((F.col("bad") >= LEAST_DOCUMENTS) & (F.col("weight") > float(np.log(LEAST_ODDS))))
    rows = bad.orderBy(F.desc("weight"), "term").limit(LEXICON).collect()
    lexicon: dict[str, float] = {}
    for row in sorted(rows, key=lambda row: row.term):  # the shortest beginning stands for the longer ones
        if not any(row.term[:n] in lexicon for n in range(2, len(row.term))):
            lexicon[row.term] = row.weight
    clean = terms.where((F.col("good") >= LEAST_DOCUMENTS) & (F.col("weight") < 0) & F.endswith("term", F.lit(" ")))
    heads = sorted({term[: SHORTEST + 1] for term in lexicon})
    like = clean.where(F.substring("term", 1, SHORTEST + 1).isin(heads)).orderBy(F.desc("good"), "term").limit(LEXICON)
    safe = [row.term for row in like.collect() if any(row.term.startswith(term) for term in lexicon)]
    model = ToxicityModel(lexicon, sorted({*safe, *map(fold, exceptions)} - {" "}), np.array([-3.0, 0.0, 0.0]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = features(batch["text"].to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T[1:]), batch["toxic"].cast(pa.int64())], names=["a", "b", "toxic"])

    points = np.array([tuple(row) for row in sample.mapInArrow(measure, "a double, b double, toxic long").collect()])
    if len(sizes) == 2:
        model.coefficients = _logistic(np.column_stack((np.ones(len(points)), points[:, :2])), points[:, 2] > 0)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (y - p) - 0.1 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    return beta


def toxicity(text: str, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score of a text column, from 0 to 1; a null or empty text scores as one
    without matches."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = shared.value.automaton()
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-(features(texts.tolist(), automaton) @ shared.value.coefficients))))

    return score(text)


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    score = toxicity("text", fit_toxicity(docs, labels.where(~held_out())), spark)
    return docs.select("doc_id", score.alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
