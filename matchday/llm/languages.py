"""Language of mixed-language text, word by word.

The script of a word narrows the languages it can be in. Letter trigrams say how
likely the word is in each of them, and a Viterbi pass over the text, in which a
change of language costs a penalty, labels spans. A document's language is the
one that most of its letters are in.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

TRAINING_DOCUMENTS = 4000
TRIGRAMS = 200_000
SWITCH = 8.0  # log-likelihood that a change of language costs
UNKNOWN = "und"
WORD = regex.compile(r"\p{L}+")
# First and last code point of the letters of common scripts (Unicode blocks).
SCRIPTS = (
    (0x0041, 0x024F, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"), (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x077F, "Arabic"),
    (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"), (0x0B80, 0x0BFF, "Tamil"),
    (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"), (0x1E00, 0x1EFF, "Latin"),
    (0x3040, 0x30FF, "Kana"), (0x3400, 0x9FFF, "Han"), (0xAC00, 0xD7AF, "Hangul"),
)


def script(word: str) -> str:
    """Script of a word's first letter, or ``other``."""
    point = ord(word[0])
    at = bisect_right(SCRIPTS, (point, 0x110000, "")) - 1
    return SCRIPTS[at][2] if at >= 0 and point <= SCRIPTS[at][1] else "other"


def trigrams(word: str) -> list[str]:
    word = f" {word} "
    return [word[i : i + 3] for i in range(len(word) - 2)]


@dataclass
class LanguageModel:
    """Log-probability of each trigram in each language, and the scripts of each."""

    languages: list[str]
    trigrams: dict[str, np.ndarray]
    unseen: np.ndarray
    scripts: dict[str, np.ndarray]  # True for the languages that use it

    def score(self, word: str) -> np.ndarray:
        total = sum((self.trigrams.get(x, self.unseen) for x in trigrams(word)), np.zeros(len(self.languages)))
        allowed = self.scripts.get(script(word))
        return total if allowed is None else np.where(allowed, total, total.min() - 4 * SWITCH)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count trigrams by language in at most 4,000 documents of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows without a text or a
    language are left out. The documents are those with the smallest hash of
    doc_id, so reruns agree. At most 200,000 of the most frequent trigrams are
    kept."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", "lang")
    # Only ids are sorted; the 4,000 chosen ones are few enough to send everywhere.
    ids = known.select(F.col("doc_id").alias("_id")).distinct()
    chosen = ids.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCUMENTS)
    sample = known.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words.update((lang, word) for word in WORD.findall(text.lower()))
        found: Counter = Counter()
        for (lang, word), times in words.items():
            found[lang, "script " + script(word)] += times
            for gram in trigrams(word):
                found[lang, gram] += times
        langs, grams = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(grams, pa.string()), pa.array(found.values(), pa.int64())],
            names=["lang", "gram", "n"],
        )

    counts = sample.repartition("doc_id").mapInArrow(count, "lang string, gram string, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang", "gram")
    rows = table.limit(TRIGRAMS).collect()
    languages = sorted({row.lang for row in rows})
    totals = {name: np.zeros(len(languages)) for name in {row.gram for row in rows}}
    for row in rows:
        totals[row.gram][languages.index(row.lang)] = row.n
    scripts = {name[7:]: n for name, n in totals.items() if name.startswith("script ")}
    grams = {name: n for name, n in totals.items() if not name.startswith("script ")}
    size = sum(grams.values(), np.zeros(len(languages))) + 0.5 * (len(grams) + 1)
    words = sum(scripts.values(), np.zeros(len(languages)))
    return LanguageModel(
        languages,
        {name: np.log((n + 0.5) / size) for name, n in grams.items()},
        np.log(0.5 / size) if languages else np.zeros(0),
        {name: n >= 0.01 * words for name, n in scripts.items() if (n >= 0.01 * words).any()},
    )


def label_words(scores: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Most likely language of each word of many texts (Viterbi).

    ``scores`` has a row for each known word, ``words`` their row numbers, text
    after text, and ``counts`` the words of each text. All texts advance
    together, the longest first, so a step is one small array operation."""
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    path = np.zeros((len(words), scores.shape[1]), dtype=np.int16)  # language of the word before
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(counts), scores.shape[1]))
    for step, n in enumerate(active):
        at = begin[:n] + step
        if step:
            best = value[:n].argmax(axis=1)
            moved = value[np.arange(n), best][:, None] - SWITCH
            path[at] = np.where(value[:n] >= moved, own, best[:, None])
            value[:n] = np.maximum(value[:n], moved)
        value[:n] += scores[words[at]]
    label = np.zeros(len(words), dtype=np.int16)
    now = value.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        label[at] = now[:n]
        now[:n] = path[at, now[:n]]
    return label


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every whole text of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``lang`` (by most letters; ``und`` for a text that is
    null or has no letter), ``score`` (the share of letters in that language, 0
    for ``und``) and ``spans``: language, first word and number of words. A
    model without languages labels everything ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            known: dict[str, int] = {}
            found = []
            for text in batch["text"]:
                words = WORD.findall((text.as_py() or "").lower()) if model.languages else []
                found.append(np.fromiter((known.setdefault(x, len(known)) for x in words), np.int32, len(words)))
            counts = np.array([len(x) for x in found], dtype=np.int64)
            words = np.concatenate(found) if found else np.zeros(0, dtype=np.int32)
            scores = np.array([model.score(x) for x in known]).reshape(len(known), len(model.languages))
            letters = np.array([len(x) for x in known], dtype=np.int64)
            text_of = np.repeat(np.arange(len(counts)), counts)
            labels = label_words(scores, words, counts) if len(words) else np.zeros(0, dtype=np.int16)
            share = np.zeros((len(counts), len(names)))
            np.add.at(share, (text_of, labels), letters[words] if len(words) else 0)
            share[counts == 0, -1] = 1
            best = share.argmax(axis=1)
            score = np.where(counts > 0, share.max(axis=1) / share.sum(axis=1), 0.0)
            new = np.ones(len(words), dtype=bool)
            new[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
            first = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(names[labels[first]], pa.string()),
                    pa.array(first - (np.cumsum(counts) - counts)[text_of[first]]),
                    pa.array(np.diff(np.append(first, len(words)))),
                ],
                names=["lang", "first_word", "words"],
            )
            offsets = np.searchsorted(text_of[first], np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(offsets, spans)],
                names=["doc_id", "lang", "score", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        label, "doc_id long, lang string, score double, spans array<struct<lang: string, first_word: long, words: long>>"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = label_languages(docs, fit_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
