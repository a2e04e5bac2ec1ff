"""Languages, toxicity, nearest vectors and archives on rows made up here."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np

from matchday.llm.languages import fit_languages, label_languages
from matchday.llm.neighbours import nearest
from matchday.llm.toxicity import fit_toxicity, fold, toxicity
from matchday.llm.warc import archive_plan, read_archives, write_archives

SYLLABLES = {"en": ["th", "ing", "er", "and"], "fr": ["eau", "oi", "que", "lle"], "ru": ["ов", "ени", "ст", "про"]}


def _text(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_and_spans(documents):
    rng = random.Random(1)
    model = fit_languages(documents([(i, _text(rng, lang), lang, None) for i, lang in enumerate([*SYLLABLES] * 20)]))
    mixed = f"{_text(rng, 'en', 30)} {_text(rng, 'fr', 50)}"
    rows = [(1, _text(rng, "ru"), None, None), (2, mixed, None, None), (3, None, None, None), (4, "12 ? ½ ② ³", None, None)]
    found = {row.doc_id: row for row in label_languages(documents(rows), model).collect()}
    assert [found[i].lang for i in (1, 2, 3, 4)] == ["ru", "fr", "und", "und"]
    assert [(span.lang, span.words) for span in found[2].spans] == [("en", 30), ("fr", 50)]
    nothing = fit_languages(documents([]))
    assert label_languages(documents(rows), nothing).where("lang = 'und'").count() == 4


def test_more_languages_than_eight_bits_hold(documents):
    # Made up: 300 languages, each with three words of its own.
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3)]
        rows.append((i, " ".join(words * 5), f"l{i:03}", None))
    found = label_languages(documents(rows), fit_languages(documents(rows))).collect()
    assert all(row.lang == f"l{row.doc_id:03}" and row.score == 1 for row in found)


def test_toxicity_sees_through_disguise(spark, documents):
    rng = random.Random(2)
    bad = {i for i in range(200) if i % 5 == 0}
    texts = [(i, _text(rng, "en") + (" grumble" if i in bad else " grumpy"), None, None) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i in bad)) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents(texts), labels, exceptions=("the grumble bee",))
    plain = _text(rng, "en")
    rows = [(1, f"{plain} GRUMBLE", None, None), (2, f"{plain} grum8l3", None, None), (3, f"{plain} grumblе", None, None),
            (4, plain, None, None), (5, f"{plain} the grumble bee", None, None), (6, None, None, None)]
    assert fold("Grum8l3") == " grumble "
    scores = {row[0]: row[1] for row in documents(rows).select("doc_id", toxicity("text", model, spark)).collect()}
    assert [scores[i] >= 0.5 for i in range(1, 7)] == [True, True, True, False, False, False]


def test_nearest_vectors_have_high_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[7] = vectors[8]  # a tie
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:10]
        mine = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [rank for rank, *_ in mine] == list(range(1, 11))
        hits += len({i for _, i, _ in mine} & set(best))
    assert hits >= 0.9 * 300
    assert nearest(table.limit(0), table).count() == 0


def test_archives_give_every_page_back(spark, scratch_dir):
    pages = [(1, "http://a.example/é", "<p>x</p>" * 50), (2, None, None), (3, "u", ""), (4, "u", "<p>x</p>" * 50), (5, "v", "é\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = write_archives(archive_plan(table), f"{scratch_dir}/warc")
    files.write.parquet(f"{scratch_dir}/files")
    found = {row.page_id: row for row in read_archives(spark.read.parquet(f"{scratch_dir}/files"), f"{scratch_dir}/warc").collect()}
    assert {i: row.refers_to for i, row in found.items()} == {1: 4, 2: 3, 3: None, 4: None, 5: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload == (None if found[page_id].refers_to else payload)
    assert write_archives(archive_plan(table.limit(0)), f"{scratch_dir}/none").count() == 0


def test_archived_columns_match_a_literal_version(spark, scratch_dir):
    # Pages that repeat an id, lack one, or share their content.
    pages = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (None, "a"), (None, "d"), (None, "d"), (4, "é" * 3000), (5, None)]
    table = spark.createDataFrame([(i, "u", html, "x") for i, html in pages], "page_id long, url string, html string, digest string")
    for least in (0, 2):
        write_archives(archive_plan(table, least), f"{scratch_dir}/warc{least}").write.parquet(f"{scratch_dir}/files{least}")
        expected = []
        for i, html in pages:
            payload = (html or "").encode()
            same = [k for k, other in pages if other == html and k is not None]
            response = max(same) if same and len(payload) >= least else i
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            revisit = response != i
            expected.append((i, len(payload), digest, "revisit" if revisit else "response", response if revisit else None))
        found = read_archives(spark.read.parquet(f"{scratch_dir}/files{least}"), f"{scratch_dir}/warc{least}").drop("payload")
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
