"""Fill-in-middle, benchmark search and collocations against literal versions."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchday.llm.collocations import _count_phrases, _triple_filter, count_frequent_phrases, score_phrases
from matchday.llm.decontamination import find_contamination
from matchday.llm.fill_middle import fill_in_middle, restored
from matchday.llm.hash_filter import HashFilter, hash_filter
from matchday.llm.ngrams import find_runs

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture()
def marked_rows(odd_rows):
    """Made-up texts around markers, white space and characters of several bytes."""
    texts = ["<P> in a text", "a <", "S> b <", "é 漢 \x1c 😀\t\n ", " ", "x", "  x", "x  ", "a b<M", "1\x0b2\x0c3 \x00\x7f"]
    return [*odd_rows, *((100 + i, text, "en", "a") for i, text in enumerate(texts * 8))]


def test_cuts_follow_the_units(documents, marked_rows):
    expected = {}
    for doc_id, text, *_ in marked_rows:
        units = UNIT.findall(text or "")
        digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
        one, two, form, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        row = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        if order % 100 < 80:
            row = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        if form % 100 >= 50 or not text or re.search("<[PSM]>", text):
            row = (len(units), "plain", None, None, text or "")
        expected[doc_id] = (*row, text or "")
    found = fill_in_middle(documents(marked_rows)).withColumn("text", restored()).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def _benchmark_spans(texts, items, window):
    """Words and items that a literal search finds, for each text."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = PLAIN_WORD.findall((text or "").translate(LOWER))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item_id)
    for text in texts:
        words = PLAIN_WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        yield len(words), hit, sorted(str(x) for x in found if x is not None)


def test_benchmark_passages_are_found(spark, documents, odd_rows):
    rng = random.Random(11)
    words = [w for _, text, *_ in odd_rows[10:] for w in (text or "").split()]
    items = [(i, "-".join(words[k : k + rng.randint(8, 40)]).upper()) for i, k in enumerate(range(0, 4000, 160))]
    # Short items, repeated ids and texts, items without id, text or words.
    items += [(3, "one TWO"), (50, "One two"), (51, words[7]), (52, None), (None, "one"), (53, " ?! "), (54, items[4][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("x"))
    rows = {row.doc_id: row for row in find_contamination(documents(odd_rows), benchmark).collect()}
    expected = _benchmark_spans([text for _, text, *_ in odd_rows], items, 10)
    for (doc_id, *_), (n_words, hit, found) in zip(odd_rows, expected, strict=True):
        row = rows.pop(doc_id)
        spans = [(span.start, span.end) for span in row.spans]
        assert (row.n_words, row["items"]) == (n_words, found)
        assert [i for a, b in spans for i in range(a, b)] == sorted(hit)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))
    assert not rows


def test_phrases_are_counted_and_ranked(documents, odd_rows):
    texts = [((text or "").translate(LOWER), lang or "und") for _, text, lang, _ in odd_rows]
    texts += [("New york. new  York\tcity, new york city\nnew york", "en"), ("a a a a a a. a a", "und")] * 3
    rows = [(i, text, None if lang == "und" else lang, None) for i, (text, lang) in enumerate(texts)]
    counts, words = defaultdict(Counter), Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    expected = []
    for lang, known in counts.items():
        phrases = {p: a for p, a in known.items() if a >= 3 and len(p) > 1}
        inner = {p[i:k] for p in phrases for i in range(len(p)) for k in range(i + 2, len(p) + 1)
                 if k - i < len(p) and phrases[p] >= phrases[p[i:k]]}
        ranked = []
        for p, a in phrases.items():
            score, k = min((1000 * a * words[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                ranked.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:500], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    found = score_phrases(count_frequent_phrases(documents(rows), least=3), best=500)
    assert sorted(tuple(row) for row in found.collect()) == sorted(expected)
    assert {"und", "en"} <= {row[0] for row in expected}


def test_rare_phrases_made_of_frequent_pairs_are_not_counted(spark):
    words = random.Random(3).choices(string.ascii_lowercase[:20], k=8000)  # every pair is common, no triple is
    texts = [" ".join(words), *["x y z"] * 12]
    rows = [(text, "en", 7, i) for i, text in enumerate(texts)]
    hashed = spark.createDataFrame(rows, "text string, lang string, lang_hash long, text_hash long")
    every_pair = HashFilter(np.full(8, 255, dtype=np.uint8))
    triples = _triple_filter(hashed, spark.sparkContext.broadcast(every_pair), 10)
    sizes = Counter()
    for batch in _count_phrases(iter(hashed.toArrow().to_batches()), every_pair, triples, 5):
        sizes.update(batch["size"].to_pylist())
    assert sizes[2] > 390 and (sizes[3], sizes[4], sizes[5]) == (1, 0, 0)


def test_scores_pass_64_bits(spark):
    large = 10**12
    rows = [("en", 0, None, 9 * large), ("en", 1, "a", large), ("en", 1, "b", large - 7), ("en", 2, "a b", large - 9)]
    found = score_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, f long")).first()
    assert found.score == 1000 * (large - 9) * 9 * large // (large * (large - 7))


def test_fingerprints_do_not_depend_on_place():
    classes = np.ones(256, dtype=np.uint8)
    classes[32] = 0
    runs = find_runs(pa.array(["x a b c", None, "a b c", "", "bb a b", "A  B C d"]), classes)
    keys = runs.fingerprint(runs.places(3), 3)
    assert runs.counts.tolist() == [4, 0, 3, 0, 3, 4]
    assert keys[1] == keys[2] == keys[4] and len(set(keys.tolist())) == 4


def test_filter_passes_all_that_the_table_holds(spark):
    table = spark.range(5000).select(F.xxhash64("id").alias("h"))
    held = np.array([row.h for row in table.collect()]).view(np.uint64)
    others = np.random.default_rng(1).integers(0, 2**64, 100_000, dtype=np.uint64)
    assert hash_filter(table, "h").may_hold(held).all()
    assert hash_filter(table, "h").may_hold(others).mean() < 0.05
    assert not hash_filter(table.limit(0), "h").may_hold(others).any()


def test_empty_tables_give_no_rows(spark, documents, odd_rows):
    nothing = documents([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert fill_in_middle(nothing).count() == 0
    assert find_contamination(nothing, benchmark).count() == 0
    assert score_phrases(count_frequent_phrases(nothing)).count() == 0
    assert all(not row.spans for row in find_contamination(documents(odd_rows), benchmark).collect())
