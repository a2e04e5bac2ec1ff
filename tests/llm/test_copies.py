"""Exact copies, near copies and repeated passages against literal versions."""

from __future__ import annotations

import re
from collections import defaultdict

from corpus_pipeline import drop_near_copies
from matchday.llm.exact_copies import exact_copy_groups
from matchday.llm.near_copies import group_count, near_copy_groups
from matchday.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_copies_share_their_smallest_id(documents, odd_rows):
    rows = [*odd_rows, (70, odd_rows[10][1].replace(" ", "  \t"), None, None), (71, odd_rows[10][1], None, None)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {tuple(row)[:4] for row in exact_copy_groups(documents(rows)).collect()} == expected


def test_near_copies_match_all_pairs(documents, odd_rows):
    sets = {}
    for doc_id, text, *_ in odd_rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {tuple(row) for row in near_copy_groups(documents(odd_rows)).collect()}
    assert found == {(i, len(sets[i]), g, i == g) for i, g in group.items()}
    assert len(set(group.values())) < len(group)


def test_corpus_drops_near_copies_from_80_percent(spark, documents):
    # 100 words have 96 shingles. Other words at the end leave 87 of 105 (0.83) or 84 of 108 (0.78) in common.
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words), None, None)]
    rows += [(i, " ".join([*words[:-n], *(f"x{i}_{k}" for k in range(n))]), None, None) for i, n in ((2, 9), (3, 12))]
    assert sorted(row.doc_id for row in drop_near_copies(spark, documents(rows), "").collect()) == [1, 3]


def test_lower_thresholds_take_more_tables():
    assert [group_count(percent) for percent in (100, 85, 80)] == [1, 6, 8]


def test_passages_of_earlier_documents_go(documents, odd_rows):
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(odd_rows):
        words = WORD.findall(text or "")
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc_id)
    for doc_id, text, *_ in odd_rows:
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < doc_id:
                keep[i : i + 13] = [False] * 13
        expected[doc_id] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep, strict=True) if k))
    found = {row.doc_id: tuple(row)[1:] for row in remove_repeated_passages(documents(odd_rows)).collect()}
    assert found == expected


def test_empty_tables_give_no_rows(documents):
    for operator in (exact_copy_groups, near_copy_groups, remove_repeated_passages):
        assert operator(documents([])).count() == 0


def test_rows_without_an_id_are_returned(documents):
    rows = [(None, "a b c", None, None), (1, "a b c", None, None), (1, "a b c", None, None)]
    for operator in (exact_copy_groups, near_copy_groups, remove_repeated_passages):
        assert operator(documents(rows)).count() == 3
