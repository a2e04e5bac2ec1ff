"""Packing, mixing and chat formatting: exact round trips and conserved totals."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.chats import format_conversations, read_back, read_turns
from matchday.llm.mixing import _points, _points_below, mixed_sizes, source_targets
from matchday.llm.packing import TOKENIZER_FILE, pack_pieces, solve_patterns, token_pieces


def test_packed_pieces_hold_every_token_once(spark, documents, odd_rows, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    # Made-up texts that hold the tokenizer's own end token, whole and in part.
    rows = [*odd_rows, (90, "<|endoftext|> it's 12\x1c  ½٣ 漢字 😀  \n x", None, None)]
    rows += [(91, "a  <|endoftext|><|endoftext|>\n é 漢 <|endoftext", None, None), (92, "<|endoftext|>", None, None)]
    token_pieces(documents(rows), file).write.parquet(f"{scratch_dir}/pieces")
    texts, sequences = defaultdict(dict), defaultdict(dict)
    for row in pack_pieces(spark.read.parquet(f"{scratch_dir}/pieces")).collect():
        texts[row.doc_id][row.start] = np.frombuffer(row.ids, dtype="<u4").tolist()
        sequences[row.sequence_id][row.offset] = row.length
    for doc_id, text, *_ in rows:
        ids = [x for _, piece in sorted(texts[doc_id].items()) for x in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces.items()):
            assert offset == end
            end += length
        assert end <= 1024


def test_patterns_meet_the_demand_with_little_waste():
    rng = random.Random(3)
    demand = {size: rng.randint(1, 400) for size in range(1, 61)}
    patterns, made = solve_patterns(demand, 64), defaultdict(int)
    for pattern, times in patterns:
        assert sum(size * n for size, n in pattern.items()) <= 64
        for size, n in pattern.items():
            made[size] += n * times
    assert made == demand
    least = sum(size * n for size, n in demand.items()) / 64
    large = sum(n for size, n in demand.items() if size > 32)  # no two of these fit together
    assert sum(times for _, times in patterns) <= 1.02 * max(least, large) + 1


def test_targets_stop_at_two_passes():
    targets = source_targets({"b": 10, "a": 1000, None: 1000})
    assert targets["b"] == 20
    assert sum(targets.values()) == pytest.approx(1.5 * 2010)
    assert targets["a"] / targets[None] == pytest.approx(3 / 2)


def test_slot_ranks_count_the_points_before():
    slots = np.arange(300)
    limit = np.full(300, int(0.37 * 2**48))
    below = _points(slots) < limit
    assert (_points_below(slots, limit) == np.cumsum(below) - below).all()


def test_mix_meets_its_targets(documents, odd_rows):
    taken, target = defaultdict(int), {}
    source = {doc_id: source for doc_id, _, _, source in odd_rows}
    rows = mixed_sizes(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert row.taken <= 2 * row.size
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    assert all(abs(taken[name] - target[name]) <= 1 for name in target)


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_long_chats_stay_whole(spark):
    # Made-up chats of 3 MB each, so that a part of the input ends inside most of them.
    turns = [(chat, turn, "user" if turn % 2 else "assistant", f"{chat} {turn} " * 40_000) for chat in range(9) for turn in range(8)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = format_conversations(rows).select("conv_id", "n_turns", F.sha2("formatted", 256)).collect()
    expected = []
    for chat in range(9):
        text = "".join(f"[INST] {said} [/INST]" if role == "user" else f"<s>{said}</s>" for i, _, role, said in turns if i == chat)
        expected.append((chat, 8, _sha256(text)))
    assert sorted(map(tuple, found)) == expected


def test_chats_read_back_with_control_strings(spark):
    # Made-up turns: control strings, backslashes, other roles and nulls.
    turns = [
        (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", "a\\<s>\\\\ [/INST]"), (1, 0, "system", "<</SYS>"),
        (2, 0, "tool", "[/ROLE]é"), (2, 1, "assistant", None), (2, 2, None, "x"), (3, None, "assistant", ""), (None, 0, "user", "y"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found, sums = {row.conv_id: row for row in format_conversations(rows).collect()}, {}
    for conv_id, row in found.items():
        said = [(role or "", text or "") for conv, _, role, text in sorted(
            (t for t in turns if t[0] == conv_id), key=lambda t: (t[1] is None, t[1]))]
        assert read_turns(row.formatted) == said
        assert len(row.loss) == sum(role == "assistant" for role, _ in said)
        learned = "".join(text for role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        sums[conv_id] = (len(said), _sha256(whole), len(learned), _sha256(learned), len(row.formatted))
    assert {row.conv_id: tuple(row)[1:] for row in read_back(format_conversations(rows)).collect()} == sums
    assert len(found) == 4
    assert format_conversations(rows.limit(0)).count() == 0
