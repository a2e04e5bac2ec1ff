"""Chat conversations formatted as training text with a loss mask.

The text of a batch of conversations is assembled by columns: each turn is a
header, its text and a footer; their lengths give the offsets in the output,
and one scatter copies all bytes into one buffer that becomes the Arrow column.
Control strings that a text itself contains are broken up by a backslash, so no
text can open or close a turn, and reading the output back restores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.words import parts, text_bytes

# What opens and closes the turns of each role; other roles are named in the header.
TURNS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER = ("[ROLE]", "[/ROLE]", "</s>")
CONTROLS = ("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[/ROLE]")
LEARNED = "assistant"
_TURN = re.compile(
    r"<<SYS>>(?P<system>.*?)<</SYS>>|\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<text>.*?)</s>",
    re.DOTALL,
)


def escape(texts: pa.Array) -> pa.Array:
    """Double each backslash and put one after the first character of a control string."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in CONTROLS:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    found, end = [], 0
    for turn in _TURN.finditer(formatted):
        if turn.start() != end:
            break
        end = turn.end()
        if turn["role"] is not None:
            found.append((unescape(turn["role"]), unescape(turn["text"])))
        else:
            found.append((turn.lastgroup, unescape(turn[turn.lastgroup])))
    if end != len(formatted):
        raise ValueError(f"no turn starts at character {end}")
    return found


def _assemble(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Format whole conversations whose turns stand in order."""
    conversations = rows["conv_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    roles = rows["role"].fill_null("").dictionary_encode()
    names = roles.dictionary.to_pylist()
    quoted = escape(roles.dictionary).to_pylist()
    around = [TURNS.get(x, (OTHER[0] + q + OTHER[1], OTHER[2])) for x, q in zip(names, quoted, strict=True)]
    # One pool of bytes: the headers and footers of all roles, then all texts.
    fixed = [part.encode() for pair in around for part in pair]
    ends = np.cumsum([len(x) for x in fixed])
    content, offsets = text_bytes(escape(rows["text"].fill_null("")))
    pool = np.concatenate((np.frombuffer(b"".join(fixed), dtype=np.uint8), content))
    role = roles.indices.to_numpy()
    fixed_sizes = np.array([len(x) for x in fixed])
    sizes = np.column_stack((fixed_sizes[2 * role], np.diff(offsets), fixed_sizes[2 * role + 1])).reshape(-1)
    starts = np.column_stack(
        (ends[2 * role] - fixed_sizes[2 * role], offsets[:-1] + ends[-1], ends[2 * role + 1] - fixed_sizes[2 * role + 1])
    ).reshape(-1)
    place = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(place[-1], dtype=np.uint8)
    np.take(pool, np.arange(place[-1]) + np.repeat(starts - place[:-1], sizes), out=out)

    first = np.flatnonzero(np.concatenate(([True], conversations[1:] != conversations[:-1])))
    turns = np.diff(np.append(first, len(conversations)))
    begin = place[:-1].reshape(-1, 3)
    text = pa.Array.from_buffers(
        pa.large_string(), len(first), [None, pa.py_buffer(place[3 * np.append(first, len(conversations))]), pa.py_buffer(out)]
    )
    learned = np.flatnonzero(role == (names.index(LEARNED) if LEARNED in names else -1))
    base = np.repeat(begin[first, 0], turns)
    spans = pa.StructArray.from_arrays(
        [pa.array(begin[learned, 1] - base[learned]), pa.array(begin[learned, 2] - base[learned])], names=["start", "end"]
    )
    cuts = np.searchsorted(learned, np.append(first, len(conversations))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [rows["conv_id"].take(pa.array(first)), pa.array(turns), text.cast(pa.string()), pa.ListArray.from_arrays(cuts, spans)],
        names=["conv_id", "n_turns", "formatted", "loss"],
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with the parts that carry loss.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by number (null last), then role and text, and
    repeated rows are kept. Returns ``conv_id``, ``n_turns``, ``formatted`` and
    ``loss``: start and end of each assistant text in bytes of UTF-8. A null
    text or role is empty; rows without a conv_id form one conversation."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last conversation may go on in the next part
        for part in (part for batch in batches for part in parts(batch, "text")):
            ids = part["conv_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            cut = int((ids != ids[-1]).sum())  # turns before the last conversation
            same = held and held[-1]["conv_id"][-1] == part["conv_id"][0]
            if held and (cut or not same):
                done = held + [part.slice(0, cut)]
                yield _assemble(pa.concat_batches(done))
                held = []
            elif cut:
                yield _assemble(part.slice(0, cut))
            held.append(part.slice(cut))
        if held:
            yield _assemble(pa.concat_batches(held))

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text").drop("turn")
    return ordered.mapInArrow(
        assemble, "conv_id long, n_turns long, formatted string, loss array<struct<start: long, end: long>>"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, from their text and loss mask alone.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` and ``loss_chars`` the texts under the mask, unescaped."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist(), strict=True):
                turns, data = read_turns(text), text.encode()
                learned = "".join(unescape(data[x["start"] : x["end"]].decode()) for x in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(x, kind) for x, kind in zip(columns, types, strict=True))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return formatted.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
