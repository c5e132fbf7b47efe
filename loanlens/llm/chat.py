"""Format conversations for training, in windows of a token budget.

Prefix sums of the turns' tokens say where a window ends, always between turns. Later windows
start with the system turn and the latest turns that fit a history budget. The loss mask covers
each assistant text once: where it is repeated as history it is masked.

Turns are formatted and their tokens counted where they lie, so that a long conversation is shared by
all tasks. Spark then brings each conversation together in order; one pass reads turn by turn and holds
no more than a window and its history.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import filled
from loanlens.llm.tokens import token_ids

TURN, END = "<|turn|>", "<|end|>"
#: Breaks up, in texts, what common chat templates read as control strings: <|...|>, <s>, </s>, [INST] and [/INST].
BREAK = "␛"
_CONTROL = re.compile(rf"{BREAK}|<(?=\||/?s>)|\[(?=/?INST\])")
_BROKEN = re.compile(f"{BREAK}([{BREAK}n]?)")

WINDOWS = ("conv_id long, window long, n_repeated long, text string, n_tokens long, "
           "loss array<struct<start: long, end: long>>")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + BREAK, text)


def unescape(text: str) -> str:
    return _BROKEN.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def format_turn(role: str, text: str) -> tuple[str, str]:
    """A turn's head, up to where its text begins, and the rest."""
    return f"{TURN}{escape(role).replace(chr(10), BREAK + 'n')}\n", f"{escape(text)}{END}"


def read_turns(window: str) -> list[tuple[str, str]]:
    """The roles and texts in a formatted window."""
    turns = (part.removesuffix(END).partition("\n") for part in window.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def _windows(turns: Iterator[tuple[str, str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """Windows of one conversation from (role, head, rest, tokens) of its turns."""
    system, past, new = None, deque(), []
    end = base = n = 0  # prefix sums: of all turns read, and of those before the window

    def lead(room: int) -> list:
        """What is repeated before new turns: the system turn, and the latest turns that leave ``room``."""
        first = [system] if system else []
        room = min(history, budget - room - sum(t[3] for t in first))
        last = []
        for turn in reversed(past):
            if turn[3] > room:
                break
            room -= turn[3]
            last.append(turn)
        return first + last[::-1]

    def closed(before: list, own: list) -> tuple:
        text, spans = [], []
        at = 0
        for i, (role, head, rest, _) in enumerate(before + own):
            text += head, rest
            at += len(head)
            if role == "assistant" and i >= len(before):
                spans.append({"start": at, "end": at + len(rest) - len(END)})
            at += len(rest)
        return n, len(before), "".join(text), sum(t[3] for t in before + own), spans

    before: list = []
    for turn in turns:
        if new and end + turn[3] - base > budget - sum(t[3] for t in before):
            yield closed(before, new)
            n += 1
            if n == 1 and new[0][0] == "system":
                system = new.pop(0)
            past.extend(new)
            while past and sum(t[3] for t in past) - past[0][3] >= history:
                past.popleft()
            new, base, before = [], end, lead(turn[3])
        new.append(turn)
        end += turn[3]
    if new:
        yield closed(before, new)


def _runs(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Neighbouring rows with the same first value, read only as far as they are asked for."""
    return groupby(rows, key=itemgetter(0))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """One row per window: conv_id, window, n_repeated, text, n_tokens and loss, the spans to learn from.

    ``turns`` has conv_id, turn, role and text. Turns go by ``turn``, null last, ties by role and formatted text; null texts and
    roles count as empty. The first ``n_repeated`` turns of a window stood in earlier ones. A turn that is larger than the
    budget has a window of its own, without history. Windows of a conversation lie one after the other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int64()), ("text", pa.string()),
                        ("n_tokens", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    kind = turns.schema["turn"].dataType.simpleString()

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                roles = part.column("role").to_pylist()
                formed = [format_turn(role, text) for role, text in zip(roles, part.column("text").to_pylist())]
                tokens = [len(token_ids(head + rest, tokenizer_dir, control=False)) for head, rest in formed]
                columns = [part.column("conv_id"), part.column("turn"), part.column("role"), pa.array([h for h, _ in formed], pa.string()),
                           pa.array([r for _, r in formed], pa.string()), pa.array(tokens, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "head", "rest", "tokens"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv, *window) for conv, rows in _runs(_rows(batches))
                             for window in _windows((row[1:] for row in rows), budget, history)), schema)

    formed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", filled("role").alias("role"), filled("text").alias("text")).mapInArrow(
        form, f"conv_id long, turn {kind}, role string, head string, rest string, tokens long")
    ordered = formed.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "rest")
    return ordered.select("conv_id", "role", "head", "rest", "tokens").mapInArrow(make, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """One row per conversation, read from its formatted windows as ``format_conversations`` returns them.

    n_turns and turns_sha256 cover every turn once (role, newline, text, newline); loss_chars and loss_sha256 the
    text under the loss mask without escapes; formatted_chars all windows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(conv: int | None, rows: Iterator[tuple]) -> tuple:
        all_turns, learnt = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for _, repeated, text, loss in rows:
            for role, said in read_turns(text)[repeated:]:
                all_turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in loss:
                said = unescape(text[span["start"]:span["end"]])
                learnt.update(said.encode())
                loss_chars += len(said)
            chars += len(text)
        return conv, n_turns, all_turns.hexdigest(), loss_chars, learnt.hexdigest(), chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((digest(conv, rows) for conv, rows in _runs(_rows(batches))), schema)

    return windows.select("conv_id", "n_repeated", "text", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
