"""Split Arrow columns of text into words at byte speed, and look up hashes in a shared bitmap."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWER = np.arange(256, dtype=np.uint8)
LOWER[[ord(c) for c in string.ascii_uppercase]] += 32
BITMAP_ROW = 1 << 15


def byte_class(chars: str) -> np.ndarray:
    """Marks the bytes of ASCII characters."""
    marked = np.zeros(256, bool)
    marked[list(chars.encode("ascii"))] = True
    return marked


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order: ``codes`` into ``dictionary`` and the number of each word's text."""

    dictionary: pa.BinaryArray
    codes: np.ndarray
    text: np.ndarray
    #: How many bytes of the break class stand before each word, counted over all texts.
    breaks: np.ndarray


def split_words(texts: pa.Array, outside: np.ndarray, breaks: np.ndarray | None = None, lower: bool = True,
                cut: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Words are the longest runs of bytes that ``outside`` doesn't mark; a null text has none.

    With ``lower``, A-Z count as a-z. ``cut`` also parts words between a byte of its first class and one of its
    second. Only ASCII may be marked, so that UTF-8 characters stay whole.
    """
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    inside = ~outside[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if cut:
        parted = np.flatnonzero(cut[0][raw[:-1]] & cut[1][raw[1:]])
        first[parted + 1], last[parted] = True, True
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(raw))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(first)
    offsets = np.append(0, np.cumsum(np.flatnonzero(last) + 1 - starts)).astype(np.int32)
    packed = raw[inside]
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[packed] if lower else packed)]).dictionary_encode()
    before = np.zeros(len(starts), np.int64) if breaks is None else np.cumsum(breaks[raw])[starts]
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(ends, starts, "right") - 1, before)


def bitmap(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` (a multiple of 32,768) places with those of all hashes set.

    Each task sends at most one row per 32,768 places, so what reaches the driver has a fixed bound: bits / 8 bytes.
    """
    at = F.pmod(F.col(column), F.lit(bits)) + 1
    rows = hashes.groupBy((F.bitmap_bucket_number(at) - 1).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("set"))
    out = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        out[row["row"] * (BITMAP_ROW // 8):][:BITMAP_ROW // 8] = np.frombuffer(row["set"], np.uint8)
    return out


def in_bitmap(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's place is set: always for hashes that were put in, seldom for others."""
    at = hashes.astype(np.int64) % (len(found) * 8)
    return (found[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
