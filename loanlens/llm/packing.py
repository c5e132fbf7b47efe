"""Pack documents into token sequences of fixed length, similar documents next to each other.

Each text becomes a hashed vector of its byte 4-grams, projected to three dimensions. Spark
range-sorts the documents by their place on a Hilbert curve through that space, and every
partition lays its stretch of the curve end to end into sequences. Only the last sequence of a
partition can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.tables import filled
from loanlens.llm.tokens import token_ids

DIMENSIONS, DEPTH = 3, 20
END = 0


def project(text: str) -> list[int]:
    """A text's point: in each dimension, the share of its byte 4-grams whose hash has that bit."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(1 << DIMENSIONS, np.int64)
    for i in range(0, max(len(raw) - 3, 0), 1 << 20):
        part = raw[i:i + (1 << 20) + 3].astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        counts += np.bincount(grams * np.uint32(0x9E3779B1) >> (32 - DIMENSIONS), minlength=1 << DIMENSIONS)
    total, side = max(counts.sum(), 1), (1 << DEPTH) - 1
    return [int(counts[[v for v in range(1 << DIMENSIONS) if v >> d & 1]].sum() * side // total) for d in range(DIMENSIONS)]


def hilbert_key(points: np.ndarray, depth: int) -> np.ndarray:
    """Each point's place on the Hilbert curve; coordinates are below 2 ** depth, one row per point."""
    axes = [column.astype(np.int64) for column in np.asarray(points).T]
    for level in range(depth - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            inside = axis & bit != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inside, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[0] if i == 0 else axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(depth - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level) != 0, (1 << level) - 1, 0)
    key = np.zeros_like(turn)
    for level in range(depth - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> level & 1)
    return key


@F.pandas_udf(T.LongType())
def curve_place(texts: pd.Series) -> pd.Series:
    points = np.array([project(x) for x in texts], np.int64).reshape(-1, DIMENSIONS)
    return pd.Series(hilbert_key(points, DEPTH))


def pack_documents(docs: DataFrame, length: int = 1024, tokenizer_dir: str | None = None, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    A document's tokens are those of its text and a closing 0. ``start`` counts its ids before the piece,
    ``offset`` those before it in the sequence; ``ids`` holds little-endian unsigned 32-bit ids. A null text counts
    as empty and gives the closing id alone. Rows that repeat a doc_id are packed one by one.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            pieces = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(token_ids(value, tokenizer_dir), END).astype("<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start:start + length - offset]
                    pieces.append((key, start, len(piece), piece.tobytes(), len(ids), sequence, offset))
                    start, offset = start + len(piece), offset + len(piece)
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                if len(pieces) >= 10_000:
                    yield table(pieces)
                    pieces = []
            yield table(pieces)

    def table(pieces: list[tuple]) -> pa.RecordBatch:
        values = list(zip(*pieces)) or [[] for _ in columns]
        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        types[0] = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], columns)

    placed = docs.select(F.col(doc_id).alias("doc_id"), filled(text).alias("text")).withColumn("_place", curve_place("text"))
    # The hash parts documents that share a place, such as copies, among partitions.
    ordered = placed.withColumn("_tie", F.xxhash64("doc_id")).repartitionByRange("_place", "_tie").sortWithinPartitions("_place", "_tie")
    return ordered.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
