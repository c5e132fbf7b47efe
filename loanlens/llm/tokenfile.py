"""Write the token ids of documents to compressed binary files, and read them back.

Ids get canonical Huffman codes of limited length, from their counts over all documents. A file is
Parquet with one row per block of documents. A block is decoded without any other: its checkpoints say
at which bit every 1,024th token begins, and one table lookup per token gives the id and its length.
All stretches between checkpoints are decoded side by side.

A folder of token files has two tables: ``code`` with the bits of each id, and ``blocks``, whose
parts and blocks are in ascending order of the documents' keys.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.tables import filled, stored
from loanlens.llm.words import byte_class, split_words

VOCABULARY = "word_bpe_49k.json"
END = 2
#: The longest code in bits; the decoding table has two to this power entries.
MOST_BITS = 18
STEP = 1024
BLOCK_TOKENS = 1 << 19
#: Distinct words whose ids a task remembers.
REMEMBERED = 1 << 20
SPACES = byte_class(" \t\n\x0b\x0c\r")
#: The vocabulary never merges a letter with the punctuation after it.
LETTER_THEN_MARK = byte_class(string.ascii_letters), byte_class(",.;:!?")


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that don't occur: the shortest total with no code over ``most_bits``.

    This is the package-merge method: lists of ids and of pairs from the list before, one list per bit.
    """
    used = np.flatnonzero(counts)
    bits = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        bits[used] = 1
        return bits
    if len(used) > 1 << most_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {most_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    merged, single = weights, [np.ones(len(used), bool)]
    for _ in range(most_bits - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        single.append(order < len(weights))
    taken = 2 * len(used) - 2
    for is_single in reversed(single):
        ids = int(is_single[:taken].sum())
        bits[used[:ids]] += 1
        taken = 2 * (taken - ids)
    return bits


class HuffmanCode:
    """The canonical code that the lengths of all codes determine."""

    def __init__(self, bits: np.ndarray, most_bits: int = MOST_BITS):
        self.bits, self.most_bits = bits.astype(np.int64), most_bits
        ids = np.flatnonzero(bits)
        ids = ids[np.argsort(bits[ids], kind="stable")]
        room = 1 << (most_bits - self.bits[ids])
        self.codes = np.zeros(len(bits), np.uint64)
        self.codes[ids] = (np.cumsum(room) - room) >> (most_bits - self.bits[ids])
        self.table_ids, self.table_bits = np.zeros(1 << most_bits, np.uint32), np.ones(1 << most_bits, np.int64)
        self.table_ids[:room.sum()], self.table_bits[:room.sum()] = np.repeat(ids, room), np.repeat(self.bits[ids], room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The coded ids, and the checkpoints: the bit at which every ``STEP``-th of them begins."""
        bits = self.bits[ids]
        end = np.cumsum(bits)
        at = end - bits
        word = at >> 5
        placed = self.codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))[:len(ids)]
        out = np.zeros(int(end[-1] >> 5) + 2 if len(ids) else 0, np.uint64)
        if len(ids):
            out[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
            out[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes(), at[::STEP].astype("<i8").tobytes()

    def decode(self, coded: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        words = np.frombuffer(coded, ">u4").astype(np.uint64)
        # The last stretch may be short: what is read after its end is cut off below.
        words = np.append(words, np.zeros(STEP * self.most_bits // 32 + 2, np.uint64))
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at = np.frombuffer(checkpoints, "<i8").copy()
        out = np.empty((min(n, STEP), len(at)), "<u4")
        for row in out:
            code = pairs[at >> 5] << (at & 31).astype(np.uint64) >> np.uint64(64 - self.most_bits)
            row[:] = self.table_ids[code]
            at += self.table_bits[code]
        return out.T.reshape(-1)[:n]


class WordEncoder:
    """Encodes texts, each distinct word once, with a tokenizer that drops white space and marks the ends of words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """The words known by number, and their ids one after the other."""
        self.known: dict[bytes, int] = {}
        self.ids, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        """Most words of letters alone have one end, so that many can be encoded at once and parted there."""
        texts = [w.decode("utf-8", "replace") for w in words]
        letters, others = [i for i, t in enumerate(texts) if t.isalpha()], [i for i, t in enumerate(texts) if not t.isalpha()]
        order, ids, sizes = [], [self.ids], [self.size]
        for i in range(0, len(letters), 100):
            part = letters[i:i + 100]
            found = self._encode(" ".join([texts[j] for j in part]))
            end = np.flatnonzero(self.ends[found]) + 1
            if len(end) == len(part):
                order += part
                ids.append(found)
                sizes.append(np.diff(end, prepend=0))
            else:
                others += part
        singles = [self._encode(texts[j]) for j in others]
        self.known.update(zip((words[j] for j in order + others), range(len(self.size), len(self.size) + len(words))))
        self.ids = np.concatenate(ids + singles)
        self.size = np.concatenate([*sizes, np.array([len(x) for x in singles], np.int64)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has."""
        words = split_words(texts, SPACES, lower=False, cut=LETTER_THEN_MARK)
        own = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self._forget()
        number = np.fromiter(map(self.known.get, own, repeat(-1)), np.int64, len(own))
        if len(new := np.flatnonzero(number < 0)):
            unknown = [own[i] for i in new]
            self._learn(unknown)
            number[new] = list(map(self.known.__getitem__, unknown))
        word = number[words.codes]
        start, n = (np.cumsum(self.size) - self.size)[word], self.size[word]
        ids = self.ids[np.arange(int(n.sum())) + np.repeat(start - np.cumsum(n) + n, n)]
        return ids, np.bincount(words.text, weights=n, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """An encoder that later tasks of the same process use again, with the words it knows."""
    return WordEncoder(path)


def token_table(docs: DataFrame, tokenizer: str | None = None, end: int = END, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, width and ids of every document: the ids of its text and then ``end``, little-endian, of ``width`` bytes each.

    ``tokenizer`` is the path of a tokenizers file, by default the word vocabulary in TOKENIZER_DIR. A null text counts
    as empty.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                ids, n = encoder(part.column("text"))
                ids = np.insert(ids, np.cumsum(n), end).astype(f"<u{encoder.width}")
                width = pa.array(np.full(len(part), encoder.width, np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), width, _rows(ids, n + 1)], ["doc_id", "width", "ids"])

    return docs.select(F.col(doc_id).alias("doc_id"), filled(text).alias("text")).mapInArrow(encode, f"doc_id {kind}, width int, ids binary")


def _rows(ids: np.ndarray, n: np.ndarray) -> pa.Array:
    """A binary column whose rows have the next ``n`` ids each."""
    offsets = np.append(0, np.cumsum(n) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids))])


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of the token table, and how many each row has."""
    if not len(batch):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = batch.column("width")[0].as_py()
    rows = [x.as_buffer() for x in batch.column("ids")]
    return np.frombuffer(b"".join(rows), f"<u{width}").astype(np.int64), np.array([len(x) // width for x in rows], np.int64)


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens``, as ``token_table`` returns them, to a new folder ``path`` in ascending order of doc_id.

    Rows that share a doc_id are all written, ordered by a hash of their ids; a null doc_id comes first.
    """
    spark = tokens.sparkSession
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(_ids(batch)[0], minlength=len(seen))
            more[:len(seen)] += seen
            seen = more
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "n"])

    # At most one row per id of the vocabulary.
    found = tokens.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    bits = code_lengths(counts)
    spark.createDataFrame([(int(i), int(bits[i])) for i in np.flatnonzero(bits)], "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(bits)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman, start, block = HuffmanCode(code.value), 0, 0
        part = TaskContext.get().partitionId()
        keys, ids, sizes = [], [], []

        def closed() -> pa.RecordBatch:
            own, n, docs = np.concatenate(ids), np.concatenate(sizes), pa.chunked_array(keys).combine_chunks()
            coded, checkpoints = huffman.encode(own)
            whole = pa.array([0, len(docs)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([start], pa.int64()), pa.array([len(own)], pa.int64()),
                pa.ListArray.from_arrays(whole, docs), pa.ListArray.from_arrays(whole, pa.array(n)), pa.array([checkpoints]), pa.array([coded])
            ], ["part", "block", "start", "n_tokens", "doc_ids", "doc_tokens", "checkpoints", "coded"])

        for batch in batches:
            for i in range(0, len(batch), 64):
                few = batch.slice(i, 64)
                own, n = _ids(few)
                keys, ids, sizes = [*keys, few.column("doc_id")], [*ids, own], [*sizes, n]
                if (held := sum(map(len, ids))) >= BLOCK_TOKENS:
                    yield closed()
                    keys, ids, sizes, start, block = [], [], [], start + held, block + 1
        if keys:
            yield closed()

    order = ["doc_id", "tie"]
    ordered = tokens.withColumn("tie", F.xxhash64("ids")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("doc_id", "width", "ids").mapInArrow(
        write, f"part int, block long, start long, n_tokens long, doc_ids array<{kind}>, doc_tokens array<long>, checkpoints binary, coded binary"
    ).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in a folder of token files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it, ``ids`` holds little-endian unsigned 32-bit ids.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    lengths = np.zeros(1, np.uint8)
    for row in spark.read.parquet(f"{path}/code").collect():  # as many rows as the vocabulary has ids
        if row["id"] >= len(lengths):
            lengths = np.pad(lengths, (0, row["id"] + 1 - len(lengths) + 4096))
        lengths[row["id"]] = row["bits"]
    code = spark.sparkContext.broadcast(lengths)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman = HuffmanCode(code.value)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = huffman.decode(row["coded"].as_py(), row["checkpoints"].as_py(), row["n_tokens"].as_py())
                n = row["doc_tokens"].values.to_numpy()
                part, start = np.full(len(n), row["part"].as_py(), np.int32), row["start"].as_py() + np.cumsum(n) - n
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(part), pa.array(start), pa.array(n), _rows(ids, n)],
                                                 ["doc_id", "part", "start", "n_tokens", "ids"])

    # One row per part, that is per task that wrote blocks.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    docs = blocks.select("part", "start", "n_tokens", "doc_ids", "doc_tokens", "checkpoints", "coded").mapInArrow(
        read, f"doc_id {kind}, part int, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def round_trip(docs: DataFrame, path: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs``, write their token files to the new folder ``path`` and read them back."""
    write_token_files(stored(token_table(docs, tokenizer), "tokens", "zstd"), path)
    return read_token_files(docs.sparkSession, path)
