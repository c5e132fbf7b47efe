"""Find collocations: phrases that occur together more often than their parts explain.

Every task cuts its texts into shards and builds an FM-index over the word ids of each, in both reading
directions. Starting from single words, all intervals of the index are extended to the left and to the
right by turns, which counts every phrase of the shard up to the longest length. Spark adds up the
counts of all shards.

A long phrase can only be frequent if the shorter ones in it are. So a first pass counts word pairs by
hash, a second one longer phrases made of frequent pairs, and the third writes out those phrases that
may be frequent, with exact counts. Between passes a bitmap of fixed size tells what may be frequent;
where it is too small for the data, more phrases are shuffled, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import stored
from loanlens.llm.words import bitmap, byte_class, in_bitmap, split_words

BREAKS = byte_class(".,;:!?\n\x0b\x0c\r")
OUTSIDE = BREAKS | byte_class(" \t")
#: Bytes of text in a shard, unless a single text is longer.
SHARD_BYTES = 10 << 20
#: Places of the bitmap of frequent phrases: 16 MB.
BITMAP_BITS = 1 << 27
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Ranks are taken in this many parts of a language before the last one.
RANK_PARTS = 64


def _order(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` (0 to ``most``), and the sorted keys."""
    low = max(len(keys) - 1, 1).bit_length()
    if int(most).bit_length() + low > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << low | np.arange(len(keys)))
    return packed & (1 << low) - 1, packed >> low


class WordIndex:
    """An FM-index of a sequence of word ids, in which 0 parts pieces and stands at both ends.

    Rows are the sequence's positions, sorted by the ``depth`` ids that start there. For each row the index has the id
    before it and the row of the position before it.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        rank, width = ids.astype(np.int64), 1
        while True:
            most = int(rank.max()) + 1
            order, keys = _order(rank * most + np.append(rank[width:], np.zeros(width, np.int64)), most * most)
            width *= 2
            if width >= depth:
                break
            rank = np.empty(len(ids), np.int64)
            rank[order] = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        row = np.empty(len(ids), np.int64)
        row[order] = np.arange(len(ids))
        self.before, self.row_before = ids[order - 1], row[order - 1]


@dataclass
class Phrases:
    """Phrases of one length: their ids, how often each occurs, and where its rows begin in both indexes."""

    ids: np.ndarray
    n: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.ids[kept], self.n[kept], self.left[kept], self.right[kept])


def single_words(ids: np.ndarray) -> Phrases:
    n = np.bincount(ids)
    start = np.cumsum(n) - n
    return Phrases(np.arange(len(n))[:, None], n, start, start).where(np.arange(len(n)) > 0)


def extend(index: WordIndex, phrases: Phrases, to_left: bool) -> Phrases:
    """All phrases that are one word longer on one side; ``index`` reads from that side."""
    own, twin = (phrases.left, phrases.right) if to_left else (phrases.right, phrases.left)
    begin = np.cumsum(phrases.n) - phrases.n
    owner = np.repeat(np.arange(len(own)), phrases.n)
    rows = np.arange(len(owner)) + np.repeat(own - begin, phrases.n)
    if not len(rows):
        return Phrases(np.zeros((0, phrases.ids.shape[1] + 1), np.int64), *[np.zeros(0, np.int64)] * 3)
    words = int(index.before.max()) + 1
    order, keys = _order(owner * words + index.before[rows], len(own) * words)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    owner, word = np.divmod(keys[first], words)
    start = np.minimum.reduceat(index.row_before[rows[order]], first)
    other = twin[owner] + first - begin[owner]
    ids = np.column_stack([word, phrases.ids[owner]] if to_left else [phrases.ids[owner], word])
    n = np.diff(np.append(first, len(rows)))
    return Phrases(ids, n, *((start, other) if to_left else (other, start))).where(word > 0)


def byte_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: its bytes as the digits of a number in an odd base, then mixed."""
    _, ends, data = values.buffers()
    width = np.int64 if pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type) else np.int32
    ends = np.frombuffer(ends, width)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    size = np.diff(ends)
    h = np.zeros(len(values), np.uint64)
    if len(values) and ends[-1] > ends[0]:
        raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
        powers = np.cumprod(np.full(int(size.max()), HASH_BASE))
        digits = (raw + np.uint64(1)) * powers[np.arange(len(raw)) - np.repeat(ends[:-1] - ends[0], size)]
        filled = size > 0
        h[filled] = np.add.reduceat(digits, (ends[:-1] - ends[0])[filled])
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


def numbered(values: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values (0 to ``many`` - 1) in order, and the place of each value among them."""
    if many > 8 * len(values):
        return np.unique(values, return_inverse=True)
    seen = np.zeros(many, bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[values]


def phrase_hashes(word_hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A hash for each row of ids, from the hashes of its words."""
    h = np.full(len(ids), ids.shape[1], np.uint64)
    for column in ids.T:
        h = (h ^ word_hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h.view(np.int64)


def count_phrases(ids: np.ndarray, longest: int, word_hashes: np.ndarray, may_be_frequent: np.ndarray | None = None,
                  known: int = 0) -> Iterator[Phrases]:
    """The phrases of 1, 2 ... ``longest`` words with their counts.

    Phrases of up to ``known`` words, also those within longer ones, are left out unless the bitmap has them.
    """
    forward, backward = WordIndex(ids, longest), WordIndex(ids[::-1], longest) if longest > 2 else None
    found = single_words(ids)
    yield found
    for words in range(2, longest + 1):
        to_left = words % 2 == 0
        found = extend(forward if to_left else backward, found, to_left)
        if part := min(words, known) if known > 1 else 0:
            new = found.ids[:, :part] if to_left else found.ids[:, words - part:]
            found = found.where(in_bitmap(may_be_frequent, phrase_hashes(word_hashes, new)))
        yield found


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Languages, words as (language, word) and the sequence of their ids, of about ``size`` bytes of text at a time."""
    held, held_bytes = [], 0

    def shard() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        words = split_words(table.column("text").combine_chunks(), OUTSIDE, BREAKS)
        lang = table.column("lang").combine_chunks().dictionary_encode()
        many = max(len(words.dictionary), 1)
        of_text = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64) * many
        pair, ids = numbered(of_text[words.text] + words.codes, many * len(lang.dictionary))
        new_piece = np.append(True, (np.diff(words.breaks) != 0) | (np.diff(words.text) != 0))[:len(ids)]
        place = np.arange(len(ids)) + np.cumsum(new_piece)
        sequence = np.zeros(len(ids) + int(new_piece.sum()) + 1, np.int64)
        sequence[place] = ids + 1
        return (lang.dictionary.take(pa.array(pair // many)), words.dictionary.take(pa.array(pair % many)), sequence)

    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.slice(i, 256)
            held.append(part)
            held_bytes += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if held_bytes >= size:
                yield shard()
                held, held_bytes = [], 0
    if held_bytes:
        yield shard()


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text: str = "text", lang: str = "lang",
                     shard_bytes: int = SHARD_BYTES, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """lang, words, phrase and n of all phrases of up to ``longest`` words that occur at least ``least`` times.

    One more row per language, with 0 words and an empty phrase, counts all its words.
    """
    own = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def hashes_of(langs: pa.Array, words: pa.Array) -> np.ndarray:
        return np.append(np.uint64(0), byte_hashes(words) + byte_hashes(langs) * HASH_BASE)

    def hashed(shortest: int, upto: int, found: object, known: int) -> DataFrame:
        """Hashes of the phrases of ``shortest`` to ``upto`` words that are frequent by the sum of their hash."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for langs, words, ids in _shards(batches, shard_bytes):
                word_hashes = hashes_of(langs, words)
                for phrases in count_phrases(ids, upto, word_hashes, found and found.value, known):
                    if phrases.ids.shape[1] >= shortest:
                        yield from pa.table({"hash": phrase_hashes(word_hashes, phrases.ids), "n": phrases.n}).to_batches(100_000)

        return own.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, ids in _shards(batches, shard_bytes):
            for phrases in count_phrases(ids, longest, hashes_of(langs, words), found.value, longest):
                size = phrases.ids.shape[1]
                parts = [words.take(pa.array(column - 1)) for column in phrases.ids.T]
                yield from pa.table({
                    "lang": langs.take(pa.array(phrases.ids[:, 0] - 1)), "words": np.full(len(phrases.n), size, np.int32),
                    "phrase": pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), "n": phrases.n}).to_batches(100_000)
                if size == 1:
                    total = pa.table({"lang": langs, "n": phrases.n}).group_by("lang").aggregate([("n", "sum")])
                    yield pa.RecordBatch.from_arrays([
                        total["lang"].combine_chunks(), pa.array([0] * len(total), pa.int32()), pa.array([""] * len(total), pa.string()),
                        total["n_sum"].combine_chunks()], ["lang", "words", "phrase", "n"])

    context, found = docs.sparkSession.sparkContext, None
    if longest > 1:
        marked = bitmap(hashed(2, 2, None, 0), "hash", bitmap_bits)
        if longest > 2:
            pairs = context.broadcast(marked)
            marked = marked | bitmap(hashed(3, longest, pairs, 2), "hash", bitmap_bits)
            pairs.destroy()
        found = context.broadcast(marked)
    else:
        found = context.broadcast(None)
    return own.mapInArrow(named, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(
        F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, part_of: float = 0.8, most: int = 2000, text: str = "text",
                 lang: str = "lang", shard_bytes: int = SHARD_BYTES, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut into pieces at punctuation and line ends, and pieces into words at spaces and tabs; A-Z count as
    a-z. ``a`` counts the phrase. It is cut in two where score = floor(2,000,000 a / (l + r)) is lowest, l and r counting
    the two parts; n counts all words of the language. A phrase is left out if a longer one around it occurs at least
    ``least`` times and ``part_of`` as often. Ties go to the more frequent phrase, then by the bytes of the phrase.
    A null text has no words, a null language is ``und``, and repeated rows count each time.
    """
    counted = stored(frequent_phrases(docs, longest, least, text, lang, shard_bytes, bitmap_bits), "phrases")
    totals = counted.filter("words = 0").select("lang", F.col("n").alias("n"))
    known = counted.filter("words > 0").select("lang", "phrase", "n")
    candidates = counted.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    parts = F.split("phrase", " ")
    joined = lambda start, size: F.array_join(F.slice(parts, start, size), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    around = candidates.filter("words > 2").select(
        "lang", "a", F.explode(F.array(joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < round(100 * part_of) * F.col("a"))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).filter(
        F.col("rank") <= most)
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= most)
        .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
