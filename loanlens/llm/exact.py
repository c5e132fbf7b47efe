"""Exact de-duplication by two-pass Bloom filtering. DataFrame functions only.

The first pass notes in a Bloom filter the text hashes that occur more than once. The
second asks the filter about every row: only possible repeats are shuffled and grouped,
all other rows pass straight through. The filter has a fixed size; where it is too small for
the data more rows are shuffled, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import filled, lower_ascii, stored

#: Words of the filter: one bit each, 4 MB, reach every task.
FILTER_WORDS = 1 << 25


def _signed(df: DataFrame, filter_words: int) -> DataFrame:
    """Add the filter word of a row's text hash, and the one of its 64 places that the hash marks."""
    h = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    place = F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    return df.withColumn("_word", F.pmod(F.shiftrightunsigned(h, 6), F.lit(filter_words)) + 1).withColumn("_place", place)


def _repeats(signed: DataFrame) -> DataFrame:
    """The Bloom filter: the words that more rows fell in than places were marked, as bitmaps of 32,768 words.

    A task adds up its rows by word before they are shuffled.
    """
    words = signed.groupBy("_word").agg(F.count(F.lit(1)).alias("n"), F.bit_or("_place").alias("places"))
    often = words.filter(F.col("n") > F.bit_count("places"))
    return often.groupBy(F.bitmap_bucket_number("_word").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_word")).alias("_bits"))


def exact_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after lower-casing A-Z; null counts as empty. Of equal texts the row
    with the largest doc_id stays. Rows that repeat both a text and the largest doc_id all stay.
    """
    hashed = stored(docs.select(F.col(doc_id).alias("doc_id"), F.sha2(lower_ascii(filled(text)), 256)
                                .alias("text_sha256")), "exact-hashes")
    signed = _signed(hashed, filter_words)
    at = F.bitmap_bit_position("_word")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    asked = signed.withColumn("_bucket", F.bitmap_bucket_number("_word")).join(F.broadcast(_repeats(signed)), "_bucket", "left").withColumn(
        "_maybe", F.coalesce(marked, F.lit(False)))
    alone = asked.filter(~F.col("_maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = asked.filter("_maybe").select("doc_id", "text_sha256")
    # Stored, so that Spark can split a group that holds many of the rows when it joins them.
    groups = stored(maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                                     F.count(F.lit(1)).alias("group_size")), "exact-groups")
    grouped = maybe.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose text a row with a larger doc_id repeats.

    Rows are told apart by doc_id and text, so that a row stays when another one of its doc_id goes.
    """
    gone = exact_duplicates(docs, doc_id=doc_id, text=text).filter(~F.col("kept")).select(
        F.col("doc_id").alias("_gone"), F.col("text_sha256").alias("_gone_text"))
    own_text = F.sha2(lower_ascii(F.coalesce(docs[text], F.lit(""))), 256)
    return docs.join(gone, (docs[doc_id] == gone["_gone"]) & (own_text == gone["_gone_text"]), "left_anti")
