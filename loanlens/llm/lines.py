"""Drop lines that many documents share, and put the other lines together again.

Lines are exploded, hashed and counted by document. Only hashes and positions are
shuffled for that; each text meets the list of its dropped positions once, at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.tables import filled, lower_ascii, stored

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes lines alike: white space around them and the case of A-Z don't count."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


@F.pandas_udf(T.StringType())
def _without(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, dropped in parts:
        out = []
        for text, gone in zip(texts, dropped):
            if gone is not None and len(gone):
                gone = set(gone.tolist())
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        yield pd.Series(out, dtype=object)


def drop_shared_lines(docs: DataFrame, least_docs: int = 2, least_chars: int = 10, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per document: doc_id, text without shared lines, n_lines before dropping and n_dropped.

    A line whose key has at least ``least_chars`` code points and stands in at least ``least_docs`` documents
    stays only in the smallest doc_id that holds it, there as often as it occurs. A null or empty text is one
    empty line. Rows that repeat a doc_id count as one document; each loses the positions dropped in any.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), filled(text).alias("text"))
    key = line_key(F.col("line"))
    lines = stored(
        own.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("doc_id", "at", key.alias("key")).filter(F.length("key") >= least_chars)
        .select("doc_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    held = lines.select("h1", "h2", "doc_id").distinct()
    shared = stored(held.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") >= least_docs).select("h1", "h2", "first_id"), "shared-lines")
    gone = (lines.join(shared, ["h1", "h2"]).filter("doc_id != first_id")
            .groupBy("doc_id").agg(F.collect_set("at").alias("gone")))
    return own.join(gone, "doc_id", "left").select(
        "doc_id", _without("text", "gone").alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
