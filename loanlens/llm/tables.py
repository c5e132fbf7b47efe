"""What the text operators share: stored intermediate tables and plain text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.config import run_folder

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs its own tasks and not the work before them.
    """
    path = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    pieces = F.split(text, rf"(?<=[^{SPACE}])(?=[{SPACE}])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")
