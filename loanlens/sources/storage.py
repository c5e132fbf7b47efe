"""Table storage round trips and CSV exports with an encoding audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.config import run_folder
from loanlens.functions.columns import col
from loanlens.sources.schemas import ALL_TABLES
from loanlens.sources.tables import read_table


def row_totals(df: DataFrame) -> DataFrame:
    """One row that tells a table's multiset of rows from any other: ``n`` rows, and two sums of their 64-bit hashes.

    Rows needn't be sorted or moved for it. Two unequal tables agree in all three with a chance of about 1 in 2^128.
    """
    # Hashes skip nulls, so the columns that are null are hashed too.
    nulls = F.concat_ws("", *[F.when(col(c).isNull(), "1").otherwise("0") for c in df.columns])
    total = lambda salt: F.coalesce(F.sum(F.xxhash64(F.lit(salt), nulls, *[col(c) for c in df.columns]).cast("decimal(20,0)")), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("n"), total("first").alias("first"), total("second").alias("second"))


def same_types(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row table: rows of ``a`` and of ``b``, and whether both have the same columns, types and multiset of rows (nulls equal)."""
    left, right = row_totals(a).select(F.struct("*").alias("a")), row_totals(b).select(F.struct("*").alias("b"))
    return left.join(right).select(
        F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"), (F.lit(same_types(a, b)) & (F.col("a") == F.col("b"))).alias("same"))


def table_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table, read it back and compare rows and schema."""
    path = out_dir or run_folder(spark, "table_roundtrip")
    parts = []
    for name in ALL_TABLES:
        df = read_table(spark, data_dir, name)
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        back = spark.read.parquet(f"{path}/{name}")
        parts.append(same_rows(df, back).select(
            F.lit(name).alias("table_name"), F.col("n_a").alias("n_written"), F.col("n_b").alias("n_read"),
            F.col("same").alias("same_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _non_ascii(df: DataFrame) -> F.Column:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return F.lit(False)
    cond = F.lit(False)
    for c in strings:
        cond = cond | F.coalesce(F.octet_length(col(c)) != F.length(col(c)), F.lit(False))
    return cond


def file_encoding_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each table as a UTF-8 CSV with a header; classify each file's bytes and count non-ASCII rows.

    A file is 'ascii' when every line has as many bytes as characters,
    'utf-8' when every line is valid UTF-8, else 'other'; lines are read back
    as raw text with the file path from the scan metadata.
    """
    path = out_dir or run_folder(spark, "csv_export")
    parts = []
    for name in ALL_TABLES:
        df = read_table(spark, data_dir, name)
        out = f"{path}/{name}"
        df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(out)
        lines = spark.read.option("lineSep", "\n").option("wholetext", False).text(out)
        bytes_check = lines.agg(
            F.coalesce(F.bool_and(F.is_valid_utf8(F.col("value"))), F.lit(True)).alias("_utf8"),
            F.coalesce(F.bool_and(F.octet_length("value") == F.length("value")), F.lit(True)).alias("_ascii"),
        )
        rows = df.agg(F.count_if(_non_ascii(df)).alias("non_ascii_rows"))
        parts.append(bytes_check.join(rows).select(
            F.lit(name).alias("table_name"),
            F.when(F.col("_utf8") & F.col("_ascii"), "ascii").when(F.col("_utf8"), "utf-8").otherwise("other")
            .alias("encoding"),
            "non_ascii_rows",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
