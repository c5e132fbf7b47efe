"""Load the loan tables from CSV files against their declared columns and types.

A first look at the bytes finds out, file by file, the encoding, the line ends and whether records run
over several lines. Files whose records fit on a line are then read in splits, others as a whole. Every
file must have the declared header, and every value must fit its column: else the load fails and names
the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.config import run_folder, table_path
from loanlens.functions.columns import col
from loanlens.sources.schemas import LOAN_TABLES, SCHEMAS

# What stands for a missing value in any column, besides an empty field.
MISSING = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
]
# What a file that is neither UTF-8 nor marked as UTF-16 is taken for: the one single-byte encoding that Spark reads.
OTHER_ENCODING = "iso-8859-1"


def file_formats(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: file, encoding, long_records and crlf.

    A line with an odd number of quotes begins or ends a record of several lines.
    """
    value = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"))
    marked = lambda mark: F.bool_or(F.startswith(F.hex(value.cast("binary")), F.lit(mark)))
    return lines.groupBy("file").agg(
        F.when(marked("FFFE") | marked("FEFF"), "UTF-16").when(F.bool_and(F.is_valid_utf8(value)), "UTF-8").otherwise(OTHER_ENCODING)
        .alias("encoding"),
        F.bool_or(F.regexp_count(value, F.lit('"')) % 2 == 1).alias("long_records"),
        F.bool_and(F.endswith(value, F.lit("\r"))).alias("crlf"),
    )


def _typed(field: T.StructField, file: Column) -> Column:
    """The column's value as its declared type; null where it is missing; an error where it doesn't fit."""
    text = F.when(~col(field.name).isin(MISSING), col(field.name))
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    misfit = F.raise_error(F.concat(file, F.lit(f": {field.name} is declared {field.dataType.simpleString()}, found "), text))
    return F.coalesce(text.try_cast(field.dataType), F.when(text.isNotNull(), misfit.cast(field.dataType))).alias(field.name)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The CSV file or folder of files at ``path`` as a table of type ``schema``.

    Fields may be quoted, with quotes inside doubled. A missing path, another header, a record with more or fewer
    fields and a value that doesn't fit its type fail with the name of the file, the last two when the rows are read.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField("_malformed", T.StringType())])
    groups: dict[tuple, list[str]] = {}
    for row in file_formats(spark, path).collect():
        # UTF-16 text can't be cut at bytes, so such files are read as a whole.
        groups.setdefault((row["encoding"], row["long_records"] or row["encoding"] == "UTF-16", row["crlf"]), []).append(row["file"])
    parts = []
    for (encoding, whole, crlf), files in sorted(groups.items()):
        reader = spark.read.schema(texts).options(
            header=True, enforceSchema=False, encoding=encoding, multiLine=whole, quote='"', escape='"', mode="PERMISSIVE",
            columnNameOfCorruptRecord="_malformed")
        if not crlf and encoding != "UTF-16":
            reader = reader.option("lineSep", "\n")
        rows = reader.csv([f.replace("%20", " ") for f in files]).withColumn("_file", F.col("_metadata.file_path"))
        broken = F.raise_error(F.concat(F.col("_file"), F.lit(": malformed record "), F.substring("_malformed", 1, 200)))
        file = F.when(F.col("_malformed").isNull(), F.col("_file")).otherwise(broken.cast("string"))
        parts.append(rows.withColumn("_file", file).filter(F.col("_file").isNotNull()).select(*[_typed(f, F.col("_file")) for f in schema.fields]))
    if not parts:
        raise ValueError(f"{path}: no header")
    return reduce(DataFrame.unionByName, parts)


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, rows, filled and distinct values, and the sum of its numbers or text lengths."""
    # Values keep their type: turning every number into text and back would cost more than counting it.
    def typed(i: int, f: T.StructField) -> Column:
        kind = {T.StringType: "string", T.DoubleType: "double"}.get(type(f.dataType), "bigint")
        return F.struct(F.lit(i).alias("at"), *[(col(f.name) if k == kind else F.lit(None)).cast(k).alias(k) for k in ("bigint", "double", "string")])

    values = F.array(*[typed(i, f) for i, f in enumerate(table.schema.fields)])
    counts = table.select(F.explode(values).alias("v")).groupBy("v.at", "v.bigint", "v.double", "v.string").agg(F.count(F.lit(1)).alias("n"))
    kinds = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)]
    kinds = table.sparkSession.createDataFrame(kinds, "at int, column_name string, data_type string")
    size = F.coalesce(F.col("bigint").cast("double"), "double", F.length("string").cast("double"))
    filled = size.isNotNull()
    found = kinds.join(counts, "at", "left").groupBy("column_name", "data_type").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("n_filled"),
        F.count_if(filled).alias("n_distinct"), F.coalesce(F.sum(size * F.col("n")), F.lit(0.0)).alias("total"))
    return found.select(F.lit(name).alias("table_name"), "column_name", "data_type", "n_rows", "n_filled", "n_distinct", "total")


def ingest_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` of every loan table, write the typed tables and return their control totals.

    The tables are written to ``out_dir`` (by default a new run folder) as the feature jobs read them.
    """
    path, totals = out_dir or run_folder(spark, "ingested"), []
    for name in LOAN_TABLES:
        target = table_path(path, name)
        read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", SCHEMAS[name]).write.mode("errorifexists").parquet(target)
        totals.append(control_totals(spark.read.parquet(target), name))
    return reduce(DataFrame.unionByName, totals)
