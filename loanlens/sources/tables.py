"""Typed scans of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.config import table_path
from loanlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN means 'missing' in the source exports; make it SQL NULL."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType)).alias(field.name)
        cols.append(c)
    return df.select(cols)


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the stored schema must match ``SCHEMAS``.

    The check reads only the footer metadata. NaN in floating columns becomes NULL.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if declared and name in SCHEMAS:
        schema = SCHEMAS[name]
        check_schema(df.schema, schema, name)
        df = df.select([F.col(f.name) for f in schema.fields])
    return nan_to_null(df)


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]
