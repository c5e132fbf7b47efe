"""Data-quality and exploration jobs over the raw loan tables and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import distribution, profile
from loanlens.plans.features import applications
from loanlens.sources.schemas import ALL_TABLES, LOAN_TABLES
from loanlens.sources.tables import numeric_columns, read_table, string_columns

KEY, LABEL = "SK_ID_CURR", "TARGET"

# Free-text payload of the request log, left out of per-value listings.
FREE_TEXT = {"score_requests": ["PAYLOAD"]}


def all_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in (names or ALL_TABLES)}


def applicant_features(df: DataFrame) -> list[str]:
    """Numeric applicant columns used as model features: all but the key and the label."""
    return numeric_columns(df, exclude=(KEY, LABEL))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and columns per data type of every table."""
    return profile.table_overview(spark, all_tables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that exactly repeat an earlier row, per table."""
    return profile.repeated_rows(all_tables(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    return profile.describe_numeric(all_tables(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like describe_numeric, with sketch quartiles for very large tables."""
    return profile.describe_numeric(all_tables(spark, data_dir), approximate=True)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled count, distinct values, most frequent value and its count per string column."""
    return profile.describe_categorical(all_tables(spark, data_dir))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, ranked by how many."""
    return profile.missing_by_column(all_tables(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-cell totals per table."""
    return profile.missing_summary(all_tables(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every string column with the missing share."""
    return profile.distinct_values(all_tables(spark, data_dir), FREE_TEXT)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each value of every string column."""
    return profile.category_frequency(all_tables(spark, data_dir), FREE_TEXT)


def narrowest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest storage type of every numeric column of the loan tables."""
    return profile.narrowest_types(all_tables(spark, data_dir, LOAN_TABLES))


def data_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per table: size, types, repeated rows and missing cells."""
    tables = all_tables(spark, data_dir)
    schema = profile.schema_table(spark, tables)
    types = schema.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.count_if(F.col("data_type").isin("tinyint", "smallint", "int", "bigint", "float", "double"))
        .cast("int").alias("n_numeric_columns"),
        F.count_if(F.col("data_type") == "string").cast("int").alias("n_string_columns"),
    )
    missing = profile.missing_summary(tables).select("table_name", "n_missing_cells", "pct_missing")
    repeats = profile.repeated_rows(tables)
    return (
        repeats.join(types, "table_name")
        .join(missing, "table_name")
        .select("table_name", "n_rows", "n_columns", "n_numeric_columns", "n_string_columns", "n_repeated",
                "n_missing_cells", "pct_missing")
    )


def default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default percentage per value of every applicant string column; unlabelled rows count in the base."""
    apps = applications(spark, data_dir).drop("_part")
    cols = string_columns(apps)
    long = apps.select(LABEL, *cols).unpivot([LABEL], cols, "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).alias("n_default"),
    ).select("column_name", "value", "n_rows", "n_default",
             (F.lit(100.0) * F.col("n_default") / F.col("n_rows")).alias("pct_default"))


def box_stats(spark: SparkSession, data_dir: str, bounds: tuple[float, float] | None = None) -> DataFrame:
    """Box-plot statistics of each numeric applicant feature per outcome class."""
    train = read_table(spark, data_dir, "application_train")
    return distribution.box_stats(train, applicant_features(train), LABEL, bounds)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each numeric applicant feature per outcome class on a 200-point grid."""
    train = read_table(spark, data_dir, "application_train")
    return distribution.class_density(train, applicant_features(train), LABEL)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric applicant features."""
    train = read_table(spark, data_dir, "application_train")
    return distribution.pearson_pairs(train, applicant_features(train))
