"""Table profiling: sizes, types, repeats, missing values and per-column summaries.

Per-column statistics work on a long (table_name, column_name, value) form
built with ``unpivot``; the unpivot is a projection inside the scan's stage, so
many columns cost one pass and one shuffle rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import col
from loanlens.operators.ordered import exact_quantiles, pivot_quantiles, range_row_numbers

Tables = Mapping[str, DataFrame]

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL + FLOATING)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_long(
    tables: Tables, exclude: Mapping[str, Sequence[str]] | None = None,
    change: Callable[[str, str, Column], Column] = lambda table, column, value: value,
) -> DataFrame:
    """(table_name, column_name, value double) for every numeric cell, nulls kept.

    ``change`` makes a column's values from its table's name, its own name and the values as doubles.
    """
    parts = []
    for name, df in tables.items():
        skip = set((exclude or {}).get(name, ()))
        cols = [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]
        if not cols:
            continue
        parts.append(
            df.select([change(name, c, col(c).cast("double")).alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value")
            .select(F.lit(name).alias("table_name"), "column_name", "value")
        )
    return _union(parts)


def string_long(tables: Tables, exclude: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """(table_name, column_name, value string) for every string cell, nulls kept."""
    parts = []
    for name, df in tables.items():
        skip = set((exclude or {}).get(name, ()))
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
        if not cols:
            continue
        parts.append(
            df.select([col(c) for c in cols])
            .unpivot([], cols, "column_name", "value")
            .select(F.lit(name).alias("table_name"), "column_name", "value")
        )
    return _union(parts)


def row_counts(tables: Tables) -> DataFrame:
    """(table_name, n_rows) in one job over all tables."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
         for n, df in tables.items()]
    )


def schema_table(spark: SparkSession, tables: Tables) -> DataFrame:
    """(table_name, position, column_name, data_type) from the schemas alone."""
    rows = [
        (name, i, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def table_overview(spark: SparkSession, tables: Tables) -> DataFrame:
    schema = schema_table(spark, tables)
    per_type = schema.groupBy("table_name", "data_type").agg(F.count(F.lit(1)).cast("int").alias("n_type_columns"))
    n_cols = schema.groupBy("table_name").agg(F.count(F.lit(1)).cast("int").alias("n_columns"))
    return (
        per_type.join(n_cols, "table_name")
        .join(row_counts(tables), "table_name")
        .select(
            "table_name", "data_type", "n_rows", "n_columns", "n_type_columns",
            (F.lit(100.0) * F.col("n_type_columns") / F.col("n_columns")).alias("pct_type"),
        )
    )


def repeated_rows(tables: Tables) -> DataFrame:
    """(table_name, n_rows, n_repeated): rows equal to an earlier row, nulls equal."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_repeated"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_repeated")
        )
    return _union(parts)


def null_counts(tables: Tables) -> DataFrame:
    """(table_name, column_name, position, n_missing, n_rows) with one aggregation per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count_if(col(c).isNull()).alias(c) for c in df.columns]
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        stack = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), col(c).alias("n_missing"))
              for i, c in enumerate(df.columns)]
        )
        parts.append(
            wide.select(F.col("_rows").alias("n_rows"), F.inline(stack)).select(
                F.lit(name).alias("table_name"), "column_name", "position", "n_missing", "n_rows"
            )
        )
    return _union(parts)


def missing_by_column(tables: Tables) -> DataFrame:
    counts = null_counts(tables).filter(F.col("n_missing") > 0)
    # One row per column: the window input is bounded by the schema width.
    w = Window.partitionBy("table_name").orderBy(F.col("n_missing").desc(), F.col("column_name"))
    return counts.select(
        "table_name", "column_name", "n_missing",
        (F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("pct_missing"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def missing_summary(tables: Tables) -> DataFrame:
    return null_counts(tables).groupBy("table_name").agg(
        (F.max("n_rows") * F.count(F.lit(1))).cast("bigint").alias("n_cells"),
        F.sum("n_missing").cast("bigint").alias("n_missing_cells"),
        F.coalesce(
            F.try_divide(F.lit(100.0) * F.sum("n_missing"), F.max("n_rows") * F.count(F.lit(1))), F.lit(0.0)
        ).alias("pct_missing"),
        F.count_if(F.col("n_missing") > 0).cast("int").alias("n_columns_with_missing"),
    )


QUARTILES = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
#: Sketched quantiles around each quartile; the outermost ones enclose it.
AROUND = [round(q + step / 5000, 4) for q in QUARTILES for step in range(-5, 6)]
#: From this many values on, the enclosing quantiles lie several ranks beyond the sketch's error.
NARROWED_FROM = 10_000


def _near_quartiles(value: Column, around: Sequence[float]) -> Column:
    """``value`` where a quartile can lie; elsewhere the nearest limit in order, so that ranks stay as they are."""
    size = len(AROUND) // len(QUARTILES)
    near = F.when(value.isNull(), None)
    for first in range(0, len(AROUND), size):
        low, high = around[first], around[first + size - 1]
        near = near.when(value <= low, low).when(value <= high, value)
    return near.otherwise(around[-1])


def describe_numeric(tables: Tables, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column.

    Exact quartiles interpolate at (n - 1) * q; the approximate variant uses a
    quantile sketch with rank error at most n / ``accuracy``. The moments and
    the sketch come from one aggregation with one row per column. Exact
    quartiles need a second pass, in which only the values near a quartile are
    told apart: under 1% of a large column is shuffled and sorted.
    """
    long = numeric_long(tables)
    keys = ["table_name", "column_name"]
    probes = list(QUARTILES) if approximate else AROUND
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", probes, accuracy if approximate else 10000).alias("_q"),
    )
    if approximate:
        return moments.select(
            *keys, "n", "mean", "std", "min", *[F.col("_q")[i].alias(c) for i, c in enumerate(QUARTILES.values())], "max")
    # One row per column of the schema.
    fitted = moments.collect()
    around = {(r["table_name"], r["column_name"]): r["_q"] for r in fitted if r["n"] >= NARROWED_FROM}
    moments = long.sparkSession.createDataFrame(fitted, moments.schema)
    near = numeric_long(tables, change=lambda table, column, value: (
        _near_quartiles(value, around[table, column]) if (table, column) in around else value))
    bounds = moments.select(*keys, F.coalesce(F.array_distinct("_q"), F.array().cast("array<double>")).alias("_bounds"))
    quart = pivot_quantiles(exact_quantiles(near, keys, "value", list(QUARTILES), bounds=bounds), keys, QUARTILES)
    return moments.join(quart, keys, "left").select(
        *keys, "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_categorical(tables: Tables) -> DataFrame:
    long = string_long(tables)
    keys = ["table_name", "column_name"]
    per_value = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v"))))
    return per_value.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n"),
        F.count("value").cast("bigint").alias("n_distinct"),
        best.alias("_best"),
    ).select(
        *keys, "n", "n_distinct", F.col("_best.v").alias("top"),
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias("freq"),
    )


def distinct_values(tables: Tables, exclude: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    long = string_long(tables, exclude)
    keys = ["table_name", "column_name"]
    per_value = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_value.groupBy(*keys).agg(
        F.sort_array(F.collect_list("value")).alias("distinct_values"),
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("n_distinct"),
        F.sum("_n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
    )
    return totals.select(
        *keys, "distinct_values", "n_distinct", (F.lit(100.0) * F.col("_nulls") / F.col("_rows")).alias("pct_missing")
    )


def category_frequency(tables: Tables, exclude: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    long = string_long(tables, exclude).filter(F.col("value").isNotNull())
    keys = ["table_name", "column_name"]
    per_value = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = range_row_numbers(per_value.withColumn("_neg", -F.col("n_rows")), keys, ["_neg", "value"])
    totals = per_value.groupBy(*keys).agg(F.sum("n_rows").alias("_total"))
    return ranked.join(F.broadcast(totals), keys).select(
        *keys, "value", "n_rows",
        (F.lit(100.0) * F.col("n_rows") / F.col("_total")).alias("pct"),
        (F.col("_rank") + 1).cast("int").alias("rank"),
    )


def narrowest_types(tables: Tables) -> DataFrame:
    parts = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if is_numeric(f.dataType)]
        if not fields:
            continue
        wide = df.agg(
            *[F.min(col(f.name)).cast("double").alias(f"min_{i}") for i, f in enumerate(fields)],
            *[F.max(col(f.name)).cast("double").alias(f"max_{i}") for i, f in enumerate(fields)],
        )
        stack = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(isinstance(f.dataType, INTEGRAL)).alias("integral"),
                    F.col(f"min_{i}").alias("min_value"),
                    F.col(f"max_{i}").alias("max_value"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(stack)))
    lo, hi = F.col("min_value"), F.col("max_value")

    def fits(a: int, b: int):
        return lo.isNull() | ((lo >= a) & (hi <= b))

    target = (
        F.when(~F.col("integral"), "float")
        .when(fits(-(2**7), 2**7 - 1), "tinyint")
        .when(fits(-(2**15), 2**15 - 1), "smallint")
        .when(fits(-(2**31), 2**31 - 1), "int")
        .otherwise("bigint")
    )
    return _union(parts).select("table_name", "column_name", "min_value", "max_value", target.alias("target_type"))


def narrow(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the chosen narrower types; values that fit never change."""
    return df.select([col(c).cast(types[c]).alias(c) if c in types else col(c) for c in df.columns])
