"""Missing-value imputation fitted on labelled rows and applied to every row.

Fitting reduces each feature to one fill value, so only a (column, fill)
table of schema width reaches the driver, where it becomes literal
``coalesce`` expressions in a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col, finite_or_null
from loanlens.operators.ordered import exact_quantiles

STRATEGIES = ("mean", "median", "mode")


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) with non-finite values as null; the finite check runs once, after unpivot."""
    return (
        df.select([col(c).cast("double").alias(c) for c in columns])
        .unpivot([], list(columns), "column_name", "value")
        .select("column_name", finite_or_null("value").alias("value"))
    )


def fit_fill_values(df: DataFrame, columns: Sequence[str], strategy: str) -> DataFrame:
    """(column_name, fill) per column; fill is null when the column has no finite value."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown imputation strategy {strategy!r}; expected one of {STRATEGIES}")
    long = _long(df, columns)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    if strategy == "mean":
        fills = long.groupBy("column_name").agg(F.avg("value").alias("fill"))
    elif strategy == "median":
        fills = exact_quantiles(long, ["column_name"], "value", [0.5]).select(
            "column_name", F.col("value").alias("fill")
        )
    else:
        counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("_n")
        )
        # Most frequent value, the smallest on ties.
        fills = counts.groupBy("column_name").agg(
            F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v"))).alias("_best")
        ).select("column_name", F.col("_best.v").alias("fill"))
    return names.join(fills, "column_name", "left")


def collect_fills(fills: DataFrame) -> dict[str, float | None]:
    return {r["column_name"]: r["fill"] for r in fills.collect()}


def apply_fills(df: DataFrame, fills: dict[str, float | None], default: float = 0.0) -> DataFrame:
    """Replace null, NaN and +/- infinity by the column's fill (``default`` when it has none)."""
    out = []
    for c in df.columns:
        if c in fills:
            value = fills[c] if fills[c] is not None else default
            out.append(F.coalesce(finite_or_null(c), F.lit(float(value))).alias(c))
        else:
            out.append(col(c))
    return df.select(out)


def empty_columns(fills: dict[str, float | None]) -> list[str]:
    return sorted(c for c, v in fills.items() if v is None)
