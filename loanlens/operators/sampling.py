"""Reproducible splits, folds, subsamples and class weights.

Membership is decided by a seeded hash of the row key (``seeded_order``), so
it depends only on the key and the seed, never on row order, partitioning or
the number of executors. Exact quotas use distributed ranks from
:mod:`loanlens.operators.ordered`, not a window over a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col, seeded_order
from loanlens.operators.ordered import row_numbers

SEED = 42
# Seeded orders are 15 hex digits, spread evenly over [0, 16**15).
HASH_RANGE = float(16**15)


def _ranked(df: DataFrame, key: str, group_cols: list[str], seed: int) -> DataFrame:
    ordered = df.withColumn("_order", seeded_order(key, seed))
    return row_numbers(ordered, group_cols, ["_order", key], uniform_max=HASH_RANGE).drop("_order")


def stratified_split(
    df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET", test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test'); each class sends round-half-up(fraction * n_c) rows to test."""
    ranked = _ranked(df, key, [label], seed)
    quota = F.floor(F.col("_group_rows") * F.lit(test_fraction) + F.lit(0.5))
    return ranked.select(
        *[col(c) for c in df.columns],
        F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def subsample(df: DataFrame, key: str = "SK_ID_CURR", fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Exactly floor(fraction * n) rows without replacement."""
    ranked = _ranked(df, key, [], seed)
    return ranked.filter(F.col("_rank") < F.floor(F.col("_group_rows") * F.lit(fraction))).select(
        *[col(c) for c in df.columns]
    )


def assign_folds(
    df: DataFrame, key: str = "SK_ID_CURR", k: int = 5, seed: int = SEED, stratify_by: str | None = None
) -> DataFrame:
    """Add ``fold`` in 1..k; sizes differ by at most one, the first n mod k folds being larger.

    With ``stratify_by``, folds are dealt within each class, so every fold
    keeps the class shares.
    """
    groups = [stratify_by] if stratify_by else []
    ranked = _ranked(df, key, groups, seed)
    return ranked.select(*[col(c) for c in df.columns], (F.pmod(F.col("_rank"), F.lit(k)) + 1).cast("int").alias("fold"))


def class_weights(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Balanced weight per class: n / (classes * class rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        label, "n_rows",
        (F.sum("n_rows").over(_all()) / (F.count(F.lit(1)).over(_all()) * F.col("n_rows"))).alias("weight"),
    )


def _all():
    from pyspark.sql import Window

    # One row per class: the window spans a handful of rows.
    return Window.partitionBy(F.lit(0))


def with_weights(df: DataFrame, label: str = "TARGET", weight_col: str = "weight") -> DataFrame:
    """Attach balanced class weights as a column (the weights table has one row per class)."""
    return df.join(F.broadcast(class_weights(df, label).select(label, F.col("weight").alias(weight_col))), label)
