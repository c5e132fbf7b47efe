"""Per-class distribution summaries behind box, density and correlation charts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col
from loanlens.operators.ordered import exact_quantiles, pivot_quantiles


def feature_long(df: DataFrame, features: Sequence[str], class_col: str) -> DataFrame:
    """(column_name, <class_col>, value) for non-null feature values."""
    return (
        df.select(col(class_col), *[col(c).cast("double").alias(c) for c in features])
        .unpivot([class_col], list(features), "column_name", "value")
        .filter(F.col("value").isNotNull())
    )


def box_stats(
    df: DataFrame, features: Sequence[str], class_col: str = "TARGET",
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per (feature, class)."""
    long = feature_long(df, features, class_col)
    if bounds is not None:
        long = long.filter((F.col("value") > bounds[0]) & (F.col("value") < bounds[1]))
    keys = ["column_name", class_col]
    quart = pivot_quantiles(exact_quantiles(long, keys, "value", [0.25, 0.5, 0.75]), keys,
                            {0.25: "q1", 0.5: "median", 0.75: "q3"})
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("value")
    # One row per (feature, class): a size-bounded broadcast.
    return (
        long.join(F.broadcast(quart), keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
            F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
            F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
            F.count_if((v < lo_fence) | (v > hi_fence)).alias("n_outliers"),
        )
        .select("column_name", col(class_col), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                "n_outliers")
    )


def class_density(df: DataFrame, features: Sequence[str], class_col: str = "TARGET", points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid per (feature, class), Scott bandwidth.

    Every value counts at every grid point. Distinct values are weighted by
    their counts, so work grows with them rather than with the rows.
    """
    long = feature_long(df, features, class_col)
    keys = ["column_name", class_col]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
    )
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.select(*keys, "_n", h.alias("_h"), "_min", "_max").filter(
        (F.col("_n") >= 2) & (F.col("_h") > 0)
    )
    start = F.col("_min") - 3 * F.col("_h")
    step = (F.col("_max") - F.col("_min") + 6 * F.col("_h")) / F.lit(points - 1)
    stats = stats.select(*keys, "_n", "_h", start.alias("_start"), step.alias("_step"))
    weighted = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_w"))
    grid = ["_n", "_h", "_start", "_step", "point_index"]
    touched = weighted.join(F.broadcast(stats), keys).withColumn(
        "point_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("_start") + F.col("point_index") * F.col("_step")
    z = (x - F.col("value")) / F.col("_h")
    kernel = F.col("_w") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return touched.groupBy(*keys, *grid).agg(F.sum(kernel).alias("_k")).select(
        "column_name", col(class_col), "point_index", x.alias("x"), (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def pearson_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Correlation of each unordered feature pair over rows where both are present.

    Each task adds up one matrix of counts, sums and products for all pairs, and
    the matrices are merged, so no row is multiplied. Values are taken from the
    column's mean, which keeps the sums exact enough for large values. Null when
    fewer than two complete rows, or when a side is constant or not finite on them.
    """
    k = len(features)
    values = df.select([col(c).cast("double").alias(f"v{i}") for i, c in enumerate(features)])
    finite = [F.when(F.abs(f"v{i}") < math.inf, F.col(f"v{i}")) for i in range(k)]
    centre = np.array([m or 0.0 for m in values.agg(*[F.avg(v) for v in finite]).first()])
    # Row a, column b of each: over rows that have both, what is known of column a.
    names = ["n", "sum", "squares", "product", "low", "high"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, k, k))
        low, high = np.full((k, k), math.inf), np.full((k, k), -math.inf)
        for batch in batches:
            there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            raw = np.column_stack([c.fill_null(0.0).to_numpy() for c in batch.columns])
            x = np.where(there & np.isfinite(raw), raw - centre, 0.0)
            both = there.astype(float)
            total += [both.T @ both, x.T @ both, (x * x).T @ both, x.T @ x]
            for b in range(k):
                rows = there[:, b]
                if rows.any():
                    low[:, b] = np.minimum(low[:, b], np.where(there[rows], raw[rows], math.inf).min(axis=0))
                    high[:, b] = np.maximum(high[:, b], np.where(there[rows], raw[rows], -math.inf).max(axis=0))
        a, b = np.indices((k, k), dtype=np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in [a, b, *total.reshape(4, -1), low.ravel(), high.ravel()]], ["a", "b", *names])

    merged = values.mapInArrow(add_up, "a int, b int, " + ", ".join(f"{c} double" for c in names)).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in names[:4]], F.min("low").alias("low"), F.max("high").alias("high"))
    varies = (F.col("high") > F.col("low")) & (F.col("low") > -math.inf) & (F.col("high") < math.inf)
    side = merged.select("a", "b", "n", "sum", "product", varies.alias("varies"),
                         (F.col("squares") - F.col("sum") * F.col("sum") / F.greatest("n", F.lit(1.0))).alias("spread"))
    other = side.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("sum").alias("sum_b"),
                        F.col("varies").alias("varies_b"), F.col("spread").alias("spread_b"))
    pairs = df.sparkSession.createDataFrame(
        [(i, j, features[i], features[j]) for j in range(k) for i in range(j)], "a int, b int, column_a string, column_b string")
    together = F.col("product") - F.col("sum") * F.col("sum_b") / F.greatest("n", F.lit(1.0))
    corr = F.when(F.col("varies") & F.col("varies_b") & (F.col("spread") > 0) & (F.col("spread_b") > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), together / F.sqrt("spread") / F.sqrt("spread_b"))))
    return pairs.join(side, ["a", "b"], "left").join(other, ["a", "b"], "left").select(
        "column_a", "column_b", F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("n_pairs"), corr.alias("corr"))
