"""Running totals, ranks and exact quantiles without a whole-group window.

A window partitioned only by a low-cardinality key (a column name, a class, a
fold) sends every row of that key to one task. These helpers instead cut each
group into value ranges with an approximate-quantile sketch, run the window
inside each (group, range) pair, and add the totals of the earlier ranges from
a small per-range table. Results are exact; only the work split is
approximate.

``group_cols`` must name few groups (columns of a schema, classes, folds): one
row of range bounds per group is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.config import run_folder
from loanlens.functions.columns import col

DEFAULT_PROBES = 256


def _with_group(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_grp", F.lit(0)), ["_grp"]


def _bucket_of(df: DataFrame, value: Column, probes: int) -> DataFrame:
    """Add ``_bucket`` = number of entries of the sorted ``_bounds`` array below ``value``.

    A binary search unrolled into one projection per halving step, so each row
    does log2(probes) lookups instead of scanning the array.
    """
    steps = []
    step = 1
    while step < probes:
        steps.append(step)
        step *= 2
    out = df.withColumn("_bucket", F.lit(0))
    for step in reversed(steps):
        cand = F.col("_bucket") + F.lit(step)
        out = out.withColumn(
            "_bucket",
            F.when(F.try_element_at(F.col("_bounds"), cand) < value, cand).otherwise(F.col("_bucket")),
        )
    return out


def range_bounds(value: Column, probes: int = DEFAULT_PROBES) -> Column:
    """Aggregate: sorted distinct approximate quantiles that cut a group into about ``probes`` ranges."""
    percentages = [i / probes for i in range(1, probes)]
    return F.array_distinct(F.percentile_approx(value.cast("double"), percentages, max(10000, probes * 20)))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    probes: int = DEFAULT_PROBES,
    with_next: bool = False,
    uniform_max: float | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum in ``order_cols`` order) and ``total_<c>`` per group.

    Equivalent to ``sum(c) over (partition by group order by order_cols rows
    unbounded preceding)``; ``order_cols`` should identify rows within a group.
    The first order column must be numeric; it decides the ranges. With
    ``with_next``, ``next_value`` holds the following row's first order value
    (null on the last row of a group). When the first order column is known
    to be spread evenly over [0, ``uniform_max``) (a hash), ranges are cut
    arithmetically and the sketch pass is skipped. ``bounds`` may supply the
    per-group sorted range bounds (column ``_bounds``) when a caller already
    computed them in another aggregation over the same rows.
    """
    original = list(df.columns)
    df, g = _with_group(df, group_cols)
    o0 = order_cols[0]
    if uniform_max is not None:
        cut = F.floor(col(o0).cast("double") / F.lit(float(uniform_max)) * F.lit(probes)).cast("int")
        bucketed = df.select(*[col(c) for c in df.columns],
                             F.least(F.greatest(cut, F.lit(0)), F.lit(probes - 1)).alias("_bucket"))
    else:
        if bounds is None:
            bounds = df.groupBy(*g).agg(range_bounds(col(o0), probes).alias("_bounds"))
        bucketed = _bucket_of(df.join(F.broadcast(bounds), g), col(o0).cast("double"), probes).select(
            *[col(c) for c in df.columns], "_bucket"
        )
    per_bucket = bucketed.groupBy(*g, "_bucket").agg(
        *[F.sum(col(c)).alias(f"_t_{c}") for c in sum_cols], F.min(col(o0)).alias("_bmin")
    )
    wg = Window.partitionBy(*g)
    wo = wg.orderBy("_bucket")
    before = wo.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *g,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_t_{c}").over(wg).alias(f"total_{c}") for c in sum_cols],
        F.lead("_bmin").over(wo).alias("_next_bmin"),
    )
    w = Window.partitionBy(*g, "_bucket").orderBy(*[col(o) for o in order_cols])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out_cols = [col(c) for c in original]
    out_cols += [(F.sum(col(c)).over(running) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols]
    out_cols += [F.col(f"total_{c}") for c in sum_cols]
    if with_next:
        out_cols.append(F.coalesce(F.lead(col(o0)).over(w), F.col("_next_bmin")).alias("next_value"))
    return bucketed.join(F.broadcast(offsets), g + ["_bucket"]).select(out_cols)


def row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], probes: int = DEFAULT_PROBES,
    uniform_max: float | None = None,
) -> DataFrame:
    """Add ``_rank`` (0, 1, ...) in ``order_cols`` order within each group, and ``_group_rows``."""
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_totals(ones, group_cols, order_cols, ["_one"], probes, uniform_max=uniform_max)
    return ranked.select(
        *[col(c) for c in df.columns],
        (F.col("cum__one") - 1).alias("_rank"),
        F.col("total__one").alias("_group_rows"),
    )


def range_row_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Add ``_rank`` (0, 1, ...) in ``order_cols`` order within each group, for any orderable columns.

    Rows are cut into ranges over all order columns together, so that many rows with an equal first one still
    spread over tasks. The cut is stored, since later steps must see the same ranges.
    """
    path = run_folder(df.sparkSession, "ranks")
    df.repartitionByRange(*[col(c) for c in [*group_cols, *order_cols]]).withColumn(
        "_range", F.spark_partition_id()).write.parquet(path)
    cut = df.sparkSession.read.parquet(path)
    # One row per group and range.
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *group_cols, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(*[col(c) for c in order_cols]))
    return cut.withColumn("_within", within).join(offsets, [*group_cols, "_range"]).select(
        *[col(c) for c in df.columns], (F.col("_before") + F.col("_within") - 1).alias("_rank"))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    probes: int = DEFAULT_PROBES,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Quantiles with linear interpolation at position (n - 1) * q of the sorted non-null values.

    Returns one row per (group, q) with ``value``; repeated values count each
    time. Values are counted per distinct value first, so a value held by a
    large share of rows is a single row in every later step.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cum = running_totals(counts, group_cols, [value_col], ["_n"], probes, bounds=bounds)
    targets = F.array(
        *[
            F.struct(
                F.lit(float(q)).alias("q"),
                F.floor((F.col("total__n") - 1) * F.lit(float(q))).alias("lo"),
                F.ceil((F.col("total__n") - 1) * F.lit(float(q))).alias("hi"),
                ((F.col("total__n") - 1) * F.lit(float(q))).alias("pos"),
            )
            for q in probs
        ]
    )
    first_rank = F.col("cum__n") - F.col("_n")
    last_rank = F.col("cum__n") - 1
    hits = (
        cum.select(*group_cols, col(value_col).cast("double").alias("_v"), first_rank.alias("_a"),
                   last_rank.alias("_b"), F.explode(targets).alias("_t"))
        .filter(
            ((F.col("_t.lo") >= F.col("_a")) & (F.col("_t.lo") <= F.col("_b")))
            | ((F.col("_t.hi") >= F.col("_a")) & (F.col("_t.hi") <= F.col("_b")))
        )
    )
    in_lo = (F.col("_t.lo") >= F.col("_a")) & (F.col("_t.lo") <= F.col("_b"))
    in_hi = (F.col("_t.hi") >= F.col("_a")) & (F.col("_t.hi") <= F.col("_b"))
    agg = hits.groupBy(*group_cols, F.col("_t.q").alias("q")).agg(
        F.max(F.when(in_lo, F.col("_v"))).alias("_vlo"),
        F.max(F.when(in_hi, F.col("_v"))).alias("_vhi"),
        F.max(F.col("_t.pos") - F.col("_t.lo")).alias("_frac"),
    )
    return agg.select(
        *group_cols, "q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("value")
    )


def pivot_quantiles(quantiles: DataFrame, group_cols: Sequence[str], names: dict[float, str]) -> DataFrame:
    """One row per group with a column per quantile."""
    return quantiles.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(n) for q, n in names.items()]
    )


def running_column(name: str) -> Column:
    return F.col(f"cum_{name}")
