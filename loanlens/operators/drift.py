"""Column-by-column drift tests between a baseline and a current table.

Both tables are reduced once to value counts per (column, value, side); every
test is then an aggregation over those counts. CDF-based tests (Wasserstein,
Kolmogorov-Smirnov) use range-bucketed running totals ordered by value, so a
column with many distinct values is never sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import col
from loanlens.functions.stats import chi2_sf_series
from loanlens.operators.ordered import running_totals
from loanlens.operators.profile import is_numeric

# Thresholds: distances drift at or above 0.1, tests below a p-value of 0.05.
DISTANCE_THRESHOLD = 0.1
P_VALUE_THRESHOLD = 0.05
Z_CRITICAL = 1.96
STD_FLOOR = 0.001
# Baseline row count above which large-sample distances replace tests.
LARGE_BASELINE_ROWS = 1000
# Numeric columns with more distinct baseline values than this are treated as continuous.
CONTINUOUS_MIN_DISTINCT = 5

RESULT_COLUMNS = ["column_name", "n_baseline", "n_current", "score", "drift"]


def shared_columns(baseline: DataFrame, current: DataFrame, exclude: Sequence[str]) -> tuple[list[str], list[str]]:
    """(numeric, text) columns present in both tables, in baseline order."""
    cur = {f.name: f.dataType for f in current.schema.fields}
    numeric, text = [], []
    for f in baseline.schema.fields:
        if f.name in exclude or f.name not in cur:
            continue
        if is_numeric(f.dataType) and is_numeric(cur[f.name]):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            text.append(f.name)
    return numeric, text


def value_counts(baseline: DataFrame, current: DataFrame, columns: Sequence[str], as_type: str) -> DataFrame:
    """(column_name, value, a, b): non-null counts of each value in baseline (a) and current (b)."""
    def side(df: DataFrame, flag: int) -> DataFrame:
        return (
            df.select([col(c).cast(as_type).alias(c) for c in columns])
            .unpivot([], list(columns), "column_name", "value")
            .filter(F.col("value").isNotNull())
            .select("column_name", "value", F.lit(flag).alias("_side"))
        )

    both = side(baseline, 0).unionByName(side(current, 1))
    return both.groupBy("column_name", "value").agg(
        F.count_if(F.col("_side") == 0).alias("a"), F.count_if(F.col("_side") == 1).alias("b")
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name").agg(
        F.sum("a").alias("n_baseline"), F.sum("b").alias("n_current"),
        F.count_if(F.col("a") > 0).alias("n_values"),
    )


def wasserstein(counts: DataFrame, baseline_std: DataFrame) -> DataFrame:
    """Area between the two empirical CDFs over max(baseline population std, 0.001)."""
    cum = running_totals(counts, ["column_name"], ["value"], ["a", "b"], with_next=True)
    gap = F.abs(F.col("cum_a") / F.col("total_a") - F.col("cum_b") / F.col("total_b"))
    area = cum.groupBy("column_name").agg(
        F.sum(F.when(F.col("next_value").isNotNull(), gap * (F.col("next_value") - F.col("value")))).alias("_w"),
        F.max("total_a").alias("n_baseline"), F.max("total_b").alias("n_current"),
    )
    score = F.coalesce(F.col("_w"), F.lit(0.0)) / F.greatest(F.col("_std"), F.lit(STD_FLOOR))
    score = F.when((F.col("n_baseline") > 0) & (F.col("n_current") > 0), score)
    return area.join(baseline_std, "column_name").select(
        "column_name", "n_baseline", "n_current", score.alias("score"),
        F.coalesce(score >= DISTANCE_THRESHOLD, F.lit(False)).alias("drift"),
    )


def kolmogorov_smirnov(counts: DataFrame) -> DataFrame:
    """Largest CDF gap D and its asymptotic two-sided p-value."""
    cum = running_totals(counts, ["column_name"], ["value"], ["a", "b"])
    gap = F.abs(F.col("cum_a") / F.col("total_a") - F.col("cum_b") / F.col("total_b"))
    stat = cum.groupBy("column_name").agg(
        F.max(gap).alias("score"), F.max("total_a").alias("n_baseline"), F.max("total_b").alias("n_current")
    )
    n, m = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    lam = F.col("score") * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * j * j * lam * lam),
    )
    # Below lambda = 0.2 the tail equals 1 to 13 digits while the series has not converged.
    p = F.when(lam < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * series)))
    return stat.select(
        "column_name", "n_baseline", "n_current", "score",
        F.coalesce(p < P_VALUE_THRESHOLD, F.lit(False)).alias("drift"), p.alias("p_value"),
    )


def jensen_shannon(counts: DataFrame) -> DataFrame:
    """Square root of the Jensen-Shannon divergence (natural log) of the value shares."""
    tot = _totals(counts)
    shares = counts.join(F.broadcast(tot), "column_name").select(
        "column_name", "n_baseline", "n_current",
        (F.col("a") / F.col("n_baseline")).alias("p"), (F.col("b") / F.col("n_current")).alias("q"),
    )
    m = (F.col("p") + F.col("q")) / 2

    def kl(x):
        return F.when(x > 0, x * F.log(x / m)).otherwise(F.lit(0.0))

    div = shares.groupBy("column_name").agg(
        F.sum(0.5 * kl(F.col("p")) + 0.5 * kl(F.col("q"))).alias("_js"),
        F.max("n_baseline").alias("n_baseline"), F.max("n_current").alias("n_current"),
    )
    score = F.when((F.col("n_baseline") > 0) & (F.col("n_current") > 0),
                   F.sqrt(F.greatest(F.col("_js"), F.lit(0.0))))
    return div.select("column_name", "n_baseline", "n_current", score.alias("score"),
                      F.coalesce(score >= DISTANCE_THRESHOLD, F.lit(False)).alias("drift"))


def chi_square(counts: DataFrame) -> DataFrame:
    """Current counts against baseline shares over the baseline's values; p-value from the chi-square tail."""
    tot = _totals(counts)
    joined = counts.filter(F.col("a") > 0).join(F.broadcast(tot), "column_name")
    expected = F.col("a") / F.col("n_baseline") * F.col("n_current")
    stat = joined.groupBy("column_name").agg(
        F.sum(F.try_divide(F.pow(F.col("b") - expected, 2), expected)).alias("score"),
        F.max("n_baseline").alias("n_baseline"), F.max("n_current").alias("n_current"),
        F.max("n_values").alias("_k"),
    )

    @F.pandas_udf(T.DoubleType())
    def tail(score: pd.Series, dof: pd.Series) -> pd.Series:
        return chi2_sf_series(score, dof)

    p = F.when(F.col("_k") > 1, tail(F.col("score"), (F.col("_k") - 1).cast("double")))
    return stat.select(
        "column_name", "n_baseline", "n_current", "score",
        F.coalesce(p < P_VALUE_THRESHOLD, F.lit(False)).alias("drift"), p.alias("p_value"),
    )


def proportion(counts: DataFrame, numeric: bool) -> DataFrame:
    """Pooled two-proportion z-test on the share of the smaller of exactly two baseline values."""
    tot = _totals(counts).filter(F.col("n_values") == 2)
    smaller = counts.filter(F.col("a") > 0).groupBy("column_name").agg(F.min("value").alias("_low"))
    joined = counts.join(F.broadcast(tot), "column_name").join(F.broadcast(smaller), "column_name")
    stat = joined.groupBy("column_name").agg(
        F.max("n_baseline").alias("n_baseline"), F.max("n_current").alias("n_current"),
        F.sum(F.when(F.col("value") == F.col("_low"), F.col("a"))).alias("_x1"),
        F.sum(F.when(F.col("value") == F.col("_low"), F.col("b"))).alias("_x2"),
    )
    n1, n2 = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    p1 = F.col("_x1") / n1
    p2 = F.coalesce(F.col("_x2"), F.lit(0)) / n2
    pooled = (F.col("_x1") + F.coalesce(F.col("_x2"), F.lit(0))) / (n1 + n2)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    z = F.when(n2 == 0, F.lit(None).cast("double")).when(se > 0, (p1 - p2) / se).otherwise(F.lit(0.0))
    p = F.lit(2.0) * (F.lit(1.0) - _normal_cdf(F.abs(z)))
    return stat.select(
        "column_name", "n_baseline", "n_current", z.alias("score"),
        F.coalesce(F.abs(z) > Z_CRITICAL, F.lit(False)).alias("drift"), p.alias("p_value"),
    )


def _normal_cdf(x):
    @F.pandas_udf(T.DoubleType())
    def cdf(v: pd.Series) -> pd.Series:
        return v.map(lambda t: float("nan") if pd.isna(t) else 0.5 * math.erfc(-t / math.sqrt(2.0)))

    return cdf(x)


def baseline_population_std(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s_{i}").alias("_std"))
                      for i, c in enumerate(columns)])
    return baseline.agg(*[F.stddev_pop(col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(columns)]) \
        .select(F.inline(stack))


def drift_report(baseline: DataFrame, current: DataFrame, exclude: Sequence[str] = ("SK_ID_CURR",)) -> DataFrame:
    """One test per column, chosen by the baseline size and the column's type and distinct values.

    Large baselines: Wasserstein for numeric columns with more than 5
    distinct values, Jensen-Shannon otherwise. Small baselines: KS for those
    numeric columns, the proportion test for two-valued columns, chi-square
    for the rest.
    """
    numeric, text = shared_columns(baseline, current, exclude)
    num_counts = value_counts(baseline, current, numeric, "double") if numeric else None
    txt_counts = value_counts(baseline, current, text, "string") if text else None
    n_rows = baseline.count()
    large = n_rows > LARGE_BASELINE_ROWS
    parts = []
    if num_counts is not None:
        distinct = _totals(num_counts).select("column_name", "n_values")
        continuous = num_counts.join(
            F.broadcast(distinct.filter(F.col("n_values") > CONTINUOUS_MIN_DISTINCT)), "column_name", "left_semi"
        )
        discrete = num_counts.join(
            F.broadcast(distinct.filter(F.col("n_values") <= CONTINUOUS_MIN_DISTINCT)), "column_name", "left_semi"
        )
        if large:
            parts.append(_tag(wasserstein(continuous, baseline_population_std(baseline, numeric)),
                              "wasserstein", DISTANCE_THRESHOLD))
            parts.append(_tag(jensen_shannon(discrete), "jensen_shannon", DISTANCE_THRESHOLD))
        else:
            parts.append(_tag(kolmogorov_smirnov(continuous), "ks", P_VALUE_THRESHOLD))
            parts += _small_discrete(discrete)
    if txt_counts is not None:
        if large:
            parts.append(_tag(jensen_shannon(txt_counts), "jensen_shannon", DISTANCE_THRESHOLD))
        else:
            parts += _small_discrete(txt_counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _small_discrete(counts: DataFrame) -> list[DataFrame]:
    values = _totals(counts).select("column_name", "n_values")
    binary = counts.join(F.broadcast(values.filter(F.col("n_values") == 2)), "column_name", "left_semi")
    other = counts.join(F.broadcast(values.filter(F.col("n_values") != 2)), "column_name", "left_semi")
    return [
        _tag(proportion(binary, numeric=True), "proportion", P_VALUE_THRESHOLD),
        _tag(chi_square(other), "chi_square", P_VALUE_THRESHOLD),
    ]


def _tag(result: DataFrame, test: str, threshold: float) -> DataFrame:
    return result.select(
        "column_name", F.lit(test).alias("test"), F.col("score").cast("double").alias("score"),
        F.lit(threshold).alias("threshold"), "drift",
    )


def drift_summary(report: DataFrame) -> DataFrame:
    return report.agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.count_if("drift").cast("int").alias("n_drifted"),
        F.sort_array(F.collect_list(F.when(F.col("drift"), F.col("column_name")))).alias("drifted_columns"),
    ).select(
        "n_columns", "n_drifted",
        F.coalesce(F.try_divide(F.col("n_drifted").cast("double"), F.col("n_columns")), F.lit(0.0))
        .alias("share_drifted"),
        "drifted_columns",
        (F.coalesce(F.try_divide(F.col("n_drifted").cast("double"), F.col("n_columns")), F.lit(0.0)) >= 0.5)
        .alias("dataset_drift"),
    )
