"""Evaluation of default scores: confusion counts, business cost, ROC area and thresholds.

Every function takes a table of (label, score) rows with optional group
columns (model, split, fold) and returns one row per group. Score orderings
(ROC area, cost curves) use the range-bucketed running totals of
:mod:`loanlens.operators.ordered` over distinct scores, so a single group is
never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col
from loanlens.operators.ordered import running_totals

# A missed default costs this many times a wrongly refused good applicant.
MISSED_DEFAULT_WEIGHT = 10.0
WRONG_REFUSAL_WEIGHT = 1.0


def confusion(
    scores: DataFrame, threshold: float | str = 0.5, label: str = "label", score: str = "proba",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """tp, fn, fp, tn with positive meaning score > threshold, strictly."""
    t = F.lit(float(threshold)) if isinstance(threshold, (int, float)) else col(threshold)
    y, p = col(label), col(score)
    pred = p > t
    grouped = scores.groupBy(*group_cols) if group_cols else scores.groupBy()
    return grouped.agg(
        F.count_if((y == 1) & pred).alias("tp"),
        F.count_if((y == 1) & ~pred).alias("fn"),
        F.count_if((y != 1) & pred).alias("fp"),
        F.count_if((y != 1) & ~pred).alias("tn"),
    )


def cost_expr(fn_w: float = MISSED_DEFAULT_WEIGHT, fp_w: float = WRONG_REFUSAL_WEIGHT) -> Column:
    """(w_fn * fn + w_fp * fp) / (w_fn * fn + w_fp * fp + tp + tn); lower is better."""
    bad = F.lit(fn_w) * F.col("fn") + F.lit(fp_w) * F.col("fp")
    return F.try_divide(bad, bad + F.col("tp") + F.col("tn"))


def _ratio0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def accuracy_expr() -> Column:
    return _ratio0(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))


def recall_expr() -> Column:
    return _ratio0(F.col("tp"), F.col("tp") + F.col("fn"))


def precision_expr() -> Column:
    return _ratio0(F.col("tp"), F.col("tp") + F.col("fp"))


def f1_expr() -> Column:
    return _ratio0(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def balanced_accuracy_expr() -> Column:
    return (recall_expr() + _ratio0(F.col("tn"), F.col("tn") + F.col("fp"))) / 2


def classification_metrics(confusion_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return confusion_df.select(
        *keep, accuracy_expr().alias("accuracy"), recall_expr().alias("recall"),
        precision_expr().alias("precision"), f1_expr().alias("f1"),
    )


def _score_counts(scores: DataFrame, label: str, score: str, group_cols: Sequence[str]) -> DataFrame:
    return (
        scores.filter(col(score).isNotNull())
        .groupBy(*group_cols, col(score).cast("double").alias("_s"))
        .agg(F.count_if(col(label) == 1).alias("_pos"), F.count_if(col(label) != 1).alias("_neg"))
    )


def roc_auc(
    scores: DataFrame, label: str = "label", score: str = "proba", group_cols: Sequence[str] = ()
) -> DataFrame:
    """n_pos, n_neg and the ROC area (ties count one half); null when a class is absent."""
    counts = _score_counts(scores, label, score, group_cols)
    cum = running_totals(counts, group_cols, ["_s"], ["_neg"])
    wins = F.col("_pos").cast("double") * (F.col("cum__neg") - F.col("_neg") + 0.5 * F.col("_neg"))
    grouped = cum.groupBy(*group_cols) if group_cols else cum.groupBy()
    return grouped.agg(
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    ).select(
        *group_cols, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
        .alias("auc"),
    )


def cost_curve(
    scores: DataFrame, label: str = "label", score: str = "proba", group_cols: Sequence[str] = (),
    fn_w: float = MISSED_DEFAULT_WEIGHT, fp_w: float = WRONG_REFUSAL_WEIGHT,
) -> DataFrame:
    """Confusion counts and cost at every distinct score used as the threshold (positive: score > t)."""
    counts = _score_counts(scores, label, score, group_cols)
    cum = running_totals(counts, group_cols, ["_s"], ["_pos", "_neg"])
    return cum.select(
        *group_cols,
        F.col("_s").alias("threshold"),
        (F.col("total__pos") - F.col("cum__pos")).alias("tp"),
        F.col("cum__pos").alias("fn"),
        (F.col("total__neg") - F.col("cum__neg")).alias("fp"),
        F.col("cum__neg").alias("tn"),
    ).withColumn("cost", cost_expr(fn_w, fp_w))


def best_threshold(curve: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The lowest-cost row of a cost curve, the smallest threshold on ties."""
    fields = ["threshold", "tp", "fn", "fp", "tn", "cost"]
    best = F.min(F.struct(F.col("cost").alias("_c"), *[F.col(f) for f in fields]))
    grouped = curve.groupBy(*group_cols) if group_cols else curve.groupBy()
    return grouped.agg(best.alias("_b")).select(*group_cols, *[F.col(f"_b.{f}").alias(f) for f in fields])


def grid_cost_curve(
    scores: DataFrame, label: str = "label", score: str = "proba", group_cols: Sequence[str] = (),
    steps: int = 1000, fn_w: float = MISSED_DEFAULT_WEIGHT, fp_w: float = WRONG_REFUSAL_WEIGHT,
) -> DataFrame:
    """Cost at thresholds k / steps for k = 0..steps, for scores in [0, 1].

    Counts per grid cell replace the per-score ordering, so curves of many
    groups (folds of many trials) can be averaged threshold by threshold.
    """
    cell = F.least(F.lit(steps), F.greatest(F.lit(0), F.ceil(col(score) * steps).cast("int")))
    counts = scores.groupBy(*group_cols, cell.alias("_k")).agg(
        F.count_if(col(label) == 1).alias("_pos"), F.count_if(col(label) != 1).alias("_neg")
    )
    # Every group gets every grid threshold: steps + 1 rows per group.
    keys = counts.select(*group_cols).distinct() if group_cols else scores.sparkSession.range(1).select()
    frame = keys.select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_t"))
    # A row with cell k is positive at threshold t/steps exactly when k > t.
    joined = frame.join(counts.withColumnRenamed("_k", "_t"), [*group_cols, "_t"], "left").fillna(0, ["_pos", "_neg"])
    w_keys = list(group_cols)
    w = (Window.partitionBy(*w_keys) if w_keys else Window.partitionBy(F.lit(0))).orderBy("_t")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*w_keys) if w_keys else Window.partitionBy(F.lit(0))
    return joined.select(
        *group_cols,
        (F.col("_t") / F.lit(float(steps))).alias("threshold"),
        (F.sum("_pos").over(whole) - F.sum("_pos").over(upto)).alias("tp"),
        F.sum("_pos").over(upto).alias("fn"),
        (F.sum("_neg").over(whole) - F.sum("_neg").over(upto)).alias("fp"),
        F.sum("_neg").over(upto).alias("tn"),
    ).withColumn("cost", cost_expr(fn_w, fp_w))


def label_rmse(
    scores: DataFrame, label: str = "label", score: str = "proba", cutoff: float = 0.5,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    pred = F.when(col(score) > cutoff, 1.0).otherwise(0.0)
    grouped = scores.groupBy(*group_cols) if group_cols else scores.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(col(label).cast("double") - pred, 2))).alias("rmse"),
    )
