"""Score evaluation and decision jobs on a stand-in default score.

Until a model is trained, the external score gives a usable default
probability: p = 1 - EXT_SOURCE_2 (higher external scores mean safer
applicants). The same operators evaluate model scores in the training jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.decision import certainty, decision
from loanlens.functions.decision import certainty_band as band_of
from loanlens.operators import metrics as M
from loanlens.plans.features import applications
from loanlens.sources.tables import read_table

DEFAULT_THRESHOLD = 0.5


def external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SK_ID_CURR, label, proba) for labelled applicants with an external score."""
    train = read_table(spark, data_dir, "application_train")
    return train.filter(F.col("EXT_SOURCE_2").isNotNull()).select(
        "SK_ID_CURR", F.col("TARGET").alias("label"), (F.lit(1.0) - F.col("EXT_SOURCE_2")).alias("proba")
    )


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts of the score at a threshold."""
    c = M.confusion(external_scores(spark, data_dir), threshold)
    return c.select(F.lit(float(threshold)).alias("threshold"), "tp", "fn", "fp", "tn")


def business_cost(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                  missed_default_weight: float = M.MISSED_DEFAULT_WEIGHT,
                  wrong_refusal_weight: float = M.WRONG_REFUSAL_WEIGHT) -> DataFrame:
    """Asymmetric cost of the score at a threshold: a missed default weighs ten wrong refusals."""
    c = confusion_matrix(spark, data_dir, threshold)
    return c.withColumn("cost", M.cost_expr(missed_default_weight, wrong_refusal_weight))


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Accuracy, recall, precision and F1 of the default class at a threshold."""
    return M.classification_metrics(confusion_matrix(spark, data_dir, threshold), keep=["threshold"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the score, ties counting one half."""
    return M.roc_auc(external_scores(spark, data_dir))


def balanced_accuracy(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Mean of the two class recalls at a threshold (the ROC area of 0/1 predictions)."""
    c = confusion_matrix(spark, data_dir, threshold)
    return c.select("threshold", M.balanced_accuracy_expr().alias("balanced_accuracy"))


def label_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of 0/1 predictions at the 0.5 cut-off (its square is the error rate)."""
    return M.label_rmse(external_scores(spark, data_dir))


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and cost at every distinct score used as the threshold."""
    return M.cost_curve(external_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the lowest business cost, smallest on ties."""
    return M.best_threshold(cost_curve(spark, data_dir))


def _stand_in_decisions(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    apps = applications(spark, data_dir).filter(F.col("EXT_SOURCE_2").isNotNull())
    p = F.lit(1.0) - F.col("EXT_SOURCE_2")
    return apps.select("SK_ID_CURR", p.alias("proba")).select(
        "SK_ID_CURR", "proba", decision("proba", threshold).alias("decision"),
        certainty("proba", threshold).alias("certainty"),
    )


def credit_decision(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Grant or refuse each applicant with a certainty relative to the threshold."""
    return _stand_in_decisions(spark, data_dir, threshold)


def certainty_band(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Low, medium or high certainty of each decision."""
    d = _stand_in_decisions(spark, data_dir, threshold)
    return d.select("SK_ID_CURR", "decision", "certainty", band_of("certainty").alias("band"))
