"""Explanations of the deployed forest's scores: per-feature contributions and top reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import treeshap
from loanlens.plans.modeling import bundle_inputs, deployed_forest
from loanlens.plans.preparation import applicant_table

KEY, LABEL = "SK_ID_CURR", "TARGET"
TOP_REASONS = 10


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree Shapley contribution of each feature to each unlabelled applicant's default probability."""
    bundle, _ = deployed_forest(spark, data_dir)
    trees = treeshap.forest_trees(spark, f"{bundle.path}/model/stages/1_*")
    apps, _ = applicant_table(spark, data_dir)
    inputs = bundle_inputs(bundle, apps.filter(F.col(LABEL).isNull()).select(KEY, *bundle.features))
    return treeshap.explain(inputs, KEY, bundle.features, trees)


def top_reasons(contributions: DataFrame, top: int = TOP_REASONS) -> DataFrame:
    """Largest contributions by size per applicant, a remainder row, and the running total from the base.

    Equal sizes go by feature name. The remainder, ``other``, is there even if it is nothing.
    """
    # An applicant has one row per model feature, so its list stays short.
    reason = F.struct((-F.abs("contribution")).alias("size"), "feature", "contribution")
    ordered = contributions.groupBy(KEY).agg(
        F.first("base_value").alias("base_value"), F.sort_array(F.collect_list(reason)).alias("all"))
    total = lambda reasons: F.aggregate(reasons, F.lit(0.0), lambda so_far, r: so_far + r["contribution"])
    rest = F.struct(F.lit(0.0).alias("size"), F.lit("other").alias("feature"),
                    total(F.slice("all", top + 1, F.greatest(F.size("all"), F.lit(1)))).alias("contribution"))
    listed = ordered.withColumn("shown", F.concat(F.slice("all", 1, top), F.array(rest)))
    rows = listed.select(KEY, "base_value", "shown", F.posexplode("shown").alias("place", "reason"))
    last = F.col("place") + 1 == F.size("shown")
    return rows.select(
        KEY, F.when(last, top + 1).otherwise(F.col("place") + 1).alias("rank"), "reason.feature", "reason.contribution",
        (F.col("base_value") + total(F.slice("shown", F.lit(1), F.col("place") + 1))).alias("cumulative"), "base_value")


def applicant_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten reasons behind each unlabelled applicant's score, a remainder, accumulated from the base value."""
    return top_reasons(shap_values(spark, data_dir))
