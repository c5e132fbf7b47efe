"""Turn default scores into probabilities that match observed default rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import run_folder
from loanlens.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"


def fit_calibration(scored: DataFrame, score: str = "score", label: str = LABEL) -> IsotonicRegressionModel:
    """The non-decreasing function of the score that is closest to the labels by squared distance.

    Equal scores share one value; between two labelled scores the function is a straight line, and beyond them constant.
    """
    rows = scored.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    return IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="calibrated").fit(rows)


def score_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calibrate the external risk score (1 - EXT_SOURCE_2) on labelled applicants, and apply it to all applicants.

    Scores from training on added defaults are too high; this mapping, saved under ``out_dir``, brings them down to the
    rates seen. Applicants without the score are left out.
    """
    path = out_dir or run_folder(spark, "score_calibration")
    scored = lambda name: read_table(spark, data_dir, name).filter(F.col("EXT_SOURCE_2").isNotNull()).withColumn(
        "score", 1 - F.col("EXT_SOURCE_2"))
    fit_calibration(scored("application_train")).save(f"{path}/calibration")
    model = IsotonicRegressionModel.load(f"{path}/calibration")
    everyone = scored("application_train").select(KEY, "score").unionByName(scored("application_test").select(KEY, "score"))
    return model.transform(everyone).select(KEY, "score", "calibrated")
