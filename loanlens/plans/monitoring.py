"""Drift monitoring: applicants to be scored, and incoming requests, against labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.config import run_folder
from loanlens.operators import drift as D
from loanlens.sources.requests import REQUEST_FEATURES, first_received, parsed_values
from loanlens.sources.tables import read_table

EXCLUDE = ("SK_ID_CURR",)


def drift_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Baseline (labelled applicants, label dropped) and current (applicants to be scored)."""
    baseline = read_table(spark, data_dir, "application_train").drop("TARGET")
    current = read_table(spark, data_dir, "application_test")
    return baseline, current


def _numeric_counts(spark, data_dir):
    baseline, current = drift_pair(spark, data_dir)
    numeric, _ = D.shared_columns(baseline, current, EXCLUDE)
    return baseline, numeric, D.value_counts(baseline, current, numeric, "double")


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised Wasserstein distance of every numeric column."""
    baseline, numeric, counts = _numeric_counts(spark, data_dir)
    return D.wasserstein(counts, D.baseline_population_std(baseline, numeric))


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of every numeric column."""
    _, _, counts = _numeric_counts(spark, data_dir)
    return D.kolmogorov_smirnov(counts)


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of the value shares of every column."""
    baseline, current = drift_pair(spark, data_dir)
    numeric, text = D.shared_columns(baseline, current, EXCLUDE)
    num = D.jensen_shannon(D.value_counts(baseline, current, numeric, "double"))
    txt = D.jensen_shannon(D.value_counts(baseline, current, text, "string"))
    return num.unionByName(txt)


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of every string column against the baseline's value shares."""
    baseline, current = drift_pair(spark, data_dir)
    _, text = D.shared_columns(baseline, current, EXCLUDE)
    return D.chi_square(D.value_counts(baseline, current, text, "string"))


def drift_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test of every column with exactly two baseline values."""
    baseline, current = drift_pair(spark, data_dir)
    numeric, text = D.shared_columns(baseline, current, EXCLUDE)
    num = D.proportion(D.value_counts(baseline, current, numeric, "double"), numeric=True)
    txt = D.proportion(D.value_counts(baseline, current, text, "string"), numeric=False)
    return num.unionByName(txt)


def drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-column drift with one test chosen per column; writes the report and its summary."""
    baseline, current = drift_pair(spark, data_dir)
    report = D.drift_report(baseline, current, EXCLUDE)
    path = out_dir or run_folder(spark, "drift_report")
    report.write.mode("errorifexists").parquet(f"{path}/columns")
    stored = spark.read.parquet(f"{path}/columns")
    D.drift_summary(stored).write.mode("errorifexists").parquet(f"{path}/summary")
    return stored


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many and which columns drifted, and whether the table as a whole drifted."""
    baseline, current = drift_pair(spark, data_dir)
    return D.drift_summary(D.drift_report(baseline, current, EXCLUDE))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each distinct request (first received copy), null where not a JSON number."""
    requests = first_received(read_table(spark, data_dir, "score_requests"))
    return requests.select("REQUEST_ID", "SK_ID_CURR", *parsed_values("PAYLOAD"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasserstein drift of the request features against labelled applicants."""
    baseline = read_table(spark, data_dir, "application_train").select(*REQUEST_FEATURES)
    current = request_features(spark, data_dir).select(*REQUEST_FEATURES)
    counts = D.value_counts(baseline, current, REQUEST_FEATURES, "double")
    return D.wasserstein(counts, D.baseline_population_std(baseline, REQUEST_FEATURES))
