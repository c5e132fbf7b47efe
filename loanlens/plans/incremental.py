"""Incremental maintenance of per-applicant feature tables.

New history rows only change the applicants they belong to, so a refresh
recomputes those applicants over all their rows and replaces their old
feature rows (an anti-join plus a union, the DataFrame form of a MERGE).
Every version is written to its own folder, so a failed refresh leaves the
previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import run_folder
from loanlens.plans.features import installment_rollup
from loanlens.sources.tables import read_table

KEY = "SK_ID_CURR"
# Instalments due more than this many days before the application form the base table.
BASE_CUTOFF_DAYS = -60


def merge_by_key(table: DataFrame, updates: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``updates`` replace rows of ``table`` with the same key; new keys are inserted."""
    return table.join(updates.select(key), key, "left_anti").unionByName(updates)


def refresh(history: DataFrame, table: DataFrame, delta: DataFrame) -> DataFrame:
    """Recompute the applicants touched by ``delta`` over all their history rows and merge them in."""
    touched = delta.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    recomputed = installment_rollup(history.join(touched, KEY, "left_semi"))
    return merge_by_key(table, recomputed)


def installment_features_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build instalment features from older payments, then merge in the applicants with recent payments."""
    path = out_dir or run_folder(spark, "installment_upsert")
    payments = read_table(spark, data_dir, "installments_payments")
    old = F.col("DAYS_INSTALMENT") < BASE_CUTOFF_DAYS
    base, delta = payments.filter(old), payments.filter(~F.coalesce(old, F.lit(False)))
    installment_rollup(base).write.mode("errorifexists").parquet(f"{path}/v0")
    refresh(payments, spark.read.parquet(f"{path}/v0"), delta).write.mode("errorifexists").parquet(f"{path}/v1")
    return spark.read.parquet(f"{path}/v1")
