import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanlens.plans import features as fx
from loanlens.plans.incremental import installment_features_upsert, refresh
from loanlens.sources.tables import read_table
from tests.oracle import assert_match


def test_upsert_equals_full_build_and_is_idempotent(spark, sf_small):
    full = fx.installment_features(spark, sf_small).toPandas()
    up = installment_features_upsert(spark, sf_small).toPandas()
    assert_match(up[full.columns], full, ["SK_ID_CURR"])
    payments = read_table(spark, sf_small, "installments_payments")
    delta = payments.filter(~F.coalesce(F.col("DAYS_INSTALMENT") < -60, F.lit(False)))
    again = refresh(payments, spark.createDataFrame(up, schema=fx.installment_features(spark, sf_small).schema),
                    delta).toPandas()
    assert_match(again[full.columns], full, ["SK_ID_CURR"])


def _split_files(spark, data_dir, table, parts):
    folder = tempfile.mkdtemp(dir="/tmp")
    df = read_table(spark, data_dir, table)
    df.repartition(parts).write.mode("append").parquet(folder)
    return folder
