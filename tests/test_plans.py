"""Physical-plan checks: shuffles, pruning and where Python runs."""

from pyspark.sql import functions as F

from loanlens.operators.aggregate import rollup
from loanlens.plans import features as fx


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_rollup_uses_one_exchange(spark):
    rows = [(i % 7, ["Active", "Closed", "Sold"][i % 3], float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "k long, s string, x double")
    out = rollup(df, "k", {"x": ["min", "max", "mean", "sum", "var"]},
                 segments=[("A_", F.col("s") == "Active", {"x": ["sum", "mean"]}),
                           ("C_", F.col("s") == "Closed", {"x": ["sum", "mean"]})])
    plan = _plan(out)
    assert plan.count("Exchange hashpartitioning") == 1


def test_rollups_stay_in_the_jvm_and_prune_columns(spark, sf_small):
    for df in [fx.installment_features(spark, sf_small), fx.pos_cash_features(spark, sf_small)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(fx.pos_cash_features(spark, sf_small))
    # Only the four columns the rollup reads are scanned.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "NAME_CONTRACT_STATUS" not in scan and "CNT_INSTALMENT" not in scan


def test_codes_of_few_values_need_no_shuffle(spark, sf_small):
    from loanlens.operators.encode import first_appearance_codes
    from loanlens.sources.tables import read_table

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        coded = first_appearance_codes(read_table(spark, sf_small, "application_train"), ["CODE_GENDER", "FLAG_OWN_CAR"],
                                       ["SK_ID_CURR"])
        assert "Exchange hashpartitioning" not in _plan(coded)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
