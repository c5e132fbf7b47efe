import pytest

from loanlens.plans import features as fx
from loanlens.plans.reference_sql import reference_sql
from tests.oracle import assert_match, duck


@pytest.mark.parametrize(
    "name,keys",
    [
        ("application_features", ["SK_ID_CURR"]),
        ("pos_cash_features", ["SK_ID_CURR"]),
        ("installment_features", ["SK_ID_CURR"]),
        ("category_shares", ["SK_ID_CURR", "source", "column_name", "category"]),
    ],
)
def test_builders_match_sql(spark, sf_small, name, keys):
    actual = getattr(fx, name)(spark, sf_small).toPandas()
    expected = duck(sf_small, reference_sql(name))
    assert_match(actual, expected, keys)


def test_builders_on_odd_rows(spark, odd_dir):
    for name, keys in [("installment_features", ["SK_ID_CURR"]), ("application_features", ["SK_ID_CURR"])]:
        actual = getattr(fx, name)(spark, odd_dir).toPandas()
        expected = duck(odd_dir, reference_sql(name))
        assert_match(actual, expected, keys)


def test_installment_infinity_and_nulls(spark):
    # Hand-built payments: a zero instalment gives an infinite ratio that voids mean, sum and variance
    # of its owner when both signs occur; a lone null payment gives sum 0 and null mean.
    rows = [
        (1, 1, 1.0, -10.0, -8.0, 1.0, 1.0),
        (1, 1, 1.0, -10.0, -12.0, 0.0, 5.0),
        (1, 1, 2.0, -10.0, -10.0, 0.0, -2.0),
        (2, 2, 1.0, -10.0, None, 3.0, None),
    ]
    schema = ("SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_VERSION double, DAYS_INSTALMENT double, "
              "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    out = {r["SK_ID_CURR"]: r for r in fx.installment_rollup(spark.createDataFrame(rows, schema)).collect()}
    one, two = out[1], out[2]
    assert one["INSTAL_PAYMENT_PERC_MAX"] == float("inf")
    assert one["INSTAL_PAYMENT_PERC_MEAN"] is None and one["INSTAL_PAYMENT_PERC_SUM"] is None
    assert one["INSTAL_PAYMENT_PERC_VAR"] is None
    assert one["INSTAL_DPD_MAX"] == 2.0 and one["INSTAL_DBD_MAX"] == 2.0
    assert one["INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"] == 2 and one["INSTAL_COUNT"] == 3
    assert two["INSTAL_AMT_PAYMENT_SUM"] == 0.0 and two["INSTAL_AMT_PAYMENT_MEAN"] is None
    assert two["INSTAL_DPD_SUM"] == 0.0 and two["INSTAL_PAYMENT_DIFF_VAR"] is None


def test_codes_follow_first_appearance(spark):
    from loanlens.operators.encode import first_appearance_codes

    df = spark.createDataFrame([(1, "M"), (2, "F"), (3, None), (4, "M")], "k long, g string")
    out = first_appearance_codes(df, ["g"], ["k"]).orderBy("k").toPandas()
    assert out["g"].tolist() == [0, 1, -1, 0]


def test_vocabulary_has_null_category_and_order(spark, sf_tiny):
    voc = fx.fit_all_vocabularies(spark, sf_tiny).toPandas()
    for (_, _), grp in voc.groupby(["table_name", "column_name"]):
        grp = grp.sort_values("position")
        assert grp["category"].iloc[-1] is None
        cats = [c for c in grp["category"] if c is not None]
        assert [c.encode() for c in cats] == sorted(c.encode() for c in cats)
        assert grp["indicator"].iloc[-1].endswith("_nan")


def test_segment_without_rows_is_null(spark):
    from pyspark.sql import functions as F
    from loanlens.operators.aggregate import rollup

    df = spark.createDataFrame([(1, "Closed", None)], "k long, s string, x double")
    r = rollup(df, "k", {"x": ["sum"]}, segments=[("A_", F.col("s") == "Active", {"x": ["sum"]}),
                                                   ("C_", F.col("s") == "Closed", {"x": ["sum"]})]).first()
    assert r["x_SUM"] == 0.0 and r["C_x_SUM"] == 0.0 and r["A_x_SUM"] is None


def test_fill_values_hand_computed(spark):
    from loanlens.operators import impute as I

    rows = [(1.0, 5.0), (1.0, None), (3.0, float("inf")), (3.0, None), (None, None)]
    df = spark.createDataFrame(rows, "x double, empty double")
    got = {s: I.collect_fills(I.fit_fill_values(df, ["x", "empty"], s)) for s in I.STRATEGIES}
    assert got["mean"]["x"] == 2.0 and got["median"]["x"] == 2.0 and got["mode"]["x"] == 1.0
    # Infinity counts as missing, so 5 is the only finite value of the second column.
    assert got["mean"]["empty"] == 5.0
    filled = I.apply_fills(spark.createDataFrame([(None, float("-inf"))], "x double, empty double"), got["mode"])
    assert filled.first() == (1.0, 5.0)
    assert I.collect_fills(I.fit_fill_values(spark.createDataFrame([(None,)], "z double"), ["z"], "mode")) == {"z": None}


def test_history_rollups_match_sql(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        for name in ("bureau_features", "previous_features", "card_features"):
            actual = getattr(fx, name)(spark, d).toPandas()
            expected = duck(d, reference_sql(name))
            assert_match(actual, expected, ["SK_ID_CURR"], rel=1e-9, abs_tol=1e-6)
