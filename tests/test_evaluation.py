import math

import pytest
from loanlens.operators import drift as D
from loanlens.operators import metrics as M
from loanlens.plans.reference_sql import reference_sql
from tests.oracle import assert_match, duck


@pytest.fixture(scope="module")
def tiny_scores(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.2), (0, 0.1)]
    return spark.createDataFrame(rows, "label int, proba double")


def test_hand_computed_metrics(tiny_scores):
    c = M.confusion(tiny_scores, 0.5)
    r = c.withColumn("cost", M.cost_expr()).select(
        "tp", "fn", "fp", "tn", "cost", M.accuracy_expr().alias("acc"),
        M.balanced_accuracy_expr().alias("bal")).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (1, 1, 1, 2)
    assert r.cost == pytest.approx(11 / 14) and r.acc == pytest.approx(3 / 5) and r.bal == pytest.approx(7 / 12)
    assert M.roc_auc(tiny_scores).first().auc == pytest.approx(5 / 6)
    assert M.label_rmse(tiny_scores).first().rmse == pytest.approx(math.sqrt(0.4))
    best = M.best_threshold(M.cost_curve(tiny_scores)).first()
    assert best.threshold == pytest.approx(0.2) and best.cost == pytest.approx(1 / 5)


def test_wasserstein_and_ks_hand_computed(spark):
    base = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3]], "x double")
    cur = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    counts = D.value_counts(base, cur, ["x"], "double")
    std = spark.createDataFrame([("x", 1.0)], "column_name string, _std double")
    assert D.wasserstein(counts, std).first().score == pytest.approx(1.0)
    assert D.kolmogorov_smirnov(counts).first().score == pytest.approx(0.25)


def test_table_never_drifts_from_itself(spark, sf_small):
    from loanlens.sources.tables import read_table

    base = read_table(spark, sf_small, "application_train").drop("TARGET")
    report = D.drift_report(base, base)
    assert report.filter("drift").count() == 0
    big = base.unionByName(base)
    assert D.drift_report(big, big).filter("drift").count() == 0


def test_chi_square_tail_matches_closed_form():
    from loanlens.functions.stats import chi2_sf

    # For two degrees of freedom the tail is exp(-x / 2).
    for x in [0.5, 3.0, 12.0]:
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-8)


@pytest.mark.parametrize("name,keys", [
    ("applicant_lookup", ["SK_ID_CURR"]),
    ("class_weights", ["TARGET"]),
    ("default_rate", ["column_name", "value"]),
    ("cohort_comparison", ["SK_ID_CURR", "feature"]),
])
def test_applicant_jobs_match_sql(spark, sf_small, name, keys):
    from loanlens.plans import applicants, modeling, profiling

    jobs = {
        "applicant_lookup": applicants.applicant_lookup,
        "class_weights": modeling.class_weights,
        "default_rate": profiling.default_rate,
        "cohort_comparison": applicants.cohort_comparison,
    }
    assert_match(jobs[name](spark, sf_small).toPandas(), duck(sf_small, reference_sql(name)), keys)
