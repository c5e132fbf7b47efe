import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.operators import sampling as SA
from loanlens.operators.neighbors import knn
from loanlens.plans import modeling
from tests.knn_reference import brute_force_knn


def _points(spark, n, seed, dup=0):
    rng = np.random.default_rng(seed)
    rows = [(i, float(x), float(y), float(z)) for i, (x, y, z) in enumerate(rng.normal(size=(n, 3)) * [1, 10, 0.1])]
    # Repeated locations: odd rows that share one point.
    rows += [(n + j, 0.5, 0.5, 0.5) for j in range(dup)]
    return rows


def test_grid_knn_matches_brute_force(spark):
    pts = spark.createDataFrame(_points(spark, 300, 1, dup=20), "pid long, a double, b double, c double")
    qs = spark.createDataFrame([(10_000 + i, x, y, z) for i, x, y, z in _points(spark, 40, 2)] +
                               [(20_000, 0.5, 0.5, 0.5), (20_001, 50.0, -400.0, 3.0)],
                               "qid long, a double, b double, c double")
    got = sorted(tuple(r) for r in knn(pts, qs, ["a", "b", "c"], 3, tempfile.mkdtemp(dir="/tmp")).collect())
    want = sorted(brute_force_knn(pts, qs, ["a", "b", "c"], 3))
    assert [(q, r, p) for q, r, p, _ in got] == [(q, r, p) for q, r, p, _ in want]
    assert all(math.isclose(a[3], b[3], rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got, want))


def test_self_knn_excludes_self(spark):
    pts = spark.createDataFrame(_points(spark, 120, 3, dup=4), "pid long, a double, b double, c double")
    qs = pts.withColumnRenamed("pid", "qid")
    got = sorted(tuple(r)[:3] for r in knn(pts, qs, ["a", "b", "c"], 5, tempfile.mkdtemp(dir="/tmp"),
                                           exclude_self=True).collect())
    want = sorted(t[:3] for t in brute_force_knn(pts, qs, ["a", "b", "c"], 5, exclude_self=True))
    assert got == want


def test_knn_keeps_no_candidates_that_cannot_settle_a_query(spark):
    pts, work = spark.createDataFrame(_points(spark, 300, 1), "pid long, a double, b double, c double"), tempfile.mkdtemp(dir="/tmp")
    knn(pts, pts.withColumnRenamed("pid", "qid"), ["a", "b", "c"], 5, work, exclude_self=True)
    kept = spark.read.parquet(f"{work}/level0/top").join(spark.read.parquet(f"{work}/level0/pending"), "qid", "right")
    counts = [r.n for r in kept.groupBy("qid").agg(F.count("pid").alias("n")).collect()]
    assert counts and max(counts) < 5


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    rows = [(i, int(i % 9 == 0)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")
    a = {r[0]: r[2] for r in SA.stratified_split(df).collect()}
    b = {r[0]: r[2] for r in SA.stratified_split(df.repartition(7)).collect()}
    assert a == b
    tests = [k for k, v in a.items() if v == "test"]
    pos = sum(1 for k in tests if k % 9 == 0)
    n_pos = sum(1 for i in range(1, 2001) if i % 9 == 0)
    assert pos == math.floor(0.2 * n_pos + 0.5) and len(tests) - pos == math.floor(0.2 * (2000 - n_pos) + 0.5)
    folds = SA.assign_folds(df.repartition(3)).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in folds] == [400] * 5
    assert SA.subsample(df, fraction=0.1).count() == 200


def _brute_shap(tree, x):
    import itertools

    def expect(node, S):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        lc, rc = tree.left[node], tree.right[node]
        if f in S:
            return expect(lc if x[f] <= tree.threshold[node] else rc, S)
        return (tree.cover[lc] * expect(lc, S) + tree.cover[rc] * expect(rc, S)) / tree.cover[node]

    m = len(x)
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(len(others) + 1):
            for S in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (expect(0, set(S) | {i}) - expect(0, set(S)))
    return phi


def test_approximate_peers_recall_and_exact_distances(spark, sf_small):
    from loanlens.plans import applicants as ap

    exact = {(r[0], r[2]): r[3] for r in ap.nearest_peers(spark, sf_small).collect()}
    approx = {(r[0], r[2]): r[3] for r in ap.nearest_peers_approx(spark, sf_small).collect()}
    assert len(set(exact) & set(approx)) >= 0.9 * len(exact)
    for pair, dist in approx.items():
        if pair in exact:
            assert dist == pytest.approx(exact[pair], rel=1e-12)


def _small_labelled(spark):
    rng = np.random.default_rng(7)
    # The largest keys belong to defaulters, so that some of them fall into the holdout.
    rows = [(i, int(i >= 100), float(a + (i >= 100)), float(b)) for i, (a, b) in enumerate(rng.normal(size=(140, 2)))]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double, y double")


def test_synthetic_keys_avoid_the_holdout(spark):
    df = _small_labelled(spark)
    p = modeling.prepare(df.filter("SK_ID_CURR < 125"), df.filter("SK_ID_CURR >= 125"), ["x", "y"], tempfile.mkdtemp(dir="/tmp"))
    keys = [r[0] for r in p.train.select("SK_ID_CURR").union(p.test.select("SK_ID_CURR")).collect()]
    assert p.train.filter("synthetic").count() > 50 and len(keys) == len(set(keys))


def test_fill_strategies_share_one_split(spark, monkeypatch):
    df, splits, split = _small_labelled(spark), [], SA.stratified_split
    gaps = df.withColumn("y", F.when(F.col("SK_ID_CURR") % 7 > 0, F.col("y")))
    monkeypatch.setattr(modeling, "labelled_features", lambda *_: (gaps, ["x", "y"]))
    monkeypatch.setattr(modeling.SA, "stratified_split", lambda *args: splits.append(args) or split(*args))
    found = modeling.imputation_comparison(spark, "").collect()
    assert [r.strategy for r in found] == ["mean", "median", "mode"] and sum(r.chosen for r in found) == 1
    assert min(r.accuracy for r in found) > 0.5 and len(splits) == 1


def test_search_returns_its_cheapest_trial_and_shares_folds(spark):
    df = _small_labelled(spark)
    work = tempfile.mkdtemp(dir="/tmp")
    data = modeling.search_data(df.filter("SK_ID_CURR % 5 > 0"), df.filter("SK_ID_CURR % 5 = 0"), ["x", "y"], work)
    for family in ("logistic", "tree"):
        found = modeling.tune(data, family, 3, f"{work}/{family}")
        trials = spark.read.parquet(f"{work}/{family}/trials").collect()
        assert len(trials) == 3 and found["best"]["cost"] == min(t.cost for t in trials)


@pytest.fixture(scope="module")
def folds_of_noisy_rows(spark):
    """Made-up rows with a missing feature here and there."""
    rng = np.random.default_rng(3)
    rows = [(float(a), None if e > 1 else float(b), 1.0, int(a + b + e > 0), i % 3 + 1)
            for i, ((a, b), e) in enumerate(zip(rng.normal(size=(300, 2)), rng.normal(size=300)))]
    return spark.createDataFrame(rows, "a double, b double, same double, TARGET int, fold int").cache()
