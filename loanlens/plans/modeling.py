"""Default-model jobs: splits, oversampling, training, cross-validation, tuning and bundles.

Every fit and every metric is a Spark job on a materialised table; the
driver only loops over folds and trials and keeps fitted models and one-row
summaries. Oversampling and scaling are always fitted inside the training
part (or training fold) they serve, never on rows that evaluate the model.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import checkpoint_root, run_folder
from loanlens.operators import impute as I
from loanlens.operators import metrics as M
from loanlens.operators import models as ML
from loanlens.operators import sampling as SA
from loanlens.operators import scale as SC
from loanlens.operators.boosting import PATIENCE, Settings, fit_folds, probabilities
from loanlens.operators.forests import forest_trial_scores
from loanlens.operators.oversample import smote
from loanlens.operators.treeshap import forest_trees
from loanlens.plans.preparation import applicant_table, labelled_features

KEY, LABEL = "SK_ID_CURR", "TARGET"
SEED = 42
FOLDS = 5
PARALLEL_FITS = 5
PARALLEL_TRIALS = 4


# ------------------------------------------------------------------ inputs


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps reuse it instead of recomputing its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def mean_filled_labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled applicants with missing features filled by their column mean over all labelled rows."""
    df, features = labelled_features(spark, data_dir)
    fills = I.collect_fills(I.fit_fill_values(df, features, "mean"))
    return I.apply_fills(df, fills), features


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants split 80/20 per class by a seeded key order."""
    df, _ = labelled_features(spark, data_dir)
    return SA.stratified_split(df.select(KEY, LABEL), KEY, LABEL, 0.2, SEED).select(KEY, LABEL, "split")


def subsample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Exactly floor(fraction * n) labelled applicants, chosen by a seeded key order."""
    df, _ = labelled_features(spark, data_dir)
    return SA.subsample(df.select(KEY, LABEL), KEY, fraction, SEED)


def assign_folds(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Labelled applicants dealt into k shuffled folds."""
    df, _ = labelled_features(spark, data_dir)
    return SA.assign_folds(df.select(KEY, LABEL), KEY, k, SEED)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training weight of each class."""
    df, _ = labelled_features(spark, data_dir)
    return SA.class_weights(df, LABEL).select(F.col(LABEL).cast("int").alias(LABEL), "n_rows", "weight")


def smote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants plus synthetic defaulters until both classes are equally large."""
    df, features = mean_filled_labelled(spark, data_dir)
    out = smote(df, features, run_folder(spark, "smote"), KEY, LABEL, 5, SEED)
    return out.select(KEY, LABEL, "synthetic", *features)


# -------------------------------------------------------------- train sets


@dataclass
class Prepared:
    """A materialised, scaled training set and evaluation set with the fitted scaler."""

    train: DataFrame
    test: DataFrame
    scaler: dict
    features: list[str]


def prepare(train: DataFrame, test: DataFrame, features: list[str], work_dir: str, oversample: bool = True,
            seed: int = SEED) -> Prepared:
    """Oversample ``train`` (optional), fit standard scaling on it, scale both, write both."""
    spark = train.sparkSession
    if oversample:
        # Stored, since fitting the scaler and scaling both read it.
        train = materialize(smote(train, features, f"{work_dir}/smote", KEY, LABEL, 5, seed, above=test.agg(F.max(KEY)).first()[0]),
                            f"{work_dir}/oversampled")
    else:
        train = train.withColumn("synthetic", F.lit(False))
    stats = SC.collect_stats(SC.fit_standard(train, features))
    for s in stats.values():
        if not s["std"]:
            s["std"] = 1.0
    SC.apply_standard(train.select(KEY, LABEL, "synthetic", *features), stats).write.mode(
        "errorifexists").parquet(f"{work_dir}/train")
    SC.apply_standard(test.select(KEY, LABEL, *features), stats).write.mode("errorifexists").parquet(
        f"{work_dir}/test")
    return Prepared(spark.read.parquet(f"{work_dir}/train"), spark.read.parquet(f"{work_dir}/test"), stats,
                    features)


def training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, oversample the training part and scale both parts with the oversampled part's statistics."""
    df, features = mean_filled_labelled(spark, data_dir)
    work = run_folder(spark, "training_sets")
    split = materialize(SA.stratified_split(df, KEY, LABEL, 0.2, SEED), f"{work}/split")
    p = prepare(split.filter("split = 'train'"), split.filter("split = 'test'"), features, work)
    train = p.train.select(F.lit("train").alias("split"), "synthetic", KEY, LABEL, *features)
    test = p.test.select(F.lit("test").alias("split"), F.lit(False).alias("synthetic"), KEY, LABEL, *features)
    return train.unionByName(test)


def _holdout(spark: SparkSession, data_dir: str, job: str) -> tuple[Prepared, str]:
    """80/20 split with features mean-filled from the training part and scaled on it (no oversampling)."""
    df, features = labelled_features(spark, data_dir)
    work = run_folder(spark, job)
    split = materialize(SA.stratified_split(df, KEY, LABEL, 0.2, SEED), f"{work}/split")
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    fills = I.collect_fills(I.fit_fill_values(train, features, "mean"))
    p = prepare(I.apply_fills(train, fills), I.apply_fills(test, fills), features, work, oversample=False)
    p.scaler = {"scale": p.scaler, "fill": fills}
    return p, work


def _train_and_score(spark: SparkSession, data_dir: str, family: str, params: dict | None = None) -> DataFrame:
    p, work = _holdout(spark, data_dir, f"train_{family}")
    params = params or ML.DEFAULTS[family]
    model = ML.fit(p.train, p.features, family, params, LABEL, SEED)
    save_bundle(f"{work}/bundle", model, p.features, p.scaler["fill"], p.scaler["scale"], 0.5, family, params)
    return ML.score(model, p.test, [KEY, F.col(LABEL).cast("int").alias(LABEL)])


def train_logistic(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """L2 logistic regression on the standardised training part; holdout probabilities."""
    return _train_and_score(spark, data_dir, "logistic", {"C": C})


def train_forest(spark: SparkSession, data_dir: str, numTrees: int = 100, maxDepth: int = 10) -> DataFrame:
    """Random forest (square-root feature subsets); holdout probabilities."""
    return _train_and_score(spark, data_dir, "forest", {"numTrees": numTrees, "maxDepth": maxDepth})


def train_boosted(spark: SparkSession, data_dir: str, stepSize: float = 0.1, maxDepth: int = 5,
                  maxIter: int = 100) -> DataFrame:
    """Gradient-boosted trees; holdout probabilities."""
    return _train_and_score(spark, data_dir, "boosted",
                            {"stepSize": stepSize, "maxDepth": maxDepth, "maxIter": maxIter})


def train_tree(spark: SparkSession, data_dir: str, maxDepth: int = 10, minInstancesPerNode: int = 1) -> DataFrame:
    """Single decision tree; holdout probabilities."""
    return _train_and_score(spark, data_dir, "tree", {"maxDepth": maxDepth, "minInstancesPerNode": minInstancesPerNode})


# ---------------------------------------------------------------- bundles


def save_bundle(path: str, model: PipelineModel, features: list[str], fills: dict, scaler: dict,
                threshold: float, family: str, params: dict) -> None:
    """Model, fill values, scaler, threshold and feature names under one folder."""
    spark = SparkSession.getActiveSession()
    model.write().save(f"{path}/model")
    spark.createDataFrame(
        [(c, float(fills.get(c) or 0.0), float(scaler[c]["mean"] or 0.0), float(scaler[c]["std"] or 1.0))
         for c in features],
        "column_name string, fill double, mean double, std double",
    ).write.parquet(f"{path}/columns")
    spark.createDataFrame(
        [(features, float(threshold), family, json.dumps(ML.params_text(params)))],
        "features array<string>, threshold double, family string, params string",
    ).write.parquet(f"{path}/meta")


@dataclass
class Bundle:
    model: PipelineModel
    features: list[str]
    fills: dict
    scaler: dict
    threshold: float
    family: str
    params: dict
    path: str


def load_bundle(path: str) -> Bundle:
    spark = SparkSession.getActiveSession()
    meta = spark.read.parquet(f"{path}/meta").first()
    cols = {r["column_name"]: r for r in spark.read.parquet(f"{path}/columns").collect()}
    features = list(meta["features"])
    return Bundle(
        PipelineModel.load(f"{path}/model"), features,
        {c: cols[c]["fill"] for c in features},
        {c: {"mean": cols[c]["mean"], "std": cols[c]["std"]} for c in features},
        meta["threshold"], meta["family"], json.loads(meta["params"]), path,
    )


def bundle_inputs(bundle: Bundle, df: DataFrame) -> DataFrame:
    """Fill and scale raw features the way the bundle was trained; fail on missing features."""
    missing = [c for c in bundle.features if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks the bundle's features: {missing}")
    return SC.apply_standard(I.apply_fills(df, bundle.fills), bundle.scaler)


def bundle_scores(bundle: Bundle, df: DataFrame, keep: list[str]) -> DataFrame:
    return ML.score(bundle.model, bundle_inputs(bundle, df), keep)


# ------------------------------------------------------- cross-validation


def fold_sets(df: DataFrame, features: list[str], work_dir: str, k: int = FOLDS, oversample: bool = True
              ) -> list[Prepared]:
    """For each stratified fold: the other folds oversampled and scaled, and the fold scaled likewise."""
    folds = SA.assign_folds(df, KEY, k, SEED, stratify_by=LABEL)
    folds.write.mode("errorifexists").parquet(f"{work_dir}/folds")
    folds = df.sparkSession.read.parquet(f"{work_dir}/folds")

    def one(f: int) -> Prepared:
        return prepare(folds.filter(F.col("fold") != f), folds.filter(F.col("fold") == f), features,
                       f"{work_dir}/fold{f}", oversample)

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(one, range(1, k + 1)))


def cv_scores(sets: list[Prepared], family: str, params: dict) -> DataFrame:
    """Validation probabilities of every fold's model, with a ``fold`` column."""
    def one(i_set):
        i, s = i_set
        model = ML.fit(s.train, s.features, family, params, LABEL, SEED)
        return ML.score(model, s.test, [KEY, F.col(LABEL).alias("label")]).withColumn("fold", F.lit(i + 1))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(one, enumerate(sets)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forest_cv_scores(sets: list[Prepared], trials: list[dict], folder: str) -> DataFrame:
    """Validation probabilities of every trial's forests, with ``trial`` and ``fold``, from one large forest per fold."""
    largest = {name: max(p[name] for p in trials) for name in ("numTrees", "maxDepth")}

    def one(i_set):
        i, s = i_set
        path = f"{folder}/fold{i + 1}"
        ML.fit(s.train, s.features, "forest", largest, LABEL, SEED).stages[-1].write().save(f"{path}/forest")
        trees = forest_trees(s.train.sparkSession, f"{path}/forest")
        scores = forest_trial_scores(s.test, trees, s.features, trials, KEY, LABEL)
        return materialize(scores.withColumn("fold", F.lit(i + 1)), f"{path}/scores")

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, enumerate(sets)))


def fold_metrics(scores: DataFrame, threshold: float) -> DataFrame:
    """Fold means of cost, accuracy, recall, precision, F1 and ROC area at a threshold."""
    per_fold = M.confusion(scores, threshold, group_cols=["fold"]).select(
        "fold", M.cost_expr().alias("cost"), M.accuracy_expr().alias("accuracy"), M.recall_expr().alias("recall"),
        M.precision_expr().alias("precision"), M.f1_expr().alias("f1"),
    ).join(M.roc_auc(scores, group_cols=["fold"]).select("fold", "auc"), "fold")
    return per_fold.agg(*[F.avg(c).alias(c) for c in ["cost", "accuracy", "recall", "precision", "f1", "auc"]])


def cv_best_threshold(scores: DataFrame) -> float:
    """Threshold in [0, 1] (steps of 0.001) with the lowest fold-mean cost, smallest on ties."""
    curve = M.grid_cost_curve(scores, group_cols=["fold"])
    mean_cost = curve.groupBy("threshold").agg(F.avg("cost").alias("cost"))
    best = mean_cost.agg(F.min(F.struct("cost", "threshold")).alias("b")).first()["b"]
    return float(best["threshold"])


def cross_validate(spark: SparkSession, data_dir: str, C: float = 1.0, threshold: float = 0.5) -> DataFrame:
    """Five-fold cost and quality metrics of logistic regression, oversampling and scaling inside folds."""
    df, features = mean_filled_labelled(spark, data_dir)
    sets = fold_sets(df, features, run_folder(spark, "cross_validate"))
    return fold_metrics(cv_scores(sets, "logistic", {"C": C}), threshold)


# ------------------------------------------------------------------ tuning


@dataclass
class SearchData:
    """What every family's search shares: the prepared folds, and the whole training part with the holdout."""

    folds: list[Prepared]
    whole: Prepared


def search_data(train: DataFrame, test: DataFrame, features: list[str], work_dir: str) -> SearchData:
    return SearchData(fold_sets(train, features, f"{work_dir}/cv"), prepare(train, test, features, f"{work_dir}/refit"))


def tune(data: SearchData, family: str, n_trials: int, work_dir: str, seed: int = SEED,
         parallel_trials: int = PARALLEL_TRIALS) -> dict:
    """Random search with in-fold thresholds; refit on the whole training part and evaluate on the holdout."""
    sets, final, features = data.folds, data.whole, data.whole.features
    spark = final.train.sparkSession
    drawn = ML.sample_params(family, n_trials, seed)
    of_trials = forest_cv_scores(sets, drawn, f"{work_dir}/forests") if family == "forest" else None

    def run_trial(i_params):
        i, params = i_params
        scores = cv_scores(sets, family, params) if of_trials is None else of_trials.filter(F.col("trial") == i).drop("trial")
        scores.write.mode("errorifexists").parquet(f"{work_dir}/trial{i}")
        scores = spark.read.parquet(f"{work_dir}/trial{i}")
        t = cv_best_threshold(scores)
        m = fold_metrics(scores, t).first().asDict()
        return {"trial": i, "params": params, "threshold": t, **m}

    # Trials are independent: several run at once, each fitting its folds in parallel.
    with ThreadPoolExecutor(parallel_trials) as pool:
        trials = list(pool.map(run_trial, enumerate(drawn)))
    spark.createDataFrame(
        [(family, tr["trial"], ML.params_text(tr["params"]), tr["threshold"], tr["cost"], tr["accuracy"],
          tr["recall"], tr["precision"], tr["f1"], tr["auc"]) for tr in trials],
        "model string, trial int, params map<string,string>, threshold double, cost double, accuracy double, "
        "recall double, precision double, f1 double, auc double",
    ).write.mode("errorifexists").parquet(f"{work_dir}/trials")
    best = min(trials, key=lambda tr: (tr["cost"], tr["trial"]))
    model = ML.fit(final.train, features, family, best["params"], LABEL, seed)
    test_scores = ML.score(model, final.test, [KEY, F.col(LABEL).alias("label")])
    test_metrics = M.confusion(test_scores, best["threshold"]).select(
        M.cost_expr().alias("cost"), M.accuracy_expr().alias("accuracy"), M.recall_expr().alias("recall"),
        M.precision_expr().alias("precision"), M.f1_expr().alias("f1"),
    ).first().asDict()
    test_metrics["auc"] = M.roc_auc(test_scores).first()["auc"]
    save_bundle(f"{work_dir}/bundle", model, features, {}, final.scaler, best["threshold"], family, best["params"])
    return {"best": best, "test": test_metrics, "model": model, "scaler": final.scaler}


def _split_filled(spark, data_dir):
    df, features = mean_filled_labelled(spark, data_dir)
    split = materialize(SA.stratified_split(df, KEY, LABEL, 0.2, SEED), f"{run_folder(spark, 'split')}/split")
    return split.filter("split = 'train'").drop("split"), split.filter("split = 'test'").drop("split"), features


def tune_model(spark: SparkSession, data_dir: str, model: str = "forest", n_trials: int = 20) -> DataFrame:
    """Tune one family's parameters and threshold by 5-fold cost; refit and evaluate on the holdout."""
    train, test, features = _split_filled(spark, data_dir)
    work = run_folder(spark, f"tune_{model}")
    r = tune(search_data(train, test, features, work), model, n_trials, work)
    return spark.createDataFrame(
        [(model, ML.params_text(r["best"]["params"]), r["best"]["threshold"], r["best"]["cost"],
          r["test"]["cost"], r["test"]["auc"])],
        "model string, params map<string,string>, threshold double, validation_cost double, test_cost double, "
        "test_auc double",
    )


def model_leaderboard(spark: SparkSession, data_dir: str, n_trials: int = 20, history: str | None = None
                      ) -> DataFrame:
    """Tune the four families and compare them on validation folds and the holdout; append to run history."""
    train, test, features = _split_filled(spark, data_dir)
    work = run_folder(spark, "model_leaderboard")
    rows = []
    data = search_data(train, test, features, work)
    for family in ML.FAMILIES:
        r = tune(data, family, n_trials, f"{work}/{family}")
        b, t = r["best"], r["test"]
        params = ML.params_text(b["params"])
        rows.append((family, "validation", params, b["threshold"], b["cost"], b["accuracy"], b["recall"],
                     b["precision"], b["f1"], b["auc"]))
        rows.append((family, "test", params, b["threshold"], t["cost"], t["accuracy"], t["recall"],
                     t["precision"], t["f1"], t["auc"]))
    board = spark.createDataFrame(
        rows,
        "model string, split string, params map<string,string>, threshold double, cost double, accuracy double, "
        "recall double, precision double, f1 double, auc double",
    )
    # One history table shared by all runs; each run appends its rows under its own run_id.
    target = history or f"{checkpoint_root(spark).rstrip('/')}/run_history"
    board.withColumn("run_id", F.lit(work.rsplit("/", 1)[-1])).write.mode("append").parquet(target)
    return board


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of oversampled, scaled logistic regression for each fill strategy; pick the best."""
    df, features = labelled_features(spark, data_dir)
    work = run_folder(spark, "imputation_comparison")
    # Filling changes neither keys nor classes, so all strategies share one split.
    split = materialize(SA.stratified_split(df, KEY, LABEL, 0.2, SEED), f"{work}/split")
    results = []
    for strategy in I.STRATEGIES:
        filled = I.apply_fills(split, I.collect_fills(I.fit_fill_values(split, features, strategy)))
        p = prepare(filled.filter("split = 'train'"), filled.filter("split = 'test'"), features, f"{work}/{strategy}")
        model = ML.fit(p.train, features, "logistic", {"C": 1.0}, LABEL, SEED)
        scores = ML.score(model, p.test, [F.col(LABEL).alias("label")])
        acc = M.confusion(scores, 0.5).select(M.accuracy_expr().alias("a")).first()["a"]
        results.append((strategy, float(acc)))
    best = max(results, key=lambda r: (r[1], -I.STRATEGIES.index(r[0])))[0]
    return spark.createDataFrame([(s, a, s == best) for s, a in results],
                                 "strategy string, accuracy double, chosen boolean")


# ---------------------------------------------------------- deployed model


def deployed_forest(spark: SparkSession, data_dir: str) -> tuple[Bundle, Prepared]:
    """The forest of train_forest with a tuned threshold, saved as a bundle and reloaded.

    The threshold is the lowest-cost cut on an inner 80/20 split of the
    training part, so the holdout stays unseen; the model is then refitted
    on the whole training part.
    """
    p, work = _holdout(spark, data_dir, "deployed_forest")
    params = ML.DEFAULTS["forest"]
    inner = SA.stratified_split(p.train.filter(~F.col("synthetic")), KEY, LABEL, 0.2, SEED + 1)
    inner_model = ML.fit(inner.filter("split = 'train'"), p.features, "forest", params, LABEL, SEED)
    inner_scores = ML.score(inner_model, inner.filter("split = 'test'"), [F.col(LABEL).alias("label")])
    threshold = float(M.best_threshold(M.cost_curve(inner_scores)).first()["threshold"])
    model = ML.fit(p.train, p.features, "forest", params, LABEL, SEED)
    save_bundle(f"{work}/bundle", model, p.features, p.scaler["fill"], p.scaler["scale"], threshold, "forest", params)
    return load_bundle(f"{work}/bundle"), p


def feature_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top impurity importances of the forest: raw, percent of the largest, and min-max scaled to 0-100."""
    p, _ = _holdout(spark, data_dir, "feature_importance")
    model = ML.fit(p.train, p.features, "forest", ML.DEFAULTS["forest"], LABEL, SEED)
    imp = ML.feature_importances(model, p.features)
    values = [v for _, v in imp]
    hi, lo = max(values), min(values)
    ranked = sorted(imp, key=lambda t: (-t[1], t[0]))[:top]
    rows = [
        (i + 1, f, v, 100.0 * v / hi if hi > 0 else 0.0, 100.0 * (v - lo) / (hi - lo) if hi > lo else 0.0)
        for i, (f, v) in enumerate(ranked)
    ]
    return spark.createDataFrame(rows, "rank int, feature string, importance double, pct_of_max double, scaled double")


def portfolio_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled applicant with the saved bundle; decision, certainty and band."""
    from loanlens.functions.decision import certainty, certainty_band, decision

    bundle, _ = deployed_forest(spark, data_dir)
    apps, _ = applicant_table(spark, data_dir)
    unlabelled = apps.filter(F.col(LABEL).isNull())
    scored = bundle_scores(bundle, unlabelled, [KEY]).withColumn("threshold", F.lit(bundle.threshold))
    out = scored.select(
        KEY, "proba", "threshold", decision("proba", "threshold").alias("decision"),
        certainty("proba", "threshold").alias("certainty"),
    ).withColumn("band", certainty_band("certainty"))
    path = f"{bundle.path.rsplit('/', 1)[0]}/scored"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------ out-of-fold boosting

BOOSTING = Settings(rate=0.02, depth=8, row_share=0.87, seed=SEED)


def boosted_folds(spark: SparkSession, data_dir: str, k: int = FOLDS, patience: int = PATIENCE) -> dict:
    """Per fold, boosted trees trained on the other folds and stopped early on the held-out fold's ROC area.

    Returns out-of-fold scores, fold-model scores of unlabelled applicants and
    per-fold importances, all written under one run folder. Missing features stay missing.
    """
    apps, features = applicant_table(spark, data_dir)
    work = run_folder(spark, "boosted_folds")
    folds = materialize(SA.assign_folds(apps.filter(F.col(LABEL).isNotNull()), KEY, k, SEED), f"{work}/folds")
    models = fit_folds(folds, features, f"{work}/boosting", BOOSTING, LABEL, "fold", k, patience)
    held_out = F.get(probabilities(folds, models, features), F.col("fold") - 1)
    oof = materialize(folds.select(KEY, F.col(LABEL).alias("label"), "fold", held_out.alias("proba")), f"{work}/oof")
    unlabelled = apps.filter(F.col(LABEL).isNull())
    scores = unlabelled.select(KEY, F.posexplode(probabilities(unlabelled, models, features)).alias("fold", "proba"))
    test = materialize(scores.withColumn("fold", F.col("fold") + 1), f"{work}/unlabelled_fold_scores")
    shares = [(f, i, float(v)) for i, model in enumerate(models, 1) for f, v in zip(features, model.importances())]
    imp = materialize(spark.createDataFrame(shares, "feature string, fold int, importance double"), f"{work}/importance")
    return {"oof": oof, "test": test, "importance": imp, "work": work}


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold default probability of every labelled applicant, with fold and overall ROC area."""
    r = boosted_folds(spark, data_dir)
    oof = r["oof"]
    fold_auc = M.roc_auc(oof, group_cols=["fold"]).select("fold", F.col("auc").alias("fold_auc"))
    overall = M.roc_auc(oof).first()["auc"]
    return oof.join(F.broadcast(fold_auc), "fold").select(
        KEY, F.col("label").cast("int").alias(LABEL), F.col("fold").cast("int").alias("fold"), "proba",
        "fold_auc", F.lit(overall).cast("double").alias("overall_auc"),
    )


def fold_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled applicants scored with the mean probability of the fold models."""
    r = boosted_folds(spark, data_dir)
    return r["test"].groupBy(KEY).agg(F.avg("proba").alias("proba"))


def feature_selection_run(spark: SparkSession, data_dir: str, top_k: int = 10) -> DataFrame:
    """Boosted-tree importances per fold, their mean and rank; writes scores and the selected list."""
    r = boosted_folds(spark, data_dir)
    imp = r["importance"]
    means = imp.groupBy("feature").agg(F.avg("importance").alias("mean_importance"))
    # One row per feature: the ranking window spans the feature list only.
    from pyspark.sql import Window

    ranked = means.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_importance").desc(), "feature")).cast("int")
    )
    out = imp.join(ranked, "feature").select("feature", "fold", "importance", "mean_importance", "rank")
    ranked.filter(F.col("rank") <= top_k).select("rank", "feature").write.parquet(f"{r['work']}/selected_features")
    M.roc_auc(r["oof"]).write.parquet(f"{r['work']}/oof_auc")
    r["test"].groupBy(KEY).agg(F.avg("proba").alias("proba")).write.parquet(f"{r['work']}/fold_mean_scores")
    return out


def select_features(train: DataFrame, features: list[str], top: int, seed: int = SEED) -> list[str]:
    """The ``top`` features by impurity importance of a default forest on the training rows, in table order."""
    model = ML.fit(train, features, "forest", ML.DEFAULTS["forest"], LABEL, seed)
    ranked = sorted(ML.feature_importances(model, features), key=lambda t: (-t[1], t[0]))[:top]
    keep = {f for f, _ in ranked}
    return [f for f in features if f in keep]


def model_training_run(spark: SparkSession, data_dir: str, n_trials: int = 20, n_features: int | None = None
                       ) -> DataFrame:
    """Build the feature table, tune four families on it, deploy the cheapest.

    The features are those of the stored list or, with ``n_features``, the most important ones of all. Returns the leaderboard with a ``deployed`` flag on the chosen family's rows.
    """
    from loanlens.plans.preparation import feature_table_build

    table = feature_table_build(spark, data_dir, every_feature=n_features is not None)
    labelled = table.filter(F.col(LABEL).isNotNull()).withColumn(LABEL, F.col(LABEL).cast("int"))
    features = [c for c in labelled.columns if c not in (KEY, LABEL)]
    labelled = labelled.select(KEY, LABEL, *[F.col(f"`{c}`").cast("double").alias(c) for c in features])
    split = SA.stratified_split(labelled, KEY, LABEL, 0.2, SEED)
    work = run_folder(spark, "model_training_run")
    split.write.parquet(f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    train, test = split.filter("split = 'train'").drop("split"), split.filter("split = 'test'").drop("split")
    if n_features:
        features = select_features(train, features, n_features)
    spark.createDataFrame([(f,) for f in features], "feature string").write.parquet(f"{work}/selected_features")
    train, test = train.select(KEY, LABEL, *features), test.select(KEY, LABEL, *features)
    data = search_data(train, test, features, work)
    results = {family: tune(data, family, n_trials, f"{work}/{family}", parallel_trials=1)
               for family in ML.FAMILIES}
    chosen = min(results, key=lambda f: (results[f]["best"]["cost"], ML.FAMILIES.index(f)))
    rows = []
    for family, r in results.items():
        b, t = r["best"], r["test"]
        params = ML.params_text(b["params"])
        for split_name, m in (("validation", b), ("test", t)):
            rows.append((family, split_name, params, b["threshold"], m["cost"], m["accuracy"], m["recall"],
                         m["precision"], m["f1"], m["auc"], family == chosen))
    best = results[chosen]
    save_bundle(f"{work}/deployed", best["model"], features, {}, best["scaler"], best["best"]["threshold"], chosen,
                best["best"]["params"])
    return spark.createDataFrame(
        rows,
        "model string, split string, params map<string,string>, threshold double, cost double, accuracy double, "
        "recall double, precision double, f1 double, auc double, deployed boolean",
    )
