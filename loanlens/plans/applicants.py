"""Applicant lookups and comparisons: request lookup, side-by-side pairs, cohorts and peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import run_folder
from loanlens.functions.decision import GRANTED, REFUSED
from loanlens.operators import scale as SC
from loanlens.operators.neighbors import knn
from loanlens.plans.preparation import applicant_table
from loanlens.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"

# Features that describe an applicant for peer search.
PEER_FEATURES = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "EXT_SOURCE_2"]


def applicant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant named in scoring requests: labelled, to be scored or unknown, with its request count."""
    requests = read_table(spark, data_dir, "score_requests")
    named = requests.groupBy(KEY).agg(F.count_distinct("REQUEST_ID").alias("n_requests"))
    train = read_table(spark, data_dir, "application_train").select(KEY, LABEL, F.lit("train").alias("_t"))
    test = read_table(spark, data_dir, "application_test").select(KEY, F.lit(None).cast("int").alias(LABEL),
                                                                  F.lit("test").alias("_t"))
    known = train.unionByName(test).groupBy(KEY).agg(
        F.min("_t").alias("found_in"), F.max(LABEL).alias(LABEL)
    )
    return named.join(known, KEY, "left").select(KEY, "found_in", F.col(LABEL).cast("int").alias(LABEL), "n_requests")


def _raw_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    train = read_table(spark, data_dir, "application_train")
    features = [f.name for f in train.schema.fields
                if f.name not in (KEY, LABEL) and f.dataType.typeName() in ("long", "double", "integer")]
    apps = train.select(KEY, LABEL, *features).unionByName(
        read_table(spark, data_dir, "application_test").select(KEY, *features), allowMissingColumns=True
    )
    return apps, features


def compare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested applicant beside its chosen labelled reference, one row per feature."""
    apps, features = _raw_features(spark, data_dir)
    pairs = (
        read_table(spark, data_dir, "score_requests")
        .filter(F.col("REFERENCE_ID").isNotNull())
        .select("REQUEST_ID", KEY, "REFERENCE_ID").distinct()
    )
    current = apps.select(KEY, F.array(*[F.col(f).cast("double") for f in features]).alias("_cur"))
    reference = apps.filter(F.col(LABEL).isNotNull()).select(
        F.col(KEY).alias("REFERENCE_ID"), F.col(LABEL).alias("_ref_label"),
        F.array(*[F.col(f).cast("double") for f in features]).alias("_ref"),
    )
    # Stored files are far smaller than their rows in memory, so a small file is no reason to send a copy to each machine.
    joined = pairs.join(current.hint("merge"), KEY).join(reference.hint("merge"), "REFERENCE_ID")
    names = F.array(*[F.lit(f) for f in features])
    entries = F.arrays_zip(names.alias("feature"), F.col("_cur").alias("current_value"),
                           F.col("_ref").alias("reference_value"))
    return joined.select(
        "REQUEST_ID", KEY, "REFERENCE_ID",
        F.when(F.col("_ref_label") == 0, GRANTED).otherwise(REFUSED).alias("reference_outcome"),
        F.inline(entries),
    ).select("REQUEST_ID", KEY, "REFERENCE_ID", "feature", "current_value", "reference_value", "reference_outcome")


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unlabelled applicant's min-max scaled features beside the all, repaid and defaulted means."""
    apps, features = _raw_features(spark, data_dir)
    labelled = apps.filter(F.col(LABEL).isNotNull())
    bounds = SC.collect_stats(SC.fit_minmax(labelled, features))
    scaled = SC.apply_minmax(apps, bounds, constant_as_null=True)
    lab = scaled.filter(F.col(LABEL).isNotNull())
    means = lab.agg(
        *[F.avg(F.col(f)).alias(f"all_{i}") for i, f in enumerate(features)],
        *[F.avg(F.when(F.col(LABEL) == 0, F.col(f))).alias(f"rep_{i}") for i, f in enumerate(features)],
        *[F.avg(F.when(F.col(LABEL) == 1, F.col(f))).alias(f"def_{i}") for i, f in enumerate(features)],
    )
    cohort = means.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"all_{i}").alias("mean_all"),
                 F.col(f"rep_{i}").alias("mean_repaid"), F.col(f"def_{i}").alias("mean_defaulted"))
        for i, f in enumerate(features)
    ])))
    long = scaled.filter(F.col(LABEL).isNull()).select(
        KEY, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    )
    # One row per feature: a broadcast bounded by the schema.
    return long.join(F.broadcast(cohort), "feature").select(
        KEY, "feature", "value", "mean_all", "mean_repaid", "mean_defaulted"
    )


def _peer_inputs(spark: SparkSession, data_dir: str, features: list[str]):
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    complete = " AND ".join(f"{f} IS NOT NULL" for f in features)
    peers = train.filter(F.col(LABEL) == 0).filter(complete).select(KEY, *[F.col(f).cast("double") for f in features])
    queries = test.filter(complete).select(KEY, *[F.col(f).cast("double") for f in features])
    stats = SC.collect_stats(SC.fit_minmax(peers, features))
    # Equal bounds divide by 1 rather than 0.
    for s in stats.values():
        if s["min"] is not None and s["max"] == s["min"]:
            s["max"] = s["min"] + 1.0
    return (
        SC.apply_minmax(peers, stats).withColumnRenamed(KEY, "pid"),
        SC.apply_minmax(queries, stats).withColumnRenamed(KEY, "qid"),
    )


def nearest_peers(spark: SparkSession, data_dir: str, features: list[str] | None = None, k: int = 3) -> DataFrame:
    """The k nearest repaying applicants of each unlabelled applicant (exact, ties by peer id)."""
    features = features or PEER_FEATURES
    peers, queries = _peer_inputs(spark, data_dir, features)
    out = knn(peers, queries, features, k, run_folder(spark, "nearest_peers"))
    return out.select(F.col("qid").alias(KEY), "rank", F.col("pid").alias("peer_id"), "distance")


def nearest_peers_approx(spark: SparkSession, data_dir: str, features: list[str] | None = None, k: int = 3,
                         levels: int = 2) -> DataFrame:
    """Approximate k nearest repaying applicants: the grid search stopped after a few levels.

    Reported distances are exact; unsettled queries keep the best candidates
    of the last level searched.
    """
    features = features or PEER_FEATURES
    peers, queries = _peer_inputs(spark, data_dir, features)
    out = knn(peers, queries, features, k, run_folder(spark, "nearest_peers_approx"), max_levels=levels)
    return out.select(F.col("qid").alias(KEY), "rank", F.col("pid").alias("peer_id"), "distance")


def scaled_applicants(spark: SparkSession, data_dir: str):
    return applicant_table(spark, data_dir)
