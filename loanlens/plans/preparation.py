"""Model-input preparation: imputation, scaling and the full feature table.

Fitted state (fill values, means and deviations, bounds, vocabularies) is
always computed on labelled applicants only and written next to the output,
so scoring jobs reuse it instead of refitting on the rows they score.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.config import run_folder
from loanlens.functions.columns import col, finite_or_null, sentinel_to_null
from loanlens.operators import impute as I
from loanlens.operators import scale as S
from loanlens.operators.encode import case_unique, one_hot
from loanlens.plans import features as fx
from loanlens.sources.tables import numeric_columns, read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"


def applicant_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled and unlabelled applicants with their numeric features as doubles.

    The day sentinel of DAYS_EMPLOYED becomes null. Returns the table
    (key, label, features) and the ordered feature names.
    """
    train = read_table(spark, data_dir, "application_train")
    features = numeric_columns(train, exclude=(KEY, LABEL))
    apps = fx.applications(spark, data_dir)
    cols = [
        (sentinel_to_null(c) if c == "DAYS_EMPLOYED" else col(c)).cast("double").alias(c) for c in features
    ]
    return apps.select(KEY, LABEL, *cols), features


def labelled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    apps, features = applicant_table(spark, data_dir)
    return apps.filter(F.col(LABEL).isNotNull()), features


def impute_job(spark: SparkSession, data_dir: str, strategy: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing applicant features from labelled applicants; write both parts and the empty columns."""
    apps, features = applicant_table(spark, data_dir)
    fills = I.collect_fills(I.fit_fill_values(apps.filter(F.col(LABEL).isNotNull()), features, strategy))
    filled = I.apply_fills(apps, fills)
    path = out_dir or run_folder(spark, f"impute_{strategy}")
    filled.filter(F.col(LABEL).isNotNull()).write.mode("errorifexists").parquet(f"{path}/labelled")
    filled.filter(F.col(LABEL).isNull()).drop(LABEL).write.mode("errorifexists").parquet(f"{path}/unlabelled")
    spark.createDataFrame([(c,) for c in I.empty_columns(fills)], "column_name string").write.mode(
        "errorifexists").parquet(f"{path}/all_null_columns")
    labelled = spark.read.parquet(f"{path}/labelled")
    unlabelled = spark.read.parquet(f"{path}/unlabelled").withColumn(LABEL, F.lit(None).cast("int"))
    return labelled.unionByName(unlabelled).select(KEY, LABEL, *features)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing applicant features with the labelled applicants' most frequent value."""
    return impute_job(spark, data_dir, "mode")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing applicant features with the labelled applicants' mean."""
    return impute_job(spark, data_dir, "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing applicant features with the labelled applicants' median."""
    return impute_job(spark, data_dir, "median")


def standard_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardise applicant features with labelled applicants' mean and population std."""
    apps, features = applicant_table(spark, data_dir)
    stats_df = S.fit_standard(apps.filter(F.col(LABEL).isNotNull()), features)
    path = out_dir or run_folder(spark, "standard_scale")
    stats_df.write.mode("errorifexists").parquet(f"{path}/scaler")
    stats = S.collect_stats(spark.read.parquet(f"{path}/scaler"))
    return S.apply_standard(apps.select(KEY, *features), stats)


def minmax_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max scale applicant features with labelled applicants' bounds, unclipped."""
    apps, features = applicant_table(spark, data_dir)
    stats_df = S.fit_minmax(apps.filter(F.col(LABEL).isNotNull()), features)
    path = out_dir or run_folder(spark, "minmax_scale")
    stats_df.write.mode("errorifexists").parquet(f"{path}/bounds")
    stats = S.collect_stats(spark.read.parquet(f"{path}/bounds"))
    return S.apply_minmax(apps.select(KEY, *features), stats)


# ---------------------------------------------------------------- feature table


def stored_feature_list(version: str = "v1") -> list[str]:
    """The model's features by name, in the order in which training and scoring use them."""
    return resources.files("loanlens.plans").joinpath("feature_lists", f"{version}.txt").read_text().split()


def assemble_feature_table(spark: SparkSession, data_dir: str, vocab: dict[str, dict], wanted: Sequence[str] | None = None) -> DataFrame:
    """Application features left-joined to every history rollup, one row per applicant.

    Every rollup is already one row per applicant, so the five joins are
    equi-joins on the same key; their inputs are aggregates, not raw history
    rows. With ``wanted``, only those columns are computed, as far as they exist, and
    histories that have none of them are neither read nor joined.
    """
    listed = lambda df: [c for c in df.columns if wanted is None or c in (KEY, LABEL) or c in wanted]
    apps = fx.clean_applications(fx.applications(spark, data_dir)).drop("_part")
    app_vocab = {c: v for c, v in vocab.get("application", {}).items() if c not in fx.CODED_COLUMNS}
    apps = one_hot(apps, app_vocab, include_null=False)
    apps = apps.toDF(*case_unique(apps.columns))
    out = apps.select(*map(col, listed(apps)))
    for part in [
        fx.bureau_features(spark, data_dir, vocab),
        fx.previous_features(spark, data_dir, vocab.get("previous_application")),
        fx.pos_cash_rollup(read_table(spark, data_dir, "pos_cash_balance"), vocab.get("pos_cash_balance")),
        fx.installment_features(spark, data_dir),
        fx.card_features(spark, data_dir, vocab.get("credit_card_balance")),
    ]:
        part = part.toDF(*case_unique(part.columns))
        clash = ({c.lower() for c in part.columns} & {c.lower() for c in out.columns}) - {KEY.lower()}
        if clash:
            raise ValueError(f"feature name clash between rollups: {sorted(clash)[:5]}")
        if listed(part) != [KEY]:
            out = out.join(part.select(*map(col, listed(part))), KEY, "left")
    return out


def feature_table_build(
    spark: SparkSession, data_dir: str, feature_list: Sequence[str] | None = None, out_dir: str | None = None,
    every_feature: bool = False,
) -> DataFrame:
    """Build, impute (mode of labelled rows), narrow and save the model's feature table.

    The table has the features of ``feature_list``, by default the stored list, in that order, or
    ``every_feature`` there is. Writes the list, the vocabulary if a feature needs it, the raw joined table
    (cutting the lineage once for the fit and both writes), the fill values and storage types, and the
    labelled and unlabelled tables. Fill values and types come from one count
    table per (feature, value): the mode of labelled rows, and each column's
    range and whole-number check over all rows. Returns both parts read back,
    unlabelled rows with a null TARGET. A listed feature that the tables can't give is an error.
    """
    path = out_dir or run_folder(spark, "feature_table")
    wanted = None if every_feature else [c for c in feature_list or stored_feature_list() if c not in (KEY, LABEL)]
    # Indicator columns depend on the categories that the tables hold, all others on the schema alone.
    table = None if every_feature else assemble_feature_table(spark, data_dir, {}, wanted)
    if table is None or set(wanted) - set(table.columns):
        fx.fit_all_vocabularies(spark, data_dir).write.mode("errorifexists").parquet(f"{path}/vocabulary")
        table = assemble_feature_table(spark, data_dir, fx.load_vocabularies(spark.read.parquet(f"{path}/vocabulary")), wanted)
    if wanted is not None:
        if missing := sorted(set(wanted) - set(table.columns)):
            raise ValueError(f"no such features: {missing}")
        table = table.select(KEY, LABEL, *map(col, wanted))
        spark.createDataFrame(list(enumerate(wanted, 1)), "place int, feature string").coalesce(1).write.parquet(f"{path}/feature_list")
    table.write.mode("errorifexists").parquet(f"{path}/joined")
    joined = spark.read.parquet(f"{path}/joined")
    features = [c for c in numeric_columns(joined) if c not in (KEY, LABEL)]
    plan = _fill_and_types(joined, features)
    plan.write.mode("errorifexists").parquet(f"{path}/fill_values")
    rows = {r["column_name"]: r for r in spark.read.parquet(f"{path}/fill_values").collect()}
    narrowed = joined.select(
        KEY, F.col(LABEL).cast(T.ByteType()).alias(LABEL),
        *[F.coalesce(finite_or_null(c), F.lit(rows[c]["fill"])).cast(rows[c]["target_type"]).alias(c)
          for c in features],
    )
    narrowed.filter(F.col(LABEL).isNotNull()).write.mode("errorifexists").parquet(f"{path}/labelled")
    narrowed.filter(F.col(LABEL).isNull()).drop(LABEL).write.mode("errorifexists").parquet(f"{path}/unlabelled")
    labelled = spark.read.parquet(f"{path}/labelled")
    unlabelled = spark.read.parquet(f"{path}/unlabelled").withColumn(LABEL, F.lit(None).cast("int"))
    return labelled.unionByName(unlabelled)


def _fill_and_types(df: DataFrame, features: list[str]) -> DataFrame:
    """(column_name, fill, target_type) per feature from one long aggregation.

    fill is the most frequent finite value of labelled rows (smallest on ties,
    0 when there is none); target_type is the narrowest integer type holding
    every filled value when all are whole numbers, else float.
    """
    long = (
        df.select(F.col(LABEL).isNotNull().alias("_lab"), *[F.col(f"`{c}`").cast("double").alias(c) for c in features])
        .unpivot(["_lab"], features, "column_name", "value")
        .select("_lab", "column_name", finite_or_null("value").alias("value"))
    )
    counts = long.groupBy("column_name", "value").agg(
        F.count_if("_lab").alias("n_lab"), F.count(F.lit(1)).alias("n_all")
    )
    v = F.col("value")
    stats = counts.groupBy("column_name").agg(
        F.min(F.when(v.isNotNull() & (F.col("n_lab") > 0), F.struct((-F.col("n_lab")).alias("neg"), v.alias("v"))))
        .alias("_mode"),
        F.min(v).alias("_lo"), F.max(v).alias("_hi"),
        F.coalesce(F.bool_and(F.when(v.isNotNull(), v == F.floor(v))), F.lit(True)).alias("_whole"),
        F.max(v.isNull()).alias("_has_missing"),
    )
    fill = F.coalesce(F.col("_mode.v"), F.lit(0.0))
    lo = F.when(F.col("_has_missing"), F.least(F.col("_lo"), fill)).otherwise(F.col("_lo"))
    hi = F.when(F.col("_has_missing"), F.greatest(F.col("_hi"), fill)).otherwise(F.col("_hi"))
    whole = F.col("_whole") & (fill == F.floor(fill))

    def fits(a: float, b: float):
        return lo.isNull() | ((lo >= a) & (hi <= b))

    target = (
        F.when(~whole, "float")
        .when(fits(-(2.0**7), 2.0**7 - 1), "tinyint")
        .when(fits(-(2.0**15), 2.0**15 - 1), "smallint")
        .when(fits(-(2.0**31), 2.0**31 - 1), "int")
        .when(fits(-(2.0**63), 2.0**63 - 1024), "bigint")
        .otherwise("double")
    )
    return stats.select("column_name", fill.alias("fill"), target.alias("target_type"))
