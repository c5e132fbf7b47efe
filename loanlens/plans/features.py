"""Per-applicant feature builders over the loan history tables.

Each builder is one scan and one per-key aggregation: numeric measures,
segment measures and category shares are all compiled into the same
``groupBy().agg``, so each history table is shuffled once, after map-side
partial aggregation. The only nested rollup (monthly bureau balances, first
per credit and then per applicant) aggregates before it joins, keeping the
join input one row per credit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.config import run_folder
from loanlens.functions.columns import clean_category, col, positive_part, ratio, sentinel_to_null
from loanlens.operators.aggregate import rollup
from loanlens.operators.encode import (
    counts_of_long,
    first_appearance_codes,
    long_categories,
    indicator,
    indicator_means,
    indicator_name,
    vocabulary_from_counts,
    vocabulary_lists,
)
from loanlens.sources.tables import read_table, string_columns

KEY = "SK_ID_CURR"

# Application columns turned into first-appearance codes.
CODED_COLUMNS = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]

# Ratio features of the application table: name -> (numerator, denominator).
APPLICATION_RATIOS = {
    "DAYS_EMPLOYED_PERC": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "INCOME_CREDIT_PERC": ("AMT_INCOME_TOTAL", "AMT_CREDIT"),
    "INCOME_PER_PERSON": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    "ANNUITY_INCOME_PERC": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "PAYMENT_RATE": ("AMT_ANNUITY", "AMT_CREDIT"),
}

# Bureau credit rollup, applied to all, active and closed credits.
BUREAU_SPEC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

# Earlier-application rollup, applied to all, approved and refused applications.
PREVIOUS_SPEC = {
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_APPLICATION": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}

# Day columns of earlier applications that use the 365243 sentinel.
PREVIOUS_SENTINEL_COLUMNS = [
    "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION",
]

POS_SPEC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}

INSTALLMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}

# Output order of the installment rollup.
INSTALLMENT_COLUMNS = [
    "INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE",
    "INSTAL_DPD_MAX", "INSTAL_DPD_MEAN", "INSTAL_DPD_SUM",
    "INSTAL_DBD_MAX", "INSTAL_DBD_MEAN", "INSTAL_DBD_SUM",
    "INSTAL_AMT_INSTALMENT_MAX", "INSTAL_AMT_INSTALMENT_MEAN", "INSTAL_AMT_INSTALMENT_SUM",
    "INSTAL_DAYS_ENTRY_PAYMENT_MAX", "INSTAL_DAYS_ENTRY_PAYMENT_MEAN", "INSTAL_DAYS_ENTRY_PAYMENT_SUM",
    "INSTAL_PAYMENT_PERC_MAX", "INSTAL_PAYMENT_PERC_MEAN", "INSTAL_PAYMENT_PERC_SUM", "INSTAL_PAYMENT_PERC_VAR",
    "INSTAL_PAYMENT_DIFF_MAX", "INSTAL_PAYMENT_DIFF_MEAN", "INSTAL_PAYMENT_DIFF_SUM", "INSTAL_PAYMENT_DIFF_VAR",
    "INSTAL_AMT_PAYMENT_MIN", "INSTAL_AMT_PAYMENT_MAX", "INSTAL_AMT_PAYMENT_MEAN", "INSTAL_AMT_PAYMENT_SUM",
    "INSTAL_COUNT",
]

# Tables whose string columns become category shares, keyed by applicant.
HISTORY_TABLES = ["bureau", "previous_application", "pos_cash_balance", "credit_card_balance"]

Vocab = dict[str, list[str | None]]


# ---------------------------------------------------------------- application


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled applicants in one table; unlabelled rows get a null TARGET.

    ``_part`` is 0 for labelled rows and 1 for the rows to be scored.
    """
    train = read_table(spark, data_dir, "application_train").withColumn("_part", F.lit(0))
    test = read_table(spark, data_dir, "application_test").withColumn("_part", F.lit(1))
    return train.unionByName(test, allowMissingColumns=True)


def clean_applications(apps: DataFrame) -> DataFrame:
    """Drop the unknown-gender placeholder, code the flag columns, null the day sentinel, add ratios."""
    kept = apps.filter(~col("CODE_GENDER").eqNullSafe("XNA"))
    coded = first_appearance_codes(kept, CODED_COLUMNS, ["_part", KEY])
    ratios = []
    for name, (a, b) in APPLICATION_RATIOS.items():
        a_col = sentinel_to_null(a) if a == "DAYS_EMPLOYED" else col(a)
        ratios.append(ratio(a_col, b).alias(name))
    names = [f.name for f in coded.schema.fields]
    return coded.select(
        [sentinel_to_null(n).alias(n) if n == "DAYS_EMPLOYED" else col(n) for n in names] + ratios
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned applicants with their codes and ratio features, one row per applicant."""
    df = clean_applications(applications(spark, data_dir))
    return df.select(
        KEY, "TARGET", *CODED_COLUMNS, "DAYS_EMPLOYED", *APPLICATION_RATIOS.keys()
    )


# ------------------------------------------------------------ history rollups


def bureau_features(spark: SparkSession, data_dir: str, vocab: dict[str, Vocab] | None = None) -> DataFrame:
    """Credits reported by other lenders, rolled up per applicant (all, active, closed)."""
    bureau = read_table(spark, data_dir, "bureau")
    balance = read_table(spark, data_dir, "bureau_balance")
    vocab = vocab or {}
    balance_vocab = vocab.get("bureau_balance", {})
    bureau_vocab = vocab.get("bureau", {})
    per_credit = rollup(
        balance,
        "SK_ID_BUREAU",
        {"MONTHS_BALANCE": ["min", "max", "size"]},
        extra=indicator_means(balance_vocab, prefix=""),
    )
    joined = bureau.join(per_credit, "SK_ID_BUREAU", "left")
    share_means = [
        F.avg(col(f"{indicator_name(c, cat)}_MEAN")).alias(f"BURO_{indicator_name(c, cat)}_MEAN_MEAN")
        for c, cats in balance_vocab.items()
        for cat in cats
    ]
    return rollup(
        joined,
        KEY,
        BUREAU_SPEC,
        prefix="BURO_",
        segments=[
            ("ACTIVE_", col("CREDIT_ACTIVE") == "Active", BUREAU_SPEC),
            ("CLOSED_", col("CREDIT_ACTIVE") == "Closed", BUREAU_SPEC),
        ],
        extra=indicator_means(bureau_vocab, prefix="BURO_") + share_means,
    )


def previous_features(spark: SparkSession, data_dir: str, vocab: Vocab | None = None) -> DataFrame:
    """Earlier applications with the lender, rolled up per applicant (all, approved, refused)."""
    prev = read_table(spark, data_dir, "previous_application")
    prev = prev.select(
        [sentinel_to_null(c).alias(c) if c in PREVIOUS_SENTINEL_COLUMNS else col(c) for c in prev.columns]
        + [ratio("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC")]
    )
    status = col("NAME_CONTRACT_STATUS")
    return rollup(
        prev,
        KEY,
        PREVIOUS_SPEC,
        prefix="PREV_",
        segments=[
            ("APPROVED_", status == "Approved", PREVIOUS_SPEC),
            ("REFUSED_", status == "Refused", PREVIOUS_SPEC),
        ],
        extra=indicator_means(vocab or {}, prefix="PREV_"),
    )


def pos_cash_rollup(pos: DataFrame, vocab: Vocab | None = None) -> DataFrame:
    return rollup(
        pos,
        KEY,
        POS_SPEC,
        prefix="POS_",
        extra=indicator_means(vocab or {}, prefix="POS_") + [F.count(F.lit(1)).alias("POS_COUNT")],
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly point-of-sale and cash loan snapshots rolled up per applicant."""
    return pos_cash_rollup(read_table(spark, data_dir, "pos_cash_balance"))


def payment_measures(payments: DataFrame) -> DataFrame:
    """Row-level payment ratio, shortfall and days late / early."""
    late = col("DAYS_ENTRY_PAYMENT") - col("DAYS_INSTALMENT")
    return payments.select(
        KEY,
        "NUM_INSTALMENT_VERSION",
        "AMT_INSTALMENT",
        "AMT_PAYMENT",
        "DAYS_ENTRY_PAYMENT",
        ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERC"),
        (col("AMT_INSTALMENT") - col("AMT_PAYMENT")).alias("PAYMENT_DIFF"),
        positive_part(late).alias("DPD"),
        positive_part(-late).alias("DBD"),
    )


def installment_rollup(payments: DataFrame, prefix: str = "INSTAL_") -> DataFrame:
    """Per-applicant payment rollup of raw instalment rows."""
    out = rollup(
        payment_measures(payments),
        KEY,
        INSTALLMENT_SPEC,
        prefix=prefix,
        extra=[F.count(F.lit(1)).alias(f"{prefix}COUNT")],
    )
    return out.select(KEY, *[c.replace("INSTAL_", prefix, 1) for c in INSTALLMENT_COLUMNS])


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment payments rolled up per applicant: lateness, shortfall and amounts."""
    return installment_rollup(read_table(spark, data_dir, "installments_payments"))


def card_features(spark: SparkSession, data_dir: str, vocab: Vocab | None = None) -> DataFrame:
    """Monthly card statements: every numeric column and category share rolled up per applicant."""
    cards = read_table(spark, data_dir, "credit_card_balance").drop("SK_ID_PREV")
    numeric = [
        f.name for f in cards.schema.fields
        if f.name != KEY and f.dataType.typeName() in ("long", "double", "integer")
    ]
    spec = {c: ["min", "max", "mean", "sum", "var"] for c in numeric}
    ind_aggs: list[Column] = []
    for c, cats in (vocab or {}).items():
        for cat in cats:
            x = indicator(c, cat)
            name = f"CC_{indicator_name(c, cat)}"
            ind_aggs += [
                F.avg(x).alias(f"{name}_MEAN"),
                F.sum(x).alias(f"{name}_SUM"),
                F.var_samp(x).alias(f"{name}_VAR"),
            ]
    return rollup(cards, KEY, spec, prefix="CC_", extra=ind_aggs + [F.count(F.lit(1)).alias("CC_COUNT")])


# --------------------------------------------------------- category shares


def _history_string_columns(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    return string_columns(read_table(spark, data_dir, table))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the share of each category of every string column of its history rows.

    Long format, one row per (applicant, table, column, category) with a
    positive share. Monthly bureau balances are first turned into shares per
    credit, then averaged over the applicant's credits that have balances.
    """
    parts = []
    for table in HISTORY_TABLES:
        df = read_table(spark, data_dir, table)
        cols = string_columns(df)
        long = (
            df.select(KEY, *[clean_category(c).alias(c) for c in cols])
            .unpivot([KEY], cols, "column_name", "category")
            .groupBy(KEY, "column_name", "category")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        w = Window.partitionBy(KEY, "column_name")
        parts.append(
            long.select(
                KEY,
                F.lit(table).alias("source"),
                "column_name",
                "category",
                (F.col("n") / F.sum("n").over(w)).alias("share"),
            )
        )
    parts.append(_balance_status_shares(spark, data_dir))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _balance_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    balance = read_table(spark, data_dir, "bureau_balance")
    bureau = read_table(spark, data_dir, "bureau").select("SK_ID_BUREAU", KEY)
    per_credit = (
        balance.select("SK_ID_BUREAU", clean_category("STATUS").alias("category"))
        .groupBy("SK_ID_BUREAU", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("SK_ID_BUREAU")
    credit_share = per_credit.select(
        "SK_ID_BUREAU", "category", (F.col("n") / F.sum("n").over(w)).alias("share")
    ).join(bureau, "SK_ID_BUREAU", "inner")
    n_credits = credit_share.groupBy(KEY).agg(F.count_distinct("SK_ID_BUREAU").alias("n_credits"))
    summed = credit_share.groupBy(KEY, "category").agg(F.sum("share").alias("total"))
    return summed.join(n_credits, KEY).select(
        KEY,
        F.lit("bureau_balance").alias("source"),
        F.lit("STATUS").alias("column_name"),
        "category",
        (F.col("total") / F.col("n_credits")).alias("share"),
    )


# --------------------------------------------------------------- vocabulary

# Tables whose string columns get a stored indicator vocabulary.
VOCABULARY_TABLES = ["application", "bureau", "bureau_balance", "previous_application",
                     "pos_cash_balance", "credit_card_balance"]


def fit_all_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of every string column of the history and application tables, in one aggregation."""
    longs, columns = [], {}
    for table in VOCABULARY_TABLES:
        if table == "application":
            df = applications(spark, data_dir).drop("_part")
        else:
            df = read_table(spark, data_dir, table)
        cols = string_columns(df)
        columns[table] = cols
        longs.append(long_categories(df, cols, table))
    long = longs[0]
    for p in longs[1:]:
        long = long.unionByName(p)
    return vocabulary_from_counts(counts_of_long(long, columns))


def category_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the indicator vocabulary of every string column and store it for scoring jobs.

    Returns the stored table, read back.
    """
    path = out_dir or f"{run_folder(spark, 'category_vocabulary')}/vocabulary"
    fit_all_vocabularies(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_vocabularies(vocabulary: DataFrame) -> dict[str, Vocab]:
    """All tables' vocabularies as ordered lists, in one small collect."""
    rows = vocabulary.select("table_name", "column_name", "category", "position").collect()
    out: dict[str, dict[str, list[tuple[int, str | None]]]] = {}
    for r in rows:
        out.setdefault(r["table_name"], {}).setdefault(r["column_name"], []).append(
            (r["position"], r["category"])
        )
    return {
        t: {c: [cat for _, cat in sorted(v)] for c, v in sorted(cols.items())}
        for t, cols in out.items()
    }


__all__ = [
    "application_features", "bureau_features", "previous_features", "pos_cash_features",
    "installment_features", "card_features", "category_shares", "category_vocabulary",
    "vocabulary_lists",
]


def applicant_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's application features beside its bureau history overall, on active and on closed loans."""
    vocab = {}
    for table in ("bureau", "bureau_balance"):
        df = read_table(spark, data_dir, table)
        vocab[table] = vocabulary_lists(
            vocabulary_from_counts(counts_of_long(long_categories(df, string_columns(df), table),
                                                  {table: string_columns(df)})), table)
    from loanlens.operators.encode import case_unique

    bureau = bureau_features(spark, data_dir, vocab)
    bureau = bureau.toDF(*case_unique(bureau.columns))
    return application_features(spark, data_dir).join(bureau, KEY, "left")
