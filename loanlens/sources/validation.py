"""Raw-table ingest checks: keys, repeats, references and sentinels, with a quarantine table.

Every check is a per-table aggregation or a left-anti join on a key; the
report, the quarantined rows and the typed tables are written to the run
folder for the feature jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import run_folder
from loanlens.functions.columns import DAYS_SENTINEL, col
from loanlens.sources.schemas import KEY_COLUMNS, LOAN_TABLES
from loanlens.sources.tables import read_table

# Tables whose first column is a key that must be unique.
UNIQUE_FIRST_COLUMN = ["application_train", "application_test", "bureau", "previous_application"]
# Tables whose SK_ID_PREV must exist in previous_application.
PREV_CHILDREN = ["pos_cash_balance", "installments_payments", "credit_card_balance"]


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), "n_rows"
    )


def raw_ingest_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing row counts per (table, check); quarantines key and reference failures, writes typed tables."""
    path = out_dir or run_folder(spark, "raw_ingest")
    tables = {t: read_table(spark, data_dir, t) for t in LOAN_TABLES}
    applicants = tables["application_train"].select("SK_ID_CURR").unionByName(
        tables["application_test"].select("SK_ID_CURR")
    ).distinct()
    prev_ids = tables["previous_application"].select("SK_ID_PREV").distinct()
    bureau_ids = tables["bureau"].select("SK_ID_BUREAU").distinct()
    report, quarantine = [], []
    for name, df in tables.items():
        report.append(_count(df, name, "rows"))
        keys = [c for c in KEY_COLUMNS if c in df.columns]
        null_key = df.filter(" OR ".join(f"{k} IS NULL" for k in keys))
        report.append(_count(null_key, name, "null_key"))
        quarantine.append((name, "null_key", null_key))
        groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        report.append(groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), F.lit("repeated_row").alias("check"), "n_rows"))
        if name in UNIQUE_FIRST_COLUMN:
            first = df.columns[0]
            report.append(df.agg((F.count(F.lit(1)) - F.count_distinct(col(first))).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"), "n_rows"))
        if "SK_ID_CURR" in df.columns and name not in ("application_train", "application_test"):
            orphan = df.join(applicants, "SK_ID_CURR", "left_anti")
            report.append(_count(orphan, name, "orphan_curr"))
            quarantine.append((name, "orphan_curr", orphan))
        if name in PREV_CHILDREN:
            orphan = df.join(prev_ids, "SK_ID_PREV", "left_anti")
            report.append(_count(orphan, name, "orphan_prev"))
            quarantine.append((name, "orphan_prev", orphan))
        if name == "bureau_balance":
            orphan = df.join(bureau_ids, "SK_ID_BUREAU", "left_anti")
            report.append(_count(orphan, name, "orphan_bureau"))
            quarantine.append((name, "orphan_bureau", orphan))
        days = [c for c in df.columns if c.startswith("DAYS_")]
        if days:
            report.append(_count(df.filter(" OR ".join(f"{c} = {DAYS_SENTINEL}" for c in days)), name, "sentinel"))
        df.write.mode("errorifexists").parquet(f"{path}/typed/{name}")
    for name, check, rows in quarantine:
        rows.select(F.lit(name).alias("table_name"), F.lit(check).alias("check"),
                    F.to_json(F.struct(*[col(c) for c in rows.columns])).alias("row")) \
            .write.mode("append").parquet(f"{path}/quarantine")
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    out.write.mode("errorifexists").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")
