"""Jobs on how loans develop over time: arrears from month to month, and payments against their schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.sources.tables import read_table

INSTALMENT = ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
              "AMT_INSTALMENT"]
#: Amounts are compared to the tenth of a cent.
ROUNDING = 0.001


def arrears_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bureau credits move from one arrears status to the next month's, and each move's share of its start.

    Months without a row break the chain. A null status is a status of its own; repeated rows count once.
    Where a credit has several statuses in a month, each of them moves to each of the next month's.
    """
    months = read_table(spark, data_dir, "bureau_balance").select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS").distinct()
    later = months.select("SK_ID_BUREAU", (F.col("MONTHS_BALANCE") - 1).alias("MONTHS_BALANCE"),
                          F.col("STATUS").alias("to_status"))
    moves = months.withColumnRenamed("STATUS", "from_status").join(later, ["SK_ID_BUREAU", "MONTHS_BALANCE"]).groupBy(
        "from_status", "to_status").agg(F.count(F.lit(1)).alias("n_moves"))
    return moves.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_status")))


def instalment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: how its instalments were paid, with payments in parts added up before they are judged.

    An instalment is settled on the first day by whose end its payments reach the amount due; one of nothing is
    settled when due. Repeated rows count once, and rows without a due day or amount are left out.
    """
    rows = read_table(spark, data_dir, "installments_payments").distinct().filter(
        F.col("DAYS_INSTALMENT").isNotNull() & F.col("AMT_INSTALMENT").isNotNull())
    paid = F.when(F.col("DAYS_ENTRY_PAYMENT").isNotNull(), F.col("AMT_PAYMENT"))
    days = rows.groupBy(*INSTALMENT, F.when(paid.isNotNull(), F.col("DAYS_ENTRY_PAYMENT")).alias("day")).agg(
        F.sum(paid).alias("paid"), F.count(paid).alias("n"))
    so_far = F.sum("paid").over(Window.partitionBy(*INSTALMENT).orderBy("day"))
    settled = F.when(F.col("AMT_INSTALMENT") <= 0, F.col("DAYS_INSTALMENT")).otherwise(F.col("reached"))
    instalments = (
        days.withColumn("reached", F.when(so_far >= F.col("AMT_INSTALMENT") - ROUNDING, F.col("day")))
        .groupBy(*INSTALMENT).agg(F.min("reached").alias("reached"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
                                  F.sum("n").alias("n"))
        .withColumn("late", settled - F.col("DAYS_INSTALMENT"))
    )
    unsettled = F.col("late").isNull()
    return instalments.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("n_instalments"),
        F.count_if(F.col("n") > 1).alias("n_split"),
        F.count_if(F.col("late") > 0).alias("n_late"),
        F.count_if(unsettled).alias("n_unsettled"),
        F.greatest(F.coalesce(F.max("late"), F.lit(0.0)), F.lit(0.0)).alias("max_days_late"),
        F.sum("AMT_INSTALMENT").alias("amt_due"),
        F.sum("paid").alias("amt_paid"),
        F.coalesce(F.sum(F.when(unsettled, F.col("AMT_INSTALMENT") - F.col("paid"))), F.lit(0.0)).alias("amt_short"),
    )
