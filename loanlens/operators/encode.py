"""Category vocabularies, indicator (one-hot) features and first-appearance codes.

The vocabulary of a string column is fitted once over all rows (training and
scoring rows together) and stored as a table, so that every later job
produces the same indicator columns in the same order. Values are cleaned
with :func:`clean_category` first; values that become equal merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import clean_category, col

VOCABULARY_SCHEMA = "table_name string, column_name string, category string, indicator string, n_rows bigint, position int"


def category_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, column_name, category, n_rows) for every cleaned value, null included."""
    return counts_of_long(long_categories(df, columns, table_name), {table_name: list(columns)})


def long_categories(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, column_name, category) with one row per string cell of ``columns``."""
    return (
        df.select([clean_category(c).alias(c) for c in columns])
        .unpivot([], list(columns), "column_name", "category")
        .select(F.lit(table_name).alias("table_name"), "column_name", "category")
    )


def counts_of_long(long: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """Category counts of a long table; every column also gets a missing-value category."""
    spark = long.sparkSession
    counts = long.groupBy("table_name", "column_name", "category").agg(F.count(F.lit(1)).alias("n_rows"))
    nulls = spark.createDataFrame(
        [(t, c, None, 0) for t, cols in columns.items() for c in cols],
        "table_name string, column_name string, category string, n_rows bigint",
    )
    return (
        counts.unionByName(nulls)
        .groupBy("table_name", "column_name", "category")
        .agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Vocabulary rows with indicator names and positions (binary order, null last)."""
    return vocabulary_from_counts(category_counts(df, columns, table_name))


def vocabulary_from_counts(counts: DataFrame) -> DataFrame:
    # One row per (column, category): the window holds a column's vocabulary, not its rows.
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("category").asc_nulls_last())
    return counts.select(
        "table_name",
        "column_name",
        "category",
        F.when(F.col("category").isNull(), F.concat(F.col("column_name"), F.lit("_nan")))
        .otherwise(F.concat_ws("_", "column_name", "category"))
        .alias("indicator"),
        "n_rows",
        F.row_number().over(w).cast("int").alias("position"),
    )


def vocabulary_lists(vocabulary: DataFrame, table_name: str) -> dict[str, list[str | None]]:
    """The fitted categories of one table as ordered Python lists.

    A vocabulary holds one row per distinct category, the bounded state that
    decides the output schema, so it is the one thing brought to the driver.
    """
    rows = (
        vocabulary.filter(F.col("table_name") == table_name)
        .select("column_name", "category", "position")
        .collect()
    )
    out: dict[str, list[tuple[int, str | None]]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append((r["position"], r["category"]))
    return {c: [cat for _, cat in sorted(v)] for c, v in out.items()}


def indicator(c: str, category: str | None) -> Column:
    """0/1 indicator of one category of a cleaned string column."""
    if category is None:
        return col(c).isNull().cast("double")
    return clean_category(c).eqNullSafe(F.lit(category)).cast("double")


def indicator_name(c: str, category: str | None) -> str:
    return f"{c}_nan" if category is None else f"{c}_{category}"


def indicator_means(
    vocab: dict[str, list[str | None]], prefix: str, suffix: str = "_MEAN", include_null: bool = True
) -> list[Column]:
    """Per-key share of each category, as aggregate expressions for ``groupBy().agg``."""
    out = []
    for c, categories in vocab.items():
        for cat in categories:
            if cat is None and not include_null:
                continue
            out.append(F.avg(indicator(c, cat)).alias(f"{prefix}{indicator_name(c, cat)}{suffix}"))
    return out


def one_hot(df: DataFrame, vocab: dict[str, list[str | None]], include_null: bool = True) -> DataFrame:
    """Replace each vocabulary column by its indicators, placed after the other columns."""
    keep = [col(f.name) for f in df.schema.fields if f.name not in vocab]
    ind = []
    for c, categories in vocab.items():
        for cat in categories:
            if cat is None and not include_null:
                continue
            ind.append(indicator(c, cat).cast("byte").alias(indicator_name(c, cat)))
    return df.select(keep + ind)


#: Distinct values of all coded columns together up to which their codes are broadcast.
MOST_CODES = 10_000


def first_appearance_codes(
    df: DataFrame, columns: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Replace each column by integer codes 0, 1, ... in order of first appearance.

    ``order`` gives the row order that decides "first". Null becomes -1.
    The code table has one row per distinct value; up to ``MOST_CODES`` values
    it is sent to every executor, so that few large groups are not shuffled.
    """
    order_struct = F.struct(*[col(o) if isinstance(o, str) else o for o in order])
    first_seen = (
        df.select(order_struct.alias("_order"), *[col(c) for c in columns])
        .unpivot(["_order"], list(columns), "_column", "_value")
        .filter(F.col("_value").isNotNull())
        .groupBy("_column", "_value")
        .agg(F.min("_order").alias("_first"))
    )
    w = Window.partitionBy("_column").orderBy("_first", "_value")
    codes = first_seen.select("_column", "_value", (F.row_number().over(w) - 1).cast("int").alias("_code"))
    found = codes.limit(MOST_CODES + 1).collect()
    if len(found) <= MOST_CODES:
        codes = F.broadcast(df.sparkSession.createDataFrame(found, "_column string, _value string, _code int"))
    out = df
    for c in columns:
        lookup = codes.filter(F.col("_column") == c).select(
            F.col("_value").alias(f"_v_{c}"), F.col("_code").alias(f"_c_{c}")
        )
        out = out.join(lookup, col(c) == F.col(f"_v_{c}"), "left")
    names = [f.name for f in df.schema.fields]
    return out.select(
        [
            F.coalesce(F.col(f"_c_{n}"), F.lit(-1)).cast("int").alias(n) if n in columns else col(n)
            for n in names
        ]
    )


def empty_vocabulary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], VOCABULARY_SCHEMA)


def case_unique(names: Sequence[str]) -> list[str]:
    """Names made unique ignoring case, as storage formats require.

    Later names that equal an earlier one up to case get ``__2``, ``__3``, ...
    in order of appearance, so the result is stable for a fixed vocabulary.
    """
    seen: dict[str, int] = {}
    out = []
    for n in names:
        key = n.lower()
        if key in seen:
            seen[key] += 1
            n = f"{n}__{seen[key]}"
            while n.lower() in seen:
                n = f"{n}_"
            seen[n.lower()] = 1
        else:
            seen[key] = 1
        out.append(n)
    return out
