"""Feature scalers fitted on one table and applied, as plain projections, to any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col


def _stack(wide: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}_{i}").alias(s) for s in stats])
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


def fit_standard(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mean, std): mean and population std of the non-null values."""
    wide = df.agg(
        *[F.avg(col(c).cast("double")).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(col(c).cast("double")).alias(f"std_{i}") for i, c in enumerate(columns)],
    )
    return _stack(wide, columns, ["mean", "std"])


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, min, max) of the non-null values."""
    wide = df.agg(
        *[F.min(col(c).cast("double")).alias(f"min_{i}") for i, c in enumerate(columns)],
        *[F.max(col(c).cast("double")).alias(f"max_{i}") for i, c in enumerate(columns)],
    )
    return _stack(wide, columns, ["min", "max"])


def collect_stats(stats: DataFrame) -> dict[str, dict[str, float | None]]:
    """Fitted statistics keyed by column: one small row per feature."""
    return {r["column_name"]: r.asDict() for r in stats.collect()}


def apply_standard(df: DataFrame, stats: dict[str, dict], keep_constant_centered: bool = True) -> DataFrame:
    """(x - mean) / std, or x - mean when std is 0 (or missing)."""
    out = []
    for c in df.columns:
        if c in stats:
            mean, std = stats[c]["mean"], stats[c]["std"]
            x = col(c).cast("double") - F.lit(mean if mean is not None else 0.0)
            out.append((x / F.lit(std) if std else x).alias(c))
        else:
            out.append(col(c))
    return df.select(out)


def apply_minmax(df: DataFrame, stats: dict[str, dict], constant_as_null: bool = False) -> DataFrame:
    """(x - min) / (max - min), unclipped; a constant column gives x - min, or null if asked."""
    out = []
    for c in df.columns:
        if c in stats:
            lo, hi = stats[c]["min"], stats[c]["max"]
            x = col(c).cast("double") - F.lit(lo if lo is not None else 0.0)
            if lo is not None and hi is not None and hi != lo:
                out.append((x / F.lit(hi - lo)).alias(c))
            else:
                out.append((F.lit(None).cast("double") if constant_as_null else x).alias(c))
        else:
            out.append(col(c))
    return df.select(out)
