"""Named per-key rollups compiled into a single ``groupBy().agg``.

A rollup spec maps a column to a list of functions. Each (column, function)
becomes one aggregate named ``<PREFIX><COLUMN>_<FN>``. Segment rollups (the
same spec restricted to, say, active loans) are compiled as conditional
aggregates into the same ``agg`` call, so a table is scanned and shuffled
once however many segments are requested; partial aggregation runs before the
shuffle, which keeps a key that owns a large share of the rows cheap.

Semantics kept on purpose:

* min, max, mean and var skip nulls; var is the sample variance and is null
  for a single value;
* sum of a group whose values are all null is 0, but a key with no row in a
  segment gets null for every measure of that segment;
* +/- infinity propagates through max, mean and sum; mixing both signs, or
  taking a variance, gives null instead of NaN;
* SIZE counts rows, nulls and repeated rows included; NUNIQUE counts distinct
  non-null values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col, nan_to_null

FUNCTIONS = ("min", "max", "mean", "sum", "var", "size", "nunique")

Spec = Mapping[str, Sequence[str]]


def _value(c: str, segment: Column | None) -> Column:
    x = col(c)
    return x if segment is None else F.when(segment, x)


def measure(c: str, fn: str, segment: Column | None = None) -> Column:
    """One aggregate expression (not yet named)."""
    x = _value(c, segment)
    seg_rows = F.count_if(segment) if segment is not None else None
    if fn == "min":
        out = F.min(x).cast("double")
    elif fn == "max":
        out = F.max(x).cast("double")
    elif fn == "mean":
        out = nan_to_null(F.avg(x.cast("double")))
    elif fn == "var":
        out = nan_to_null(F.var_samp(x.cast("double")))
    elif fn == "sum":
        out = F.when(F.count(x) == 0, F.lit(0.0)).otherwise(nan_to_null(F.sum(x.cast("double"))))
    elif fn == "size":
        return F.count(F.lit(1)) if segment is None else seg_rows
    elif fn == "nunique":
        out = F.count_distinct(x)
    else:
        raise ValueError(f"unknown aggregate {fn!r}; expected one of {FUNCTIONS}")
    if segment is not None:
        out = F.when(seg_rows > 0, out)
    return out


def rollup_columns(spec: Spec, prefix: str = "", segment: Column | None = None) -> list[Column]:
    out = []
    for c, fns in spec.items():
        for fn in fns:
            out.append(measure(c, fn, segment).alias(f"{prefix}{c}_{fn.upper()}"))
    return out


def rollup(
    df: DataFrame,
    key: str | Sequence[str],
    spec: Spec,
    prefix: str = "",
    segments: Iterable[tuple[str, Column, Spec]] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per-key rollup of ``spec`` plus any segment rollups, in one aggregation.

    ``segments`` holds (prefix, condition, spec) triples. Null keys are dropped,
    as grouping by an unknown owner has no meaning for a feature table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = rollup_columns(spec, prefix)
    for seg_prefix, condition, seg_spec in segments:
        aggs += rollup_columns(seg_spec, seg_prefix, condition)
    aggs += list(extra)
    filtered = df
    for k in keys:
        filtered = filtered.filter(col(k).isNotNull())
    return filtered.groupBy(*keys).agg(*aggs)
