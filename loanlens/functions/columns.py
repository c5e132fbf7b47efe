"""Column expressions used across the feature, scoring and monitoring jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a category value that are replaced by '_' to build indicator names.
CATEGORY_SEPARATORS = " /-,:"

# Day offset that the loan exports use for "never" / "not applicable".
DAYS_SENTINEL = 365243

INF = float("inf")


def col(name: str | Column) -> Column:
    return F.col(f"`{name}`") if isinstance(name, str) else name


def clean_category(c: str | Column) -> Column:
    """Each space, '/', '-', ',' and ':' becomes one '_'; case is kept."""
    return F.translate(col(c), CATEGORY_SEPARATORS, "_" * len(CATEGORY_SEPARATORS))


def sentinel_to_null(c: str | Column, sentinel: float = DAYS_SENTINEL) -> Column:
    return F.nullif(col(c), F.lit(sentinel))


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and for +/- infinity, the value otherwise."""
    x = col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """a / b as a double, without ANSI division errors.

    A null operand gives null; a nonzero over zero gives +/- infinity by sign;
    zero over zero gives null.
    """
    a, b = col(numerator).cast("double"), col(denominator).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, F.try_divide(a, b))
        .when(a > 0, F.lit(INF))
        .when(a < 0, F.lit(-INF))
    )


def positive_part(c: str | Column) -> Column:
    """max(x, 0) with a missing x counting as 0."""
    return F.coalesce(F.greatest(col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def seeded_order(key: str | Column, seed: int = 42) -> Column:
    """A pseudo-random but reproducible sort key for a row key.

    The first 15 hex digits of md5('<seed>:<key>') as a non-negative bigint: it
    depends only on the key and the seed, never on row order or partitioning,
    and is reproducible in other SQL engines.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def unit_uniform(*parts: str | Column, seed: int = 42) -> Column:
    """A reproducible draw in [0, 1) from the given key columns and a seed."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[col(p).cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16**13))
