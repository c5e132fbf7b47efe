"""Exact and approximate k-nearest-neighbour joins by grid blocking.

Points and queries are placed on a grid over the ``m`` feature dimensions
(at most three) with the widest interquartile spread. A query is compared only with the points of its
own cell and the neighbouring cells (3**m blocks). Any point outside that
block differs by more than the cell side ``s`` in some gridded dimension, so
its full Euclidean distance exceeds ``s`` plus the query's smallest offset
to its own cell's faces: when a query already has k candidates within that
reach, its answer is final. Unsettled queries move to a grid
with cells twice as wide; the last level spans every point, so the result is
exact. Each level writes the settled answers and the unsettled queries to the
run folder, which also cuts the lineage between levels.

Points that share exact coordinates are thinned to the ``k + 1`` smallest
ids per location before candidates are formed (only those can be among the k
nearest with id tie-breaks), so heavily repeated locations do not multiply
the candidate pairs. Per-query top-k uses ``row_number() <= k``, which Spark
evaluates with a partial group limit before the shuffle.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col

RESULT_SCHEMA = "qid long, rank int, pid long, distance double"


def _grid_dims(points: DataFrame, features: Sequence[str], m: int) -> tuple[list[int], dict]:
    """The m dimensions with the widest interquartile spread, and per-dimension origin and spans.

    Interquartile spread rather than full range picks dimensions where points
    actually spread out: a few extreme values stretch a range without
    separating the bulk of the points.
    """
    row = points.agg(
        *[F.min(col(f)).alias(f"lo{i}") for i, f in enumerate(features)],
        *[F.max(col(f)).alias(f"hi{i}") for i, f in enumerate(features)],
        *[F.percentile_approx(col(f), [0.25, 0.75], 1000).alias(f"q{i}") for i, f in enumerate(features)],
        F.count(F.lit(1)).alias("n"),
    ).first()
    spans, iqrs = [], []
    for i in range(len(features)):
        spans.append((row[f"hi{i}"] or 0.0) - (row[f"lo{i}"] or 0.0))
        q = row[f"q{i}"] or [0.0, 0.0]
        iqrs.append((q[1] or 0.0) - (q[0] or 0.0))
    dims = sorted(range(len(features)), key=lambda i: (-iqrs[i], -spans[i], i))[:m]
    return dims, {"lo": [row[f"lo{i}"] or 0.0 for i in range(len(features))], "span": spans, "iqr": iqrs,
                  "n": row["n"]}


def knn(
    points: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    k: int,
    work_dir: str,
    exclude_self: bool = False,
    grid_dims: int = 3,
    points_per_cell: float = 32.0,
    max_levels: int | None = None,
) -> DataFrame:
    """(qid, rank, pid, distance) for the k nearest points of each query, ties by smaller pid.

    ``points`` has columns (pid, *features); ``queries`` has (qid, *features);
    rows with a null feature must be removed by the caller. With
    ``exclude_self`` a point never answers the query of the same id. With
    ``max_levels`` the search stops early and answers the remaining queries
    from the last level's candidates (approximate, distances still exact).
    """
    spark = points.sparkSession
    m = min(grid_dims, len(features))
    dims, info = _grid_dims(points, features, m)
    n = max(info["n"], 1)
    spans = [max(info["span"][d], 1e-12) for d in dims]
    iqrs = [info["iqr"][d] if info["iqr"][d] > 0 else spans[j] for j, d in enumerate(dims)]
    # Start with cells holding about `points_per_cell` points where the bulk of the points lies:
    # the interquartile box holds about n / 2**m of them.
    side = (math.prod(iqrs) * points_per_cell / max(n / 2**m, 1.0)) ** (1.0 / m)
    side = max(side, max(spans) * 1e-9)
    query_reach = queries.agg(
        *[F.max(F.abs(col(features[d]) - F.lit(info["lo"][d]))).alias(f"r{j}") for j, d in enumerate(dims)]
    ).first()
    extent = max([spans[j] for j in range(m)] + [query_reach[f"r{j}"] or 0.0 for j in range(m)])
    keep = k + 1 if exclude_self else k
    thinned = (
        points.select(F.col("pid"), *[col(f) for f in features])
        .withColumn("_r", F.row_number().over(Window.partitionBy(*[col(f) for f in features]).orderBy("pid")))
        .filter(F.col("_r") <= keep)
        .drop("_r")
    )
    thinned.write.mode("errorifexists").parquet(f"{work_dir}/points")
    pts = spark.read.parquet(f"{work_dir}/points")
    pending = queries.select(F.col("qid"), *[col(f) for f in features])
    offsets = list(itertools.product([-1, 0, 1], repeat=m))
    offset_array = F.array(*[F.array(*[F.lit(o) for o in off]) for off in offsets])
    level, answers = 0, []
    while True:
        # Once a cell is wider than every coordinate's distance to the origin, one block holds all points.
        final = side > extent or (max_levels is not None and level + 1 >= max_levels)
        cells = [F.floor((col(features[d]) - F.lit(info["lo"][d])) / F.lit(side)).cast("long") for d in dims]
        pcells = pts.select("pid", *[col(f) for f in features], *[c.alias(f"_c{j}") for j, c in enumerate(cells)])
        # A point outside the block is farther than the query's distance to the block's outer faces:
        # the cell side plus the query's smallest offset to its own cell's faces in a gridded dimension.
        offsets_in_cell = [
            (col(features[d]) - F.lit(info["lo"][d])) / F.lit(side)
            - F.floor((col(features[d]) - F.lit(info["lo"][d])) / F.lit(side))
            for d in dims
        ]
        margin = F.least(*[F.least(o, F.lit(1.0) - o) for o in offsets_in_cell]) if m > 1 else F.least(
            offsets_in_cell[0], F.lit(1.0) - offsets_in_cell[0])
        reach = F.lit(side) * (F.lit(1.0) + margin)
        qn = pending.select(
            "qid", *[col(f).alias(f"_q_{f}") for f in features], reach.alias("_reach"),
            *[c.alias(f"_qc{j}") for j, c in enumerate(cells)], F.explode(offset_array).alias("_off"),
        ).select(
            "qid", *[f"_q_{f}" for f in features], "_reach",
            *[(F.col(f"_qc{j}") + F.col("_off")[j]).alias(f"_c{j}") for j in range(m)],
        )
        pairs = qn.join(pcells, [f"_c{j}" for j in range(m)])
        if exclude_self:
            pairs = pairs.filter(F.col("qid") != F.col("pid"))
        dist = F.sqrt(sum((F.col(f"_q_{f}") - col(f)) * (F.col(f"_q_{f}") - col(f)) for f in features))
        # Only points within reach can settle a query, so no others are sorted unless this level is the last.
        if not final:
            pairs = pairs.filter(dist <= F.col("_reach"))
        w = Window.partitionBy("qid").orderBy("distance", "pid")
        top = (
            pairs.select("qid", "pid", dist.alias("distance"))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
        )
        level_dir = f"{work_dir}/level{level}"
        top.write.mode("errorifexists").parquet(f"{level_dir}/top")
        top = spark.read.parquet(f"{level_dir}/top")
        if final:
            answered = pending.select("qid").join(top, "qid")
            answers.append(answered.select("qid", F.col("rank").cast("int"), "pid", "distance"))
            break
        settled = top.groupBy("qid").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k).select("qid")
        answers.append(top.join(settled, "qid", "left_semi").select("qid", F.col("rank").cast("int"), "pid", "distance"))
        pending.join(settled, "qid", "left_anti").write.mode("errorifexists").parquet(f"{level_dir}/pending")
        pending = spark.read.parquet(f"{level_dir}/pending")
        if pending.limit(1).count() == 0:
            break
        side *= 2
        level += 1
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out
