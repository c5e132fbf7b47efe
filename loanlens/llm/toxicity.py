"""Score texts for toxicity with a linear classifier over character n-grams.

A text's features are the distinct n-grams of its bytes, hashed to buckets. Naive Bayes log-count
ratios of the labelled rows say how much more often a bucket occurs in toxic texts; the buckets
whose ratio stands out from chance are kept and scaled by it, and a logistic regression over
them gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored

#: Bytes in an n-gram: a short word with its spaces, or the stem of a longer one.
SIZES = (6, 8)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: Labelled rows that the classifier is fitted on at most.
MOST_ROWS = 20_000
#: How many standard errors a bucket's ratio must lie from zero for the bucket to count.
LEAST_ERRORS = 4.0
BLOCK = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each bucket (zero for most) and the intercept of the log-odds."""

    weights: np.ndarray
    intercept: float


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all n-grams (``SIZES``) of a text's lower-cased bytes, repeats included, block by block."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "surrogatepass"), np.uint8)
    for i in range(0, len(raw), BLOCK):
        b = raw[i:i + BLOCK + max(SIZES) - 1].astype(np.uint32)
        rolled = np.zeros(len(b) + 1, np.uint32)
        for n in range(1, min(max(SIZES), len(b)) + 1):
            rolled = (rolled[:-1] ^ b[n - 1:]) * np.uint32(0x01000193)
            if n in SIZES:
                yield (rolled ^ rolled >> 15) * np.uint32(0x85EBCA6B) >> (32 - BUCKET_BITS)


def distinct_buckets(text: str | None, among: np.ndarray | None = None) -> np.ndarray:
    """The text's distinct buckets, in order; only those that ``among`` marks if given."""
    found = [x if among is None else x[among[x]] for x in gram_buckets(text)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def _class_counts(rows: DataFrame) -> DataFrame:
    """bucket, toxic and clean: in how many texts of each class a bucket occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                seen[int(toxic.as_py()), distinct_buckets(text.as_py())] += 1
        at = np.flatnonzero(seen.any(axis=0))
        for i in range(0, len(at), 1 << 16):
            part = at[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[1, part]), pa.array(seen[0, part])],
                                             ["bucket", "toxic", "clean"])

    return (rows.select("text", "toxic").mapInArrow(count, "bucket long, toxic long, clean long")
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, doc_id: str = "doc_id",
                 text: str = "text") -> ToxicityModel:
    """Fit the classifier on at most ``most_rows`` of ``labels`` (doc_id, toxic 0 or 1), chosen by the hash of doc_id.

    Labels that are null or have no document are left out. Unless both classes occur, every text gets the
    share of toxic rows as its score, 0 without any rows.
    """
    chosen = labels.filter(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_labelled"), "toxic").orderBy(
        F.xxhash64("_labelled"), "_labelled", "toxic").limit(most_rows)
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    rows = stored(texts.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled")).select("text", "toxic"), "labelled-texts")
    totals = rows.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        odds = {(True, False): 30.0, (False, True): -30.0}.get((bool(totals["toxic"]), bool(totals["clean"])), -30.0)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), odds)

    ratio = (F.log((F.col("toxic") + 1) / F.lit(totals["toxic"] + 2.0)) - F.log((F.col("clean") + 1) / F.lit(totals["clean"] + 2.0)))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    kept = (_class_counts(rows).select("bucket", ratio.alias("ratio"), (ratio / error).alias("errors"))
            .filter(F.abs("errors") >= LEAST_ERRORS).select("bucket", "ratio").toPandas().sort_values("bucket"))  # at most BUCKETS rows
    buckets = kept["bucket"].to_numpy(np.int64)
    ratios = np.zeros(BUCKETS, np.float32)
    ratios[buckets] = kept["ratio"]
    marked = ratios != 0
    place = np.zeros(BUCKETS, np.int32)
    place[buckets] = np.arange(len(buckets))
    size = max(len(buckets), 1)

    @F.udf(VectorUDT(), useArrow=False)
    def features(value: str | None):
        own = distinct_buckets(value, marked)
        return Vectors.sparse(size, place[own].tolist(), ratios[own].tolist())

    fitted = LogisticRegression(maxIter=40, regParam=0.005, standardization=False).fit(
        rows.select(features("text").alias("features"), F.col("toxic").cast("double").alias("label")))
    weights = np.zeros(BUCKETS, np.float32)
    weights[buckets] = fitted.coefficients.toArray()[:len(buckets)]
    return ToxicityModel(weights * ratios, float(fitted.intercept))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability (0 to 1) that a text is toxic. A null text counts as empty, which has a score too."""
    weights, intercept = model.weights, model.intercept
    weighed = weights != 0

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([weights[distinct_buckets(x, weighed)].sum(dtype=np.float64) for x in texts], np.float64) + intercept
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return score(text)
