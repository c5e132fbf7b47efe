"""Near-duplicates by SimHash: link fingerprints that differ in few bits, and group what is linked.

The search follows the general pigeonhole principle. The 64 bits are split into parts, bits
that go together into one part, and part i gets a threshold t_i with sum(t_i + 1) = most_bits + 1.
Two fingerprints within ``most_bits`` then differ in at most t_i bits in some part. Number of
parts and thresholds are those with the lowest estimated cost, found by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.tables import stored

BITS = 64
#: Fingerprints in one bucket that are compared pair by pair; larger buckets are linked through shared neighbours.
BUCKET = 1000
#: A compared pair costs about this share of a row that is shuffled.
PAIR_COST = 0.05
MOST_KEYS = 1000


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, A-Z in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (a signed long) and text_hash of every document."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("fingerprint"),
                       F.xxhash64(text).alias("text_hash"))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each pair of bits, in how many both are set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            rows, both = rows + len(bits), both + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both, rows))],
                                         ["pair", "n"])

    sums = prints.select("fingerprint").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n"))
    flat = np.zeros(BITS * BITS + 1)
    for row in sums.collect():  # 4,097 rows, whatever the input
        flat[row["pair"]] = row["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(both: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal width, correlated bits together."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs((both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    free, out = set(range(BITS)), []
    for i in range(parts):
        width = (BITS + i) // parts
        part = [max(free, key=lambda b: (tie[b, list(free)].max(initial=0), -b))]
        free.discard(part[0])
        while len(part) < width:
            part.append(max(free, key=lambda b: (tie[b, part].sum(), -b)))
            free.discard(part[-1])
        out.append(sorted(part))
    return out


def thresholds(both: np.ndarray, rows: int, parts: list[list[int]], most_bits: int) -> tuple[float, list[int]]:
    """The lowest estimated cost of a search, and each part's threshold in it (-1: the part is not searched)."""
    share = np.diag(both) / max(rows, 1)
    differ = 2 * share * (1 - share)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        near = np.zeros(most_bits + 2)
        near[0] = 1
        for bit in part:
            near[1:] = near[1:] * (1 - differ[bit]) + near[:-1] * differ[bit]
            near[0] *= 1 - differ[bit]
        cost = {-1: 0.0}
        for t in range(min(most_bits, len(part)) + 1):
            keys = sum(comb(len(part), k) for k in range(t + 1))
            if keys <= MOST_KEYS:
                cost[t] = rows * (keys + 1) + PAIR_COST * rows * rows * near[: t + 1].sum()
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, more in cost.items():
                at = used + t + 1
                if at <= most_bits + 1 and (at not in grown or spent + more < grown[at][0]):
                    grown[at] = (spent + more, [*chosen, t])
        best = grown
    return best.get(most_bits + 1, (float("inf"), []))


def search_plan(both: np.ndarray, rows: int, most_bits: int) -> list[tuple[int, list[int]]]:
    """For each searched part: the mask of its bits, and the changes to them that the search tries."""
    options = []
    for n in range(1, most_bits + 2):
        parts = group_bits(both, rows, n)
        cost, chosen = thresholds(both, rows, parts, most_bits)
        options.append((cost, n, parts, chosen))
    _, _, parts, chosen = min(options)
    signed = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).astype(np.int64))
    return [(signed(part), [signed(c) for k in range(t + 1) for c in combinations(part, k)])
            for part, t in zip(parts, chosen) if t >= 0]


def _through_neighbours(prints: DataFrame, most_bits: int) -> DataFrame:
    """Link fingerprints within ``most_bits`` by the bit strings halfway between them, without making pairs.

    Every string within half the distance of a fingerprint is a stop; all that share a stop are linked to the
    smallest id there. For an odd distance one side reaches one bit further, so stops are told apart by side.
    """
    near, far = most_bits // 2, most_bits - most_bits // 2
    signed = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).astype(np.int64))
    ball = lambda r: F.array(*[F.lit(signed(c)).cast("long") for k in range(r + 1) for c in combinations(range(BITS), k)])
    stops = lambda r: prints.select("id", F.explode(F.transform(ball(r), lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("stop"))
    lowest = stops(near).groupBy("stop").agg(F.min("id").alias("b"))
    # Spark takes exploded rows for few, and would send them to every executor without the hint.
    return stops(far).join(lowest.hint("merge"), "stop").filter("id != b").select(F.col("id").alias("a"), "b").distinct()


def near_links(prints: DataFrame, most_bits: int = 4, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``most_bits`` of each other.

    ``prints`` has distinct fingerprints, each with an id. Buckets of up to ``bucket`` fingerprints give every pair
    within the distance; fingerprints of larger ones are linked through what lies between them.
    """
    rows, both = bit_counts(prints)
    plan = search_plan(both, rows, most_bits)
    index = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
        for i, (mask, _) in enumerate(plan)])).alias("k")).select("id", "fingerprint", "k.*")
    probes = None
    for i, (mask, changes) in enumerate(plan):
        tried = prints.select(
            F.col("id").alias("id2"), F.col("fingerprint").alias("fingerprint2"), F.lit(i).alias("part"),
            F.explode(F.array(*[F.lit(c).cast("long") for c in changes])).alias("change")).select(
            "id2", "fingerprint2", "part",
            F.col("fingerprint2").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("change")).alias("value"))
        probes = tried if probes is None else probes.unionByName(tried)
    full = stored(index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > bucket)
                  .select("part", "value"), "full-buckets")
    through = None
    if not full.isEmpty():
        crowd = probes.join(full, ["part", "value"], "left_semi").select(
            F.col("id2").alias("id"), F.col("fingerprint2").alias("fingerprint")).distinct()
        through = _through_neighbours(crowd, most_bits)
        index = index.join(full, ["part", "value"], "left_anti")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))) <= most_bits
    pairs = index.alias("i").join(probes.alias("p").hint("merge"), (F.col("i.part") == F.col("p.part")) & (F.col("i.value") == F.col("p.value"))
                                  & (F.col("id") < F.col("id2")) & close)
    links = pairs.select(F.col("id2").alias("a"), F.col("id").alias("b"))
    return links if through is None else links.unionByName(through)


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (a signed long), component_id, the smallest doc_id reachable, and text_hash.

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits. A null or blank text has
    fingerprint 0, which is linked like any other. Equal fingerprints are searched once.
    """
    prints = stored(fingerprints(docs, shingle, doc_id, text), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-distinct")
    found = connected_components(near_links(distinct, most_bits))
    grouped = stored(distinct.join(found, distinct["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")), "simhash-groups")
    return prints.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest doc_id of their group of near-duplicates.

    Rows are told apart by doc_id and text: of rows that share a doc_id, each goes or stays by its own text.
    """
    gone = near_duplicates(docs, shingle, most_bits, doc_id, text).filter("doc_id != component_id").select(
        F.col("doc_id").alias("_gone"), F.col("text_hash").alias("_gone_text"))
    return docs.join(gone, (docs[doc_id] == gone["_gone"]) & (F.xxhash64(docs[text]) == gone["_gone_text"]), "left_anti")
