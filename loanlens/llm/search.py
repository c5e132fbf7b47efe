"""Rank all documents for search items by the terms they share.

The corpus is indexed by term: each slice of up to 16,384 documents has one posting list per term that
some item asks for. Terms belong to owners, rare terms to the first and the most common ones to the last.
Bundles of items pass from owner to owner. A bundle carries, for each slice, the documents found so far
with their scores; the owner adds what its posting lists contribute, in whole numbers. A document that
can no longer reach the best ones of its slice, whatever the later owners add, is not carried on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import filled, lower_ascii, stored
from loanlens.llm.words import bitmap, byte_class, in_bitmap, split_words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
OUTSIDE = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
SLICE_DOCS = 1 << 14
#: Words held for a slice before it ends early.
SLICE_WORDS = 1 << 23
#: Items that travel together.
BUNDLE = 128
#: An owner's terms stand in up to this share of the documents; the last owner has all others.
OWNERS = (1 / 64, 1 / 8)
BITMAP_BITS = 1 << 23
NO_ID = -(1 << 63)


def posting_lists(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The posting lists of ``terms`` (column term), slice by slice.

    A row has slice, term, docs (32-bit places in the slice), counts (32-bit), n_docs, n_terms and most, the largest
    count. One row per slice has a null term: there docs are the 64-bit doc_ids and counts all terms of each
    document, n_docs counts the documents that have terms, and n_terms their terms. Some other terms may have lists too.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(terms.select(F.xxhash64("term").alias("h")), "h", BITMAP_BITS))
    names = ["slice", "term", "docs", "counts", "n_docs", "n_terms", "most"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, found, known = [], [], [], {}

        def closed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            term, doc = np.divmod(keys, SLICE_DOCS)
            first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))[:len(keys)]
            lists = lambda values: [x.astype("<i4").tobytes() for x in np.split(values, first[1:])] if len(first) else []
            size, terms = np.concatenate(sizes), list(known)
            n_docs = np.diff(np.append(first, len(keys)))
            most = np.maximum.reduceat(n, first) if len(first) else n
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(len(first) + 1, number)), pa.array([None, *(terms[t].decode("utf-8", "replace") for t in term[first])], pa.string()),
                pa.array([np.concatenate(ids).astype("<i8").tobytes(), *lists(doc)]), pa.array([size.astype("<i4").tobytes(), *lists(n)]),
                pa.array(np.append(np.count_nonzero(size), n_docs)), pa.array(np.append(size.sum(), np.zeros(len(first), np.int64))),
                pa.array(np.append(0, most))], names)

        held = words_held = 0
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                words = split_words(part.column("text"), OUTSIDE)
                own = words.dictionary.to_pylist()
                hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in own), np.uint64, len(own)).view(np.int64)
                place = np.full(len(own), -1, np.int64)
                for j in np.flatnonzero(in_bitmap(wanted.value, hashes)):
                    place[j] = known.setdefault(own[j], len(known))
                term = place[words.codes]
                found.append((term * SLICE_DOCS + words.text + held)[term >= 0])
                ids.append(part.column("doc_id").fill_null(NO_ID).to_numpy())
                sizes.append(np.bincount(words.text, minlength=len(part)))
                held, words_held = held + len(part), words_held + len(found[-1])
                if held + 1024 > SLICE_DOCS or words_held > SLICE_WORDS:
                    yield closed()
                    number, held, words_held = number + 1, 0, 0
                    ids, sizes, found, known = [], [], [], {}
        if held:
            yield closed()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), filled(text).alias("text")).mapInArrow(
        index, "slice long, term string, docs binary, counts binary, n_docs long, n_terms long, most long")


def _scores(carried: pa.Table, owned: pa.Table, n_docs: int, n_terms: int) -> tuple[dict, dict, np.ndarray, dict]:
    """Each item's scores in a slice after an owner's lists; what later owners can add; the doc_ids; the slice's row."""
    scores, rest, head, ids, length = {}, {}, {}, np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = carried.to_pylist()
    for row in rows:
        if row["is_slice"]:
            head, ids, length = row, np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["scores"], "<i4").astype(np.int64)
    for row in rows:
        if not row["is_slice"]:
            scores[row["item_id"]] = own = np.zeros(len(ids), np.int64)
            own[np.frombuffer(row["docs"], "<i4")] = np.frombuffer(row["scores"], "<i8")
    weighed = 10 + 90 * length * n_docs // max(n_terms, 1)
    for row in owned.to_pylist():
        docs, n = np.frombuffer(row["docs"], "<i4"), np.frombuffer(row["counts"], "<i4").astype(np.int64)
        gain = row["weight"] * (10 ** 9 * n // (1000 * n + 8 * weighed[docs]))
        for item in row["items"]:
            if item["item_id"] not in scores:
                scores[item["item_id"]] = np.zeros(len(ids), np.int64)
            scores[item["item_id"]][docs] += gain
            rest[item["item_id"]] = item["rest"]
    return scores, rest, ids, head


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` best documents for each item: item_id, rank, doc_id and score.

    Terms are runs of letters and digits, A-Z as a-z, and count once for an item. A term that stands in df of N
    documents weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document with tf of them and n of all L terms gets
    w * (10^9 tf div (1000 tf + 8 (10 + 90 n N div L))) for it. Equal scores go by doc_id, null first. Rows that share
    an item_id are one item; rows that share a doc_id are ranked one by one. A null text has no terms.
    """
    kind = items.schema[item_id].dataType.simpleString()
    asked = stored(items.select(F.col(item_id).alias("item_id"), F.explode(F.regexp_extract_all(
        lower_ascii(F.col(item_text)), F.lit(f"({TERM})"), F.lit(1))).alias("term")).distinct(), "search-terms")
    index = stored(posting_lists(docs, asked, doc_id, text), "search-index")
    total = index.filter(F.col("term").isNull()).agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total["docs"] or 0, total["terms"] or 0

    bundles = max(1, math.ceil(asked.agg(F.count_distinct(F.coalesce(F.col("item_id").cast("string"), F.lit("")))).first()[0] / BUNDLE))
    found = index.filter(F.col("term").isNotNull()).groupBy("term").agg(F.sum("n_docs").alias("df"), F.max("most").alias("most"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(n_docs)) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS)
    gain = F.col("weight") * F.expr("1000000000 * most DIV (1000 * most + 80)")
    later = Window.partitionBy("item_id").orderBy(F.col("owner").desc()).rangeBetween(Window.unboundedPreceding, -1)
    wanted = stored(
        asked.join(found, "term").withColumns({"weight": weight, "owner": owner}).withColumn("gain", gain)
        .withColumn("rest", F.coalesce(F.sum("gain").over(later), F.lit(0)))
        .withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)))
        .groupBy("owner", "bundle", "term", "weight").agg(F.collect_list(F.struct("item_id", "rest")).alias("items")), "search-items")

    def add(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
        scores, rest, _, head = _scores(carried, owned, n_docs, n_terms)
        rows = [head]
        for item, own in scores.items():
            at = np.flatnonzero(own)
            if len(at) > most:
                at = at[own[at] + rest.get(item, math.inf) >= np.partition(own[at], -most)[-most]]
            rows.append({"slice": head["slice"], "bundle": head["bundle"], "is_slice": False, "item_id": item,
                         "docs": at.astype("<i4").tobytes(), "scores": own[at].astype("<i8").tobytes()})
        return pa.Table.from_pylist(rows, carried.schema)

    def best(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
        scores, _, ids, _ = _scores(carried, owned, n_docs, n_terms)
        out = [carried.select(["item_id"]).slice(0, 0).append_column("doc_id", pa.array([], pa.int64())).append_column("score", pa.array([], pa.int64()))]
        for item, own in scores.items():
            at = np.flatnonzero(own)
            if len(at) > most:
                at = at[own[at] >= np.partition(own[at], -most)[-most]]
            at = at[np.lexsort((ids[at], -own[at]))][:most]
            out.append(pa.table([pa.array([item] * len(at), out[0].schema.field("item_id").type), pa.array(ids[at]), pa.array(own[at])], schema=out[0].schema))
        return pa.concat_tables(out)

    bundle_rows = f"slice long, bundle long, is_slice boolean, item_id {kind}, docs binary, scores binary"
    # Named anew, so that Spark can tell these columns from those of the posting lists.
    carried = index.filter(F.col("term").isNull()).select(
        F.col("slice").alias("slice"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle"), F.lit(True).alias("is_slice"),
        F.lit(None).cast(kind).alias("item_id"), F.col("docs").alias("docs"), F.col("counts").alias("scores"))
    for number in range(len(OWNERS) + 1):
        lists = index.join(wanted.filter(F.col("owner") == number), "term").select("slice", "bundle", "weight", "items", "docs", "counts")
        visit = carried.groupBy("slice", "bundle").cogroup(lists.groupBy("slice", "bundle"))
        if number < len(OWNERS):
            carried = stored(visit.applyInArrow(add, bundle_rows), "search-bundles")
    found = visit.applyInArrow(best, f"item_id {kind}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= most).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
