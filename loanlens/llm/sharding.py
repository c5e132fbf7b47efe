"""Put documents into shards by jump consistent hashing of a stable key.

A key's shard follows from the key and the number of shards alone, without a ring table.
When one shard is appended, the rows that move all move into it. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import filled, stored

#: Jumps that every key is given at first; a key needs about ln(shards) of them.
FIRST_JUMPS = 48
#: Parts in which the rows of a shard are numbered.
PARTS = 256


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; the key and the present shard draw each next jump."""
    def jump(at, _):
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["to"]), 33) + 1) / F.lit(float(1 << 31))
        ahead = F.struct(at["to"].alias("shard"), F.floor((at["to"] + 1) / draw).cast("long").alias("to"))
        return F.when(at["to"] < shards, ahead).otherwise(at)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("to"))
    first = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))), start, jump)
    if shards <= FIRST_JUMPS:
        return first["shard"].cast("int")
    every = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)
    return F.when(first["to"] >= shards, first["shard"]).otherwise(every["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot and grown_shard.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard`` is the shard after one more was
    appended. A null text counts as empty. Rows that repeat a doc_id share its shard and have slots of their own.
    """
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(filled(text)) + 8).cast("long").alias("size"),
        F.crc32(filled(text).cast("binary")).alias("text_crc32"), jump_shard(F.col(doc_id), shards).alias("shard"),
        jump_shard(F.col(doc_id), shards + 1).alias("grown_shard"),
    ), "shards")
    parted = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)))
    order = Window.partitionBy("shard").orderBy("_part")
    starts = parted.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_part", (F.sum("_n").over(order) - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size")) - 1
    return parted.join(starts, ["shard", "_part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_start") + place).alias("slot"), "grown_shard")
