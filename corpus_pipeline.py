"""Turn a document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table, which is written as Parquet and read again as the
next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm import exact, jobs, mixing, packing, simhash, toxicity
from loanlens.llm.tables import count_words, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects. A null text is scored as an empty one; equal rows fare alike."""
    labels = jobs.read(spark, data_dir, "labels").filter(~jobs.held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels)
    return docs.filter(toxicity.toxicity_score(model, F.col("text")) < jobs.TOXIC_FROM)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id.

    Null counts as empty. Rows that repeat that doc_id and text all stay, and so do rows without a doc_id.
    """
    return exact.drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes are linked: the one with the smallest doc_id, as often as it is repeated."""
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words of each source up to its target: texts as often as the mix repeats them, one row per document.

    Documents without words go, since the mix takes none of them. Rows that share a doc_id are told apart by size and number.
    """
    number = F.row_number().over(Window.partitionBy("_id").orderBy("_size"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id")
    taken = mixing.mix_sources(docs).select(key, F.col("size").alias("_size"), F.col("taken").alias("_taken")).withColumn("_number", number)
    own = docs.select("*", key, count_words(F.col("text")).alias("_words")).withColumn("_number", F.row_number().over(
        Window.partitionBy("_id").orderBy("_words")))
    text = mixing.taken_text(F.col("text"), F.col("_words"), F.col("_taken"))
    return own.join(taken.filter("_taken > 0"), ["_id", "_number"]).withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 1,024, similar documents next to each other. Repeated rows are packed one by one."""
    pieces = packing.pack_documents(docs)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
