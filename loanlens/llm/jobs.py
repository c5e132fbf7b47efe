"""Jobs over a data folder: each applies one operator to its whole table.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import run_folder, table_path
from loanlens.llm import exact, lines, mixing, packing, phrases, search, sharding, simhash, tokenfile, toxicity, urls

SHARDS = 24
TOXIC_FROM = 0.3
#: verdict, host and path of each rule for page URLs.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def held_out(doc_id: F.Column) -> F.Column:
    """Marks the quarter of documents whose labels are kept for judging the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, by its doc_id and the number of shards alone."""
    shards = sharding.assign_shards(read(spark, data_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id that it is linked to."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays."""
    kept = lines.drop_shared_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learnt from the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity.toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return urls.judge_urls(read(spark, data_dir, "pages"), rules)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with its text stays."""
    return exact.exact_duplicates(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in compressed files, read back from them."""
    files = run_folder(spark, "llm-token-files")
    read_back = tokenfile.round_trip(read(spark, data_dir, "documents"), files)
    return read_back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that occur together most often for their parts."""
    return phrases.collocations(read(spark, data_dir, "documents"))
