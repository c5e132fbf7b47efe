"""The corpus pipeline over a small made-up corpus with toxic texts, copies and near copies."""

import random
import tempfile
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_their_columns(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice(["ba", "ko", "ne", "ri", "su"]) for _ in range(4)) for _ in range(n))
    clean = {i: text(rng.randint(150, 400)) for i in range(120)}
    toxic = {i: text(60) + " you Snotwit grumbler " + text(60) for i in range(200, 240)}
    copies = {i: clean[i - 300].upper() for i in range(300, 310)}
    near = {i: clean[i - 400] + " oh" for i in range(415, 420)}
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in (clean | toxic | copies | near).items()] + [(500, None, None, None, None)]
    folder = tempfile.mkdtemp(dir="/tmp")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0) for i in range(100)] + [(i, 1) for i in range(200, 230)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = tempfile.mkdtemp(dir="/tmp") + "/out"
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "packing":
            assert [f.name for f in docs.schema] == ["doc_id", "text", "lang", "source", "n_chars"]
            assert max(Counter(kept[name]).values()) == 1
    assert set(kept["toxicity"]) == {r[0] for r in rows} - set(toxic)
    assert set(kept["toxicity"]) - set(kept["exact duplicates"]) == set(range(10))
    gone = set(kept["exact duplicates"]) - set(kept["near duplicates"])
    assert gone <= set(near) and len(gone) >= 3
    assert set(kept["packing"]) == set(kept["source mix"]) <= set(kept["near duplicates"])
    assert corpus_pipeline.run(spark, folder).count() > 100


def test_repeated_rows_and_shared_ids_neither_vanish_nor_multiply(spark):
    """Made-up rows: one written three times, two texts under one doc_id, and a column that an operator uses too."""
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(1, words(1), "a", 7), (1, words(1), "a", 7), (1, words(1), "a", 7), (2, words(2), "a", 7), (2, words(3), "a", 7), (3, words(3), "a", 7),
            (None, words(4), "a", 7), (5, None, "a", 7), (6, words(2), "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").withColumn("n_chars", F.length("text").cast("long"))
    want = Counter({(1, words(1)): 3, (3, words(3)): 1, (None, words(4)): 1, (5, None): 1, (6, words(2)): 1})
    folder = tempfile.mkdtemp(dir="/tmp")
    for stage in (corpus_pipeline.remove_exact_duplicates, corpus_pipeline.remove_near_duplicates):
        docs = stage(spark, docs, folder)
        assert Counter((r.doc_id, r.text) for r in docs.collect()) == want
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({1: 3, 3: 1, None: 1, 6: 1}) and mixed.columns == docs.columns


def test_empty_tables(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
