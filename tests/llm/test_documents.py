"""Document operators against plain Python over small rows that the tests make up."""

import hashlib
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from loanlens.llm import exact, lines, minhash, mixing, packing, sharding, simhash, toxicity
from loanlens.llm.components import connected_components
from loanlens.llm.tokens import encoding
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size string, shard int, kept boolean"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_texts(n, seed=3):
    """Texts over a few made-up syllables: copies, edits, shared lines, blanks, nulls and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "Ko", "né", "ri", "SU", "ta"]) for _ in range(rng.randint(1, 4)))
    out = [None, None, "", "  \n\t ", "ba", "É Ko", "\n\n", "x " * 20_000]
    while len(out) < n:
        kind = rng.random()
        if kind < 0.15:
            out.append(rng.choice(out))
        elif kind < 0.3 and (old := rng.choice(out)):
            out.append(old + " " + word())
        else:
            rows = [" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
            out.append("\n".join([*rows, rng.choice(["  A shared Footer line ", "a SHARED footer line", "short", ""])]))
    return out


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts(160), start=-5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have the names of columns that the operators return."""
    rows = [(i, t, [None, "b", "a", "B"][i % 4] if i % 3 else "b", "?", None, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(docs, texts, no_docs):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").translate(LOWER)].append(i)
    for words in (1, exact.FILTER_WORDS):  # a filter of one word finds every row a possible repeat
        rows = exact.exact_duplicates(docs, filter_words=words).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = (texts[r.doc_id] or "").translate(LOWER)
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
                max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]), sha(text))
    left = exact.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {max(g) for g in groups.values()}
    assert exact.exact_duplicates(no_docs).count() == 0


def test_duplicate_filter_sends_one_row_per_word_and_task(spark, capsys):
    hashed = spark.range(1000).select(F.sha2(F.col("id").cast("string"), 256).alias("text_sha256"))
    exact._repeats(exact._signed(hashed, 4)).explain()
    before_shuffle = capsys.readouterr().out.split("Exchange")[-1]
    assert "HashAggregate(keys=[_word" in before_shuffle and "partial_bit_or" in before_shuffle


def test_shared_lines(docs, texts, no_docs):
    key = lambda line: line.strip(lines.BLANKS).translate(LOWER)
    held = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    rows = lines.drop_shared_lines(docs).collect()
    assert len(rows) == len(texts) and sum(r.n_dropped for r in rows) > 20
    for r in rows:
        own = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or len(held[key(x)]) < 2 or min(held[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert lines.drop_shared_lines(no_docs).count() == 0


def test_jump_hash_moves_rows_only_into_the_new_shard(spark, docs, texts, no_docs):
    rows = sharding.assign_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 7)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = spark.range(20_000).select(sharding.jump_shard(F.col("id"), 100).alias("a"), sharding.jump_shard(F.col("id"), 101).alias("b"))
    counts = Counter(r.a for r in many.collect())
    assert set(counts) == set(range(100)) and max(counts.values()) < 300
    moved = many.filter("a != b")
    assert moved.filter("b != 100").count() == 0 and 100 < moved.count() < 320
    assert sharding.assign_shards(no_docs, 7).count() == 0


def test_source_mix(docs, texts, no_docs):
    rows = mixing.mix_sources(docs, block_words=4).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and 0 <= r.taken <= 2 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == len(texts) and set(size) == {None, "B", "a", "b"}
    weights, full = {"B": 5, "a": 2, "b": 1, None: 5}, set()
    while True:
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        want = {s: 2 * size[s] if s in full else rest * w / sum(weights[x] for x in weights if x not in full) for s, w in weights.items()}
        over = {s for s in want if s not in full and want[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in size:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 0.02 * want[s] + 8
    assert sorted(mixing.mix_sources(docs.repartition(3), block_words=4).collect()) == sorted(rows)
    assert mixing.mix_sources(no_docs).count() == 0


def test_mix_takes_small_sources_of_short_texts_whole(spark):
    large = spark.range(20_000).selectExpr("id AS doc_id", "'b' AS source", "repeat('word ', 20) AS text")
    small = spark.range(20_000, 20_060).selectExpr("id AS doc_id", "'a' AS source", "repeat('word ', 3 + id % 3) AS text")
    rows = mixing.mix_sources(large.unionByName(small)).filter("doc_id >= 20000").collect()
    assert len(rows) == 60 and all(r.target == 2 * 240 and r.taken >= r.size for r in rows)
    assert 2 * 240 - 16 <= sum(r.taken for r in rows) <= 2 * 240


def test_apportionment_equals_seat_by_seat_allocation(spark):
    rng = random.Random(5)
    for seats in (0, 1, 7, 100, 1003):
        votes = {i: float(rng.choice([0, 1, 3, 500, rng.randint(1, 90)])) for i in range(12)}
        won = Counter()
        for _ in range(seats):
            won[max(votes, key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        rows = mixing.apportion(spark.createDataFrame([(0, i, v, seats) for i, v in votes.items()],
                                                      "g int, i int, votes double, seats long"), ["g"], ["i"]).collect()
        assert {r.i: r.quota for r in rows} == {i: won[i] for i in votes}


def test_taken_text(spark):
    row = spark.createDataFrame([(" a b\tc d ", 4, 9), ("a b c", 3, 2)], "t string, n long, k long")
    assert [r[0] for r in row.select(mixing.taken_text(F.col("t"), F.col("n"), F.col("k"))).collect()] == [
        " a b\tc d \n a b\tc d \n a", "a b"]


def test_near_duplicates(docs, texts, no_docs, monkeypatch):
    def of(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: of(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("bucket", [3, 1000])
def test_links_of_crowded_fingerprints(spark, bucket):
    rng = random.Random(1)
    values = {0, *(sum(1 << b for b in rng.sample(range(63), k)) for k in (1, 2, 3, 4, 5, 6, 9, 20, 21, 22) for _ in range(4))}
    prints = dict(enumerate(sorted(values)))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    links = simhash.near_links(spark.createDataFrame(list(prints.items()), "id long, fingerprint long"), bucket=bucket)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == group


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert len(rows) == 71


def test_fingerprints_estimate_the_share_of_common_shingles(spark):
    words = [f"w{i}" for i in range(3000)]
    pairs = [(" ".join(words[:n]), " ".join(words[k:n + k])) for n, k in ((2000, 100), (1000, 300), (400, 10), (60, 5), (900, 2000))]
    pairs += [("a b", "a  b\n"), ("a b", "a c"), (None, ""), (None, "a")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))).alias("near")).collect()
    runs = lambda t: {tuple((t or "").split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4))}
    for r in rows:
        a, b = runs(r.a), runs(r.b)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.13


def test_hilbert_curve_steps_to_neighbours():
    side = 8
    points = np.array([[x, y, z] for x in range(side) for y in range(side) for z in range(side)])
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(side ** 3))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token(docs, texts, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    ids = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        own.sort(key=lambda r: r.start)
        whole = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert whole == ids.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert all(r.doc_tokens == len(whole) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    assert sum(sum(r.length for r in own) < 64 for own in sequences.values()) <= 8
    assert packing.pack_documents(no_docs).count() == 0


def test_packing_takes_long_runs_of_spaces(spark):
    text = "a" + " " * 1_100_000 + "b"
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert pieces.agg(F.sum("length")).first()[0] == pieces.first().doc_tokens > 1_000_000


def test_vocabulary_gives_the_ids_of_its_own_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    ids = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["", "It's 12%  of\n\n\tall ", "éà ß 中文 😀", "a<|endoftext|>b", "x" * 3000, *filter(None, made_texts(40))]:
        assert encoding().encode(text, allowed_special="all") == ids.encode(text, add_special_tokens=False).ids


def test_toxicity_on_held_out_rows(spark, no_docs):
    # Made-up insults in made-up prose.
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choice(["ba", "ko", "ne", "ri"]) for _ in range(3)) for _ in range(rng.randint(3, 60)))
    rows = [(i, plain() + (rng.choice([" Grumbler ", " you snotwit"]) if i % 4 == 0 else "") + " " + plain(), int(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:280]] + [(9999, 1), (1, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    scored = docs.select("doc_id", toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels), F.col("text")).alias("s"))
    scores = {r.doc_id: r.s for r in scored.collect()}
    assert len(scores) == 402 and scores[1000] == scores[1001] < 0.3
    assert sum((scores[i] >= 0.3) == y for i, _, y in rows[280:]) >= 117
    none = toxicity.fit_toxicity(no_docs, labels)
    assert docs.select(toxicity.toxicity_score(none, F.col("text")).alias("s")).filter("s > 0.01").count() == 0
