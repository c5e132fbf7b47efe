"""Collocations against plain Python over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import phrases

SCHEMA = "text string, lang string, phrase string, n int, words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows, longest, least, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p for p in f if len(p) > 1 and f[p] >= least}
        inside = defaultdict(int)
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], f[p])
        rows = []
        for p in candidates:
            if 100 * inside[p] >= 80 * f[p]:
                continue
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: rng.choice(["ba", "Ko", "né", "ri", "SU", "ta", "ko", "É", "中文", "x'y", " "])
    set_phrase = ["New York City Hall", "once upon a", "ri SU"]
    out = [(None, "en"), ("", None), (" \t.,\n", "fr"), ("ba", "de"), ("ba " * 3000, "fr"), ("one two three four five, " * 40, None)]
    for _ in range(300):
        text = "".join((rng.choice(set_phrase) if rng.random() < 0.2 else word()) + rng.choice([" ", " ", "\t ", ", ", ".", "\n", ";"]) for _ in range(rng.randint(0, 60)))
        out.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    return out + out[:20]


@pytest.mark.parametrize("shard_bytes,bits", [(2000, 1 << 27), (1 << 20, 1 << 15)])
def test_collocations(spark, rows, shard_bytes, bits):
    docs = spark.createDataFrame([(t, lang, "?", 1, None) for t, lang in rows], SCHEMA).repartition(3)
    found = phrases.collocations(docs, least=5, most=40, shard_bytes=shard_bytes, bitmap_bits=bits)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 4, 5, 40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_extension_finds_the_rows_of_every_phrase():
    rng = np.random.default_rng(1)
    ids = np.concatenate([[0], rng.integers(0, 5, 400), [0]])
    want = Counter(tuple(w) for k in range(1, 6) for i in range(len(ids) - k + 1) if 0 not in (w := ids[i:i + k].tolist()))
    found = {tuple(w): n for p in phrases.count_phrases(ids, 5, np.zeros(6, np.uint64)) for w, n in zip(p.ids.tolist(), p.n.tolist()) if n}
    assert found == want


def test_hashes_depend_on_the_whole_string_only():
    words = pa.array([b"", b"a", b"aa", b"ab", b"ba", b"\x00", b"", b"a", "ß".encode()])
    found = phrases.byte_hashes(words)
    assert len(set(found.tolist())) == len(set(words.to_pylist()))
    assert (found[3:8] == phrases.byte_hashes(words.slice(3, 5))).all()


def test_numbering_equals_sorting():
    values = np.array([7, 3, 3, 9, 0])
    for many in (10, 1000):
        for got, want in zip(phrases.numbered(values, many), np.unique(values, return_inverse=True)):
            assert (got == want).all()
