"""Token files: exact round trips over small made-up texts, and the code against plain Python."""

import heapq
import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import tokenfile
from loanlens.llm.tokenfile import HuffmanCode, WordEncoder, code_lengths

SCHEMA = "doc_id long, text string, ids string, start int, part int"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_texts():
    """Made-up texts with odd white space, marks, control strings, digits and one very long word and text."""
    rng = random.Random(6)
    part = lambda: rng.choice(["Ba", "ko", "né", "é", "́", "ﬁ", "中文", "12", "'s", "don't", "end.", "a,;b!", "Q?́", "<|endoftext|>", "😀", "İ", "Σ", "-", "…", "क़"])
    space = lambda: rng.choice([" ", " ", "  ", "\n", "\t", " ", " ", "\x0b", "\x1c", "\x85"])
    out = [None, "", " \n", "a", "a" * 3000, "word " * 30_000, " " * 100_000]
    return out + ["".join(part() + (space() if rng.random() < 0.5 else "") for _ in range(rng.randint(1, 80))) for _ in range(150)]


def test_distinct_words_give_the_ids_of_whole_texts(vocabulary):
    import pyarrow as pa
    texts = made_texts()
    whole, encoder = Tokenizer.from_file(vocabulary), WordEncoder(vocabulary)
    for part in (texts[:9], texts[9:]):
        ids, n = encoder(pa.array(part, pa.string()))
        own = [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])]
        assert own == [whole.encode(t or "", add_special_tokens=False).ids for t in part]


def test_round_trip(spark, vocabulary):
    texts = made_texts()
    rows = [(i * 7 % 200 - 50, t, "?", None, 1) for i, t in enumerate(texts)] + [(3, "again", None, None, None)] * 2 + [(None, "no key", None, None, None)]
    whole = Tokenizer.from_file(vocabulary)
    want = sorted((r[0] is not None, r[0] or 0, whole.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    found = tokenfile.round_trip(spark.createDataFrame(rows, SCHEMA).repartition(5), tempfile.mkdtemp() + "/files").orderBy("start").collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert sorted((r.doc_id is not None, r.doc_id or 0, own) for r, own in zip(found, ids)) == want
    order = [-99 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    assert [r.n_tokens for r in found] == list(map(len, ids))
    assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]


def test_no_documents(spark):
    assert tokenfile.round_trip(spark.createDataFrame([], SCHEMA), tempfile.mkdtemp() + "/files").count() == 0


def test_code_is_as_short_as_huffmans_and_keeps_its_limit():
    rng = np.random.default_rng(2)
    for counts in ([0, 3], [5], [1, 1], rng.integers(0, 50, 300), (1.9 ** np.arange(30)).astype(int), rng.zipf(1.3, 2000).clip(0, 10 ** 9)):
        counts = np.array(counts)
        heap = [int(c) for c in counts if c]
        best = heap[0] if len(heap) == 1 else 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            best += both
            heapq.heappush(heap, both)
        free, tight = code_lengths(counts, 40), code_lengths(counts, 12)
        assert (free * counts).sum() == best and tight.max() <= 12
        assert (2.0 ** -tight[tight > 0].astype(float)).sum() <= 1 and ((tight > 0) == (counts > 0)).all()


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 70_000])
def test_blocks_decode_alone(n):
    counts = np.random.default_rng(3).zipf(1.2, 5000).clip(0, 10 ** 6)
    code = HuffmanCode(code_lengths(counts))
    ids = np.random.default_rng(4).choice(5000, n, p=counts / counts.sum())
    assert (code.decode(*code.encode(ids), n) == ids).all()
