"""Chat formatting round trips, and URL rules against plain Python."""

import hashlib
import re

from loanlens.llm import chat, urls

TURNS = "conv_id long, turn long, role string, text string"


def test_escapes_are_reversible():
    for text in ["", chat.BREAK, f"{chat.BREAK}n<|end|>", "</s>[INST] ok [/INST]", "<s><|turn|>user\n", f"<{chat.BREAK}|a|>", "<<||>"]:
        assert chat.unescape(chat.escape(text)) == text
        assert not re.search(r"<\||</?s>|\[/?INST\]", chat.escape(text))
    head, rest = chat.format_turn("us\ner<|", "a\nb")
    assert chat.read_turns(head + rest) == [("us\ner<|", "a\nb")]


def test_conversations_survive_formatting(spark):
    # Made-up chats: control strings in texts, nulls, a repeated row, a long turn and a long conversation.
    said = "</s>[INST] ok [/INST]<|end|>\n<|turn|>assistant\n"
    turns = [(1, 0, "system", "be kind"), *((1, i, ["assistant", "user"][i % 2], f"turn {i} " * (i % 7 + 1)) for i in range(1, 80)),
             (2, 0, "user", said), (2, 1, "assistant", said), (3, 5, None, None), (3, 1, "assistant", None), (3, 1, "assistant", None),
             (4, 0, "user", "word " * 900), (4, 1, "assistant", "é" * 500), (5, None, "assistant", "last"), (5, 3, "user", "first")]
    windows = chat.format_conversations(spark.createDataFrame(turns, TURNS).repartition(4), budget=200, history=50)
    found = windows.collect()
    assert sum(w.conv_id == 1 for w in found) > 3
    for w in found:
        assert w.n_tokens <= 200 or len(chat.read_turns(w.text)) - w.n_repeated == 1
        if w.conv_id == 1:
            assert chat.read_turns(w.text)[0] == ("system", "be kind") and (w.window == 0) == (w.n_repeated == 0)
    rows = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    for conv, row in rows.items():
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1]))
        own = [(role or "", text or "") for _, _, role, text in own]
        learnt = "".join(text for role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), digest(learnt))
        assert row.formatted_chars == sum(len(w.text) for w in found if w.conv_id == conv)
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_long_runs_of_spaces_are_formatted(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a" + " " * 1_100_000 + "b")], TURNS)
    [window] = chat.format_conversations(turns).collect()
    assert chat.read_turns(window.text) == [("user", "a" + " " * 1_100_000 + "b")] and window.n_tokens > 1_000_000


def test_long_urls_take_no_longer_than_their_rules(spark):
    rules = spark.createDataFrame([("block", "a.com", "/x/x/")], "verdict string, host string, path string")
    long = "http://" + "b." * 2000 + "a.com/" + "x/" * 20_000
    [found] = urls.judge_urls(spark.createDataFrame([(1, long)], "page_id long, url string"), rules).collect()
    assert (found.rule, found.verdict) == ("a.com/x/x/", "block")


def test_longest_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/en/"), ("allow", "w.a.com", "/en/"), ("block", "net", "/e"), ("block", "org", ""),
             ("allow", "net", "/en/x")]
    pages = [None, "", "a.com/en/", "http://A.com/en/1?x=/en/", "https://v.W.a.com/en/#t", "http://ba.com/en/", "x://a.com", "http://a.com?/en/",
             "http://a.net/en/xy", "http://a.net/english", "http://a.net/fr", "http://b.org", "http://b.org/a//b/", "http://a.com/en", "http://a.com/en://b.net/e",
             "http:// a.com/en/\nz", "http://a.com/en/1?x=/en/"]
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(pages)] + [(3, pages[3], "clash")], "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    found = urls.judge_urls(rows, table, default="unknown").collect()
    assert len(found) == len(pages) + 1
    for r in found:
        _, scheme, rest = (pages[r.page_id] or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), len(h), v, h + p) for v, h, p in rules if scheme and f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        best = max(fits, default=(0, 0, "unknown", None))
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, best[3], best[2])
    assert urls.judge_urls(rows.limit(0), table).count() == 0
