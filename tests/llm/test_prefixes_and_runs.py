"""Openings of conversations, periodic runs and URL rules against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslens.llm import periodic_runs, prefix_trie, url_filter

TURNS = "conv_id bigint, turns array<struct<role: string, text: string>>, n_convs int"


def trie_by_hand(conversations):
    """(conv_id, depth, parent, members, children, leaves, saved words, ends) of each node."""
    members = {}
    for conv, turns in conversations:
        path = [(r or "", t or "") for r, t in turns or []]
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append((conv, len(path) == d))
    out = []
    for node, found in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        out.append((min(c for c, _ in found), len(node), parent, len(found), len(children), len(leaves), saved,
                    tuple(sorted(c for c, end in found if end))))
    return sorted(out, key=repr)


def trie_rows(frame):
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                    tuple(r.ends)) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("batch", [3, 10_000])
def test_trie_equals_plain_python(spark, batch):
    """With three conversations in a block, most nodes are merged from several blocks."""
    rng = random.Random(batch)
    # Made-up turns: few different ones, so that openings are shared.
    said = [("user", "a b"), ("assistant", "c"), ("user", ""), (None, None), ("user", "d\te\nf")]
    rows = [(i, [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 5]))]) for i in range(80)]
    rows += [(100 + i, [said[0], said[1]]) for i in range(25)] + [(200, None), (-5, [said[0]] * 60), (7, [said[1]])]
    # A column of the table may be named like one of the result.
    table = spark.createDataFrame([(c, t, 1) for c, t in rows] + [(None, [said[0]], 1)], TURNS).repartition(5)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(batch))
    try:
        assert trie_rows(prefix_trie.prefix_trie(table)) == trie_by_hand(rows)
    finally:
        spark.conf.set(setting, before)


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_closing_parentheses():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3000):
        word, depth, opens = [], 0, 0
        while opens < size or depth:
            up = opens < size and (depth == 0 or rng.random() < 0.55)
            word.append(up)
            depth, opens = depth + (1 if up else -1), opens + up
        stack, close = [], {}
        for i, up in enumerate(word):
            if up:
                stack.append(i)
            else:
                close[stack.pop()] = i
        at = np.flatnonzero(word)
        assert prefix_trie.Excess(at, len(word)).close(at).tolist() == [close[i] for i in at]


def runs_by_hand(words):
    n, out = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(24, 3 * q) and not any(
                    words[i:i + length - p] == words[i + p:i + length] for p in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed_by_hand(words):
    dropped = {i for s, length, q in runs_by_hand(words) for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "ä " * 24, "ä " * 23, "x\ty\n" * 12 + "x", "a b " * 9 + "c " * 30]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([30, 90, 200]):
            words += [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 12))] * rng.choice([1, 2, 5, 9])
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n\n", "\t"]).join(words))
    # One very long text: a passage of 400 words that repeats until the end.
    texts.append(" ".join(f"w{i if i < 1000 else i % 400}" for i in range(30_000)))
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    got = {r.id: r.r for r in table.select("id", periodic_runs.periodic_runs("text").alias("r")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert [tuple(r) for r in got[i].runs] == runs_by_hand(words), text
        assert got[i].text == collapsed_by_hand(words)
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(1000, 29_000, 400)]
    assert len(got[len(texts) - 1].text.split()) == 1400


RULES = (url_filter.Rule("allow", "org/"), url_filter.Rule("block", "a.org/x"), url_filter.Rule("block", "net/de/"))


def test_rules_and_parts_of_urls(spark):
    cases = {  # url: host, path, rule
        None: ("", "", None), "": ("", "", None), "a.org/x": ("", "", None), "http://": ("", "", None),
        "HTTPS://WWW.A.Org/X?q#f": ("www.a.org", "/X", "org/"), "http://a.org/xy": ("a.org", "/xy", "a.org/x"),
        "http://ba.org/xy": ("ba.org", "/xy", "org/"), "http://org/": ("org", "/", "org/"),
        "http://b.net?/de/": ("b.net", "", None), "x://b.net/de/#/x": ("b.net", "/de/", "net/de/"),
        "http://a.org": ("a.org", "", None), "http://ÄB.net/de/://c.org/x": ("Äb.net", "/de/://c.org/x", "net/de/"),
        "http://b.com/" + "x" * 100_000: ("b.com", "/" + "x" * 100_000, None)}
    pages = spark.createDataFrame([(i, url, "other") for i, url in enumerate(cases)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, RULES, None).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows} == dict(enumerate(cases.values()))
    assert all(r.verdict == ("block" if r.rule in ("a.org/x", "net/de/") else "allow") for r in rows)


def test_model_judges_hosts_and_paths_it_has_not_seen(spark):
    """Made-up URLs: advertising and tracking paths are blocked, articles are not."""
    rng = random.Random(11)

    def url(blocked):
        name = "".join(rng.choice("abcdefghij") for _ in range(8))
        path = rng.choice(["ads/banner", "track/pixel", "click/adserver"] if blocked else ["news/article", "wiki/page", "blog/post"])
        return f"{rng.choice(['www', 'm'])}.{name}.com", f"/{path}/{rng.randrange(10 ** 6)}", blocked

    table = spark.createDataFrame([url(i % 3 == 0) for i in range(900)], "host string, path string, blocked boolean")
    model = url_filter.fit_url_model(table.limit(600).union(spark.createDataFrame([(None, "/", True)], table.schema)))
    unseen = spark.createDataFrame([url(i % 2 == 0) for i in range(400)], table.schema)
    pages = unseen.select(F.concat(F.lit("http://"), "host", "path").alias("url"), F.col("blocked").alias("page_id"))
    right = url_filter.judge_urls(pages, (), model).where(F.col("page_id") == (F.col("verdict") == "block")).count()
    assert right >= 0.98 * 400
    assert url_filter.fit_url_model(table.limit(0)) is None
