"""Operators on documents against brute force, on rows that the tests build."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from corpuslens.llm.contamination import benchmark_copies
from corpuslens.llm.language_id import fit_language_filter, language
from corpuslens.llm.line_duplicates import drop_repeated_lines
from corpuslens.llm import near_duplicates as near_duplicates_module
from corpuslens.llm.near_duplicates import (
    connected_components, frequent_shingles, meeting_places, near_duplicates, rare_shingles)
from corpuslens.llm.repetition import longest_repeats, repetition
from corpuslens.llm.secrets_scan import all_spans, learn_formats, secret_spans
from corpuslens.llm.format_grammar import FormatAutomaton
from corpuslens.session import shared_dir

SCHEMA = "doc_id bigint, text string, row string, lang string"


def frame(spark, texts, lang="xx"):
    return spark.createDataFrame([(i, t, "x", lang) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(n))


def edited(rng, text, n):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n):
        words[i] = "edited"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = prose(rng, 200)
        texts += [base, base.upper(), *(edited(rng, base, k) for k in (1, 2, 3, 3, 4, 8))]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    part = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            lo, hi = sorted((part[a], part[b]))
            part = [lo if p == hi else p for p in part]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), part[i], part[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f", "", None), (4, "a b c d e f", None, ""), (4, "a b c d e f", "", ""), (2, "a b c d e f", "", "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(2, 2, True), (4, 2, False), (4, 2, False)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates(frame(spark, ["x"]).limit(0)).count() == 0


def test_versions_of_one_id_join_their_groups(spark):
    rows = [(3, "a b c d e f"), (5, "a b c d e f"), (5, "t u v w x y z"), (7, "t u v w x y z"), (8, "k l m n o p")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 3), (7, 3), (8, 8)]


def test_components_of_long_chains(spark):
    shared_dir(spark)
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)]
    got = connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()
    assert {r.u: r.v for r in got} == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(2)
    lines = [prose(rng, n) for n in (3, 7, 8, 9, 12, 16, 17, 31, 40)]
    pool = lines + [edited(rng, x, k) for x in lines for k in (1, 1, 2)] + [x + " more" for x in lines] + [x[x.index(" ") + 1:] for x in lines]
    texts = ["\n".join(rng.choices(pool, k=6)) for _ in range(25)] + [None, "", "\n\n", pool[5]]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    seen, want = [], {}
    for i, text in enumerate(texts):
        split = text.split("\n") if text is not None else []
        gone = set()
        for k, line in enumerate(split):
            words = line.split()
            if words:
                if any(words == x or min(len(words), len(x)) >= 8 and near(words, x) for x in seen):
                    gone.add(k)
                seen.append(words)
        want[i] = (None if text is None else "\n".join(x for k, x in enumerate(split) if k not in gone), sorted(gone))
    out = drop_repeated_lines(frame(spark, texts))
    assert out.columns == ["doc_id", "text", "row", "lang", "dropped_lines"]
    assert {r.doc_id: (r.text, r.dropped_lines) for r in out.collect()} == want
    assert drop_repeated_lines(frame(spark, texts).limit(0)).count() == 0


def test_short_lines_are_dropped_only_if_equal(spark):
    line = "Released under the MIT License."
    texts = [f"one\n\n{line}", f"two\n\n{line}\n\n", "Released under the BSD License.\none", f"{line} a b", f"{line} a b c"]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: (texts[0], []), 1: ("two\n\n\n", [2]), 2: ("Released under the BSD License.", [1]),
                   3: (texts[3], []), 4: (texts[4], [])}


def test_benchmark_copies_exact_and_edited(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (20, 40, 60)] + [None, "", "too short"]
    texts = [f"{prose(rng, 300)} {items[0].upper()}. {prose(rng, 100)}", f"{edited(rng, items[1], 5)} {prose(rng, 50)}",
             prose(rng, 400), " ".join(items[2].split()[:8]) + prose(rng, 90), None, "", items[2]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = benchmark_copies(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (6, 2)}
    assert {r.doc_id: r.score for r in got}[0] == 1.0
    assert benchmark_copies(frame(spark, texts), benchmark.limit(0)).count() == 0
    assert benchmark_copies(frame(spark, texts).limit(0), benchmark).count() == 0


def test_longest_repeats_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(100):
        docs = [rng.integers(0, 3, rng.integers(0, 25)).tolist() for _ in range(4)]
        want = []
        for d in docs:
            for i in range(len(d)):
                common = [0]
                for j in (j for j in range(len(d)) if j != i):
                    k = 0
                    while max(i, j) + k < len(d) and d[i + k] == d[j + k]:
                        k += 1
                    common.append(k)
                want.append(max(common))
        ids = np.array(sum(docs, []), np.int64)
        assert longest_repeats(ids, np.repeat(np.arange(4), [len(d) for d in docs])).tolist() == want


def test_repetition_counts(spark):
    passage = "a b c d e f"
    texts = [f"{passage} x\n{passage} y\n#\n#\n \n ", None, "", "é ü"]
    got = {r.doc_id: tuple(r.r) for r in frame(spark, texts).select("doc_id", repetition("text").alias("r")).collect()}
    assert got == {0: (16, 16, 2, 1, 12, 6), 1: (0,) * 6, 2: (0,) * 6, 3: (2, 2, 0, 0, 0, 0)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdeé", "bb": "defghi", "cc": "ghijkü"}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(30))
    rows = [(i, make(lang), "x", lang) for i, lang in enumerate(list(letters) * 40)]
    model = fit_language_filter(spark.createDataFrame(rows + [(None, None, None, "aa"), (None, "x", None, None)], SCHEMA))
    tests = spark.createDataFrame([(i, make(lang), "x", lang) for i, lang in enumerate(list(letters) * 20)]
                                  + [(-1, None, "", "und"), (-2, "", "", "und"), (-3, "12 !", "", "und")], SCHEMA)
    got = tests.select("lang", language("text", model, tests).alias("l")).collect()
    assert all(r.lang == r.l.lang_pred and 0 <= r.l.score <= 1 for r in got)
    nothing = fit_language_filter(tests.limit(0))
    assert {r.l.lang_pred for r in tests.select(language("text", nothing, tests).alias("l")).collect()} == {None, "und"}


# The credentials below are made up for the tests.
def test_known_secrets():
    text = 'é API_KEY: "abcdefghijkl" token=short AKIAABCDEFGHIJKLMN x 0123456789abcdef0 passwd = secret:0123456789abcdef'
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in all_spans(text, {})]
    assert spans == [("assign", 'API_KEY: "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0"),
                     ("hex", "0123456789abcdef")]


def test_learned_format_finds_secrets_without_context(spark):
    rng = random.Random(6)
    key = lambda: "sk-" + "".join(rng.choices("0123456789ABCDEF", k=30))
    texts = [f"so {prose(rng, 5)} token = {key()} and" for _ in range(60)] + [f"plain {key()} here", "a-very-long-word-with-2-digits", None, ""]
    docs = frame(spark, texts)
    got = {r.doc_id: r.s for r in docs.select("doc_id", secret_spans("text", learn_formats(docs)).alias("s")).collect()}
    assert [(s.kind, s.start, s.end) for s in got[60]] == [("format", 6, 39)]
    assert all(len(got[i]) == 1 for i in range(60)) and not got[61] and not got[62] and not got[63]
    assert learn_formats(docs.limit(0)) == {}


def test_unlabelled_secrets_among_long_words(spark):
    """Of credentials without context at least nine in ten are found, and no ordinary word is.

    All credentials are made up for the test."""
    rng = random.Random(12)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=12)) + "-" + "".join(rng.choices("0123456789", k=6))
    word = lambda: "".join(rng.choices(("tion", "er", "st", "an", "Li", "keit", "o"), k=rng.randint(5, 12)))
    labelled = [f"{word()} secret: {key()} {word()}" for _ in range(150)]
    plain = [f"{word()} {key()} {word()}" for _ in range(100)]
    words = [" ".join(word() for _ in range(20)) + " page-2024-of-the-archive" for _ in range(100)]
    docs = frame(spark, labelled + plain + words)
    got = {r.doc_id: [r.text[s.start:s.end] for s in r.s if s.kind == "format"]
           for r in docs.select("doc_id", "text", secret_spans("text", learn_formats(docs)).alias("s")).collect()}
    found = sum(got[i] == [plain[i - 150].split()[1]] for i in range(150, 250))
    assert found >= 90 and sum(map(len, got.values())) == found


def test_very_long_text_is_scanned_to_its_end():
    text = "word " * 400_000 + "token=abcdefghijkl"
    assert [(s["start"], s["end"]) for s in all_spans(text, {})] == [(2_000_000, len(text))]


def test_automaton_merges_states():
    rng = random.Random(7)
    examples = ["".join(rng.choices("0123456789abcdef", k=20)) for _ in range(200)]
    automaton = FormatAutomaton(examples)
    assert automaton.accepts("00ff11aa22bb33cc44dd") and not automaton.accepts("hello-world-1234")


def test_pages_of_one_template_meet_only_if_they_share_more(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "LARGE_BUCKET", 8)
    rng = random.Random(9)
    template = prose(rng, 160)
    # Every page has a similarity of about 0.7 with every other; a few have a near copy.
    texts = [template + " " + prose(rng, 34) for _ in range(60)]
    texts += [edited(rng, t, 1) for t in texts[:12:3]] + [prose(rng, 190)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    pairs = {(a, b) for a, b in combinations(range(len(texts)), 2)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert pairs == {(0, 60), (3, 61), (6, 62), (9, 63)}
    docs = frame(spark, texts)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: i for i in range(len(texts))} | {b: a for a, b in pairs}

    rare = docs.select("doc_id", rare_shingles("text", frequent_shingles(docs), 85).alias("rare")).collect()
    meet = {(x.doc_id, y.doc_id) for x, y in combinations(rare, 2) if set(x.rare) & set(y.rare)}
    assert pairs <= meet and len(meet) < 2 * len(texts)


def test_pages_with_little_of_their_own_do_not_all_meet(spark):
    rng = random.Random(10)
    template = prose(rng, 200)
    # Every page has a similarity of about 0.8 with every other, so their rare shingles aren't all their own.
    texts = [template + " " + prose(rng, 24) for _ in range(40)]
    texts += [edited(rng, t, 1) for t in texts[:12:3]]
    docs = frame(spark, texts).select("doc_id", "text")
    places = meeting_places(docs, frequent_shingles(docs), 85).collect()
    shared, meet = set(), set()
    for x, y in combinations(places, 2):
        if x.bucket == y.bucket and x.doc_id != y.doc_id:
            pair = tuple(sorted((x.doc_id, y.doc_id)))
            shared.add(pair)
            if x.n <= y.most and y.n <= x.most:
                meet.add(pair)
    assert len(shared) > 500
    assert {(0, 40), (3, 41), (6, 42), (9, 43)} <= meet and len(meet) < 20
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: i for i in range(40)} | {40: 0, 41: 3, 42: 6, 43: 9}
