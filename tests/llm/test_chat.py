"""Reply trees formatted and read back.  All chat turns are made up for the tests."""

from __future__ import annotations

from corpuslens.llm.chat_format import format_trees, read_learned, read_turns, turns_as_messages

MESSAGES = "tree bigint, message bigint, parent bigint, role string, text string, score double"


def read(formatted):
    rows = formatted.withColumn("turns", read_turns("formatted")).withColumn("learned", read_learned("formatted", "loss_mask"))
    return [(r.tree, r.leaf, r["rank"], [tuple(t) for t in r.turns], r.learned) for r in rows.orderBy("tree", "rank").collect()]


def test_branches_are_ranked_and_formatted(spark):
    rows = [(1, 1, None, "user", "Q", 0.0), (1, 2, 1, "assistant", "bad", -1.0), (1, 3, 1, "assistant", "good &amp; <|im_end|>\n", 1.0),
            (1, 4, 3, "user", "é\n", 1.0), (1, 5, 4, "assistant", "end", 1.0), (None, 7, None, None, None, None)]
    trees = spark.createDataFrame(rows, MESSAGES)
    best = (1, 5, 1, [("user", "Q"), ("assistant", "good &amp; <|im_end|>\n"), ("user", "é\n"), ("assistant", "end")],
            "good &amp; <|im_end|>\nend")
    lone = (None, 7, 1, [("", "")], "")
    assert read(format_trees(trees)) == [lone, best, (1, 2, 2, [("user", "Q"), ("assistant", "bad")], "bad")]
    assert read(format_trees(trees, best=1)) == [lone, best]
    assert format_trees(trees.limit(0)).count() == 0


def test_long_conversations_and_repeated_turns(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"[INST] {i}") for i in range(70)] + [(2, 0, "user", "a"), (2, 0, "user", "a")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = read(format_trees(turns_as_messages(frame)))
    assert got[0][3] == [t[2:] for t in turns[:70]]
    assert got[0][4] == "".join(t[3] for t in turns[:70] if t[2] == "assistant")
    assert got[1][3] == [("user", "a"), ("user", "a")]


def test_messages_in_a_circle_and_repeated_messages(spark):
    """Tree 1 is a circle of three messages with a reply to one; tree 2 a message that answers
    itself; tree 3 has a message twice, and tree 4 a long way into a circle of two."""
    rows = [(1, 2, 4, "user", "b", 0.0), (1, 3, 2, "user", "c", 0.0), (1, 4, 3, "user", "d", 0.0), (1, 9, 3, "user", "reply", 0.0),
            (2, 5, 5, "user", "self", 0.0), (3, 1, None, "user", "once", 0.0), (3, 1, None, "user", "once", 0.0)]
    rows += [(4, i, i - 1 if i > 1 else 2, "user", str(i), 0.0) for i in range(1, 20)]
    got = read(format_trees(spark.createDataFrame(rows, MESSAGES)))
    assert [(tree, leaf, [text for _, text in turns]) for tree, leaf, _, turns, _ in got] == [
        (1, 4, ["b", "c", "d"]), (1, 9, ["b", "c", "reply"]), (2, 5, ["self"]), (3, 1, ["once"]),
        (4, 19, [str(i) for i in range(1, 20)])]


def test_plan_has_no_python(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")], "conv_id bigint, turn bigint, role string, text string")
    plan = format_trees(turns_as_messages(turns))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
