"""Reply trees as training conversations, in Spark's own functions throughout.

A message names its parent; where people or models answered a message more than once,
the tree branches.  Each way from the root to a last reply is a conversation.  They are
found by self-joins that double their reach, ranked within the tree by the mean score
of their messages, and formatted one by one.

    <|im_start|>role
    text<|im_end|>

``&``, ``<`` and ``[`` inside texts and roles are written as ``&amp;``, ``&lt;`` and
``&#91;``, so no text can hold a control string of this or a similar template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import shared_dir

START, END = "<|im_start|>", "<|im_end|>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def turns_as_messages(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> DataFrame:
    """Plain conversations as reply trees without branches: each turn answers the last.

    Rows with equal turn numbers follow each other by role, then text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return (turns.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                         F.col(text).alias("text"))
            .withColumn("message", F.row_number().over(order).cast("long"))
            .select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def branches(messages: DataFrame) -> DataFrame:
    """tree, leaf, message and distance from the leaf, for every message on the way from
    each last reply to its root.

    Every step joins the ways found so far with jumps of twice the reach, so a way of n
    messages takes log2(n) steps.  A message whose parent is missing is a root.  Where
    messages answer each other in a circle, the one with the smallest number is a root.
    """
    shared_dir(messages.sparkSession)
    jumps = (messages.where("parent IS NOT NULL")
             .select("tree", "message", F.col("parent").alias("to"), F.least("message", "parent").alias("least")).checkpoint())
    answered = jumps.select("tree", F.col("to").alias("message")).distinct()
    ways = (messages.select("tree", "message").distinct().join(answered, ["tree", "message"], "left_anti")
            .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("distance")))
    reach, before, n = 1, None, jumps.count()
    while n:
        if n == before and reach >= n:
            # Every step ends some ways unless all that are left lead into circles.  Their
            # jumps end in a circle and have been all the way round it.
            roots = jumps.select("tree", F.col("to").alias("message")).distinct().join(jumps, ["tree", "message"])
            roots = roots.where("message = least").select("tree", "message", F.lit(True).alias("root"))
            cut = messages.join(roots, ["tree", "message"], "left").withColumn("parent", F.when(F.col("root").isNull(), F.col("parent")))
            return branches(cut.drop("root").checkpoint())
        further = (ways.join(jumps, ["tree", "message"])
                   .select("tree", "leaf", F.col("to").alias("message"), (F.col("distance") + reach).alias("distance")))
        ways = ways.union(further).checkpoint()
        onward = jumps.select("tree", F.col("message").alias("to"), F.col("to").alias("end"), F.col("least").alias("further"))
        jumps = (jumps.join(onward, ["tree", "to"])
                 .select("tree", "message", F.col("end").alias("to"), F.least("least", "further").alias("least")).checkpoint())
        reach, before, n = 2 * reach, n, jumps.count()
    return ways


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Every branch of every reply tree as one conversation, or the ``best`` of each tree.

    ``messages`` has tree, message (unique in its tree), parent (null for a root), role,
    text and score.  The result has tree, leaf, rank (1 for the branch of the highest mean
    score, then the smallest leaf), formatted, and loss_mask: start and length, in code
    points, of each assistant text in it.  Null texts, roles and scores count as empty and
    0.  A null tree is a tree like any other.  Of rows that repeat a message, the one that
    sorts first by parent, role, text and score counts.
    """
    rows = messages.select(F.struct("tree").alias("tree"), "message", "parent", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    rows = (rows.groupBy("tree", "message").agg(F.min(F.struct("parent", "role", "text", "score")).alias("first"))
            .select("tree", "message", "first.*"))
    ways = branches(rows.select("tree", "message", "parent")).join(rows.drop("parent"), ["tree", "message"])
    # The role ends its line, so it has none itself.
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(" "))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turns = ways.select("tree", "leaf", "distance", "score", (F.col("role") == "assistant").alias("learned"),
                        F.length(head).alias("before"), F.length(escape(F.col("text"))).alias("size"),
                        F.concat(head, escape(F.col("text")), F.lit(END)).alias("piece"))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(so_far), F.lit(0)) + F.col("before"))
    pieces = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "piece")))
    mask = F.collect_list(F.when(F.col("learned"), F.struct("start", F.col("size").cast("long").alias("length"))))
    whole = (turns.groupBy("tree", "leaf")
             .agg(F.array_join(F.transform(pieces, lambda x: x["piece"]), "").alias("formatted"),
                  F.sort_array(mask).alias("loss_mask"), F.avg("score").alias("mean")))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))
    whole = whole.withColumn("rank", rank).select("tree.tree", "leaf", "rank", "formatted", "loss_mask")
    return whole if best is None else whole.where(F.col("rank") <= best)


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda x: x != "")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(START) + 1))
        return F.struct(unescape(F.substring_index(body, "\n", 1)).alias("role"),
                        unescape(F.substr(body, F.locate("\n", body) + 1)).alias("text"))

    return F.transform(parts, turn)


def read_learned(formatted: str, loss_mask: str) -> Column:
    """All text under the loss mask, end to end."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(
        F.substr(F.col(formatted), (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")
