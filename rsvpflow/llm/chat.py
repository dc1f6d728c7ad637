"""Format reply trees as training conversations.

Messages name the message they reply to.  Each path from a first message to a
last reply becomes one conversation; paths of a tree are ranked by the summed
score of their messages.  Built-in functions only.

A conversation is text such as ``### user: Hi </turn>``.  Where a message holds
these control strings itself, one of their characters is written as an entity,
which ``plain_text`` undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.storage import stored

TURN_START, TURN_END = "### ", " </turn>\n"
_CONTROL = "lt;/turn>|num;## "


def escaped_text(text: Column) -> Column:
    """Text that holds no control string."""
    kept = F.regexp_replace(text, f"&(?=(?:amp;)*+(?:{_CONTROL}))", "&amp;")
    return F.replace(F.replace(kept, F.lit("</turn>"), F.lit("&lt;/turn>")), F.lit("### "), F.lit("&num;## "))


def plain_text(text: Column) -> Column:
    """The text that ``escaped_text`` was given."""
    plain = F.replace(F.replace(text, F.lit("&num;## "), F.lit("### ")), F.lit("&lt;/turn>"), F.lit("</turn>"))
    return F.regexp_replace(plain, f"&amp;(?=(?:amp;)*+(?:{_CONTROL}))", "&")


def _escaped_role(role: Column) -> Column:
    for char, name in (("&", "amp"), (":", "colon"), ("<", "lt"), ("#", "num")):
        role = F.replace(role, F.lit(char), F.lit(f"&{name};"))
    return role


def _plain_role(role: Column) -> Column:
    for char, name in (("#", "num"), ("<", "lt"), (":", "colon"), ("&", "amp")):
        role = F.replace(role, F.lit(f"&{name};"), F.lit(char))
    return role


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a message without a parent to one without replies.

    ``messages`` has ``tree``, ``message`` and ``parent``.  Returns ``tree``,
    ``leaf``, ``message`` and ``above`` (steps from the leaf up).  Self-joins
    double the distance that one step climbs, so a chain of n replies takes
    about log2(n) rounds.  Messages whose parents form a circle are on no path.
    """
    nodes = messages.select("tree", "message", "parent")
    replied = nodes.where("parent is not null").select("tree", F.col("parent").alias("message")).distinct()
    paths = nodes.join(replied, ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above"))
    climb = stored(nodes.where("parent is not null"), "climb")
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest and not climb.isEmpty():
        # every path so far reaches step - 1 messages up; the same again from there on
        higher = paths.join(climb, ["tree", "message"]).select(
            "tree", "leaf", F.col("parent").alias("message"), (F.col("above") + step).alias("above"))
        paths = stored(paths.union(higher), "paths")
        further = climb.select("tree", F.col("message").alias("parent"), F.col("parent").alias("top"))
        climb = stored(climb.join(further, ["tree", "parent"]).select("tree", "message", F.col("top").alias("parent")),
                       "climb")
        step *= 2
    return paths


def format_conversations(messages: DataFrame) -> DataFrame:
    """One formatted conversation per path of each reply tree.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``.  Returns ``tree``, ``branch`` (1 for the
    best score; ties by leaf), ``conversation`` and ``loss`` (positions of the
    assistant's texts in it, as ``(start, end)`` in code points).  Null roles,
    texts and scores count as empty and 0.
    """
    turns = messages.select(
        "tree", "message", F.coalesce("score", F.lit(0.0)).alias("score"), F.col("role"),
        F.concat(F.lit(TURN_START), _escaped_role(F.coalesce("role", F.lit(""))), F.lit(": ")).alias("head"),
        escaped_text(F.coalesce("text", F.lit(""))).alias("body"))
    path = Window.partitionBy("tree", "leaf").orderBy(F.col("above").desc())
    size = F.length("head") + F.length("body") + len(TURN_END)
    placed = (reply_paths(messages).join(turns, ["tree", "message"])
              .withColumn("begin", F.sum(size).over(path) - size + F.length("head")))
    texts = placed.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("begin", "role", "head", "body"))).alias("turns"),
        F.sum("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf"))
    return texts.select(
        "tree", rank.alias("branch"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")
        .alias("conversation"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
            t["begin"].alias("start"), (t["begin"] + F.length(t["body"])).alias("end"))).alias("loss"))


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    parts = F.split(conversation, TURN_END, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        _plain_role(F.substr(F.substring_index(part, ": ", 1), F.lit(len(TURN_START) + 1))).alias("role"),
        plain_text(F.substr(part, F.length(F.substring_index(part, ": ", 1)) + 3)).alias("text")))


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: each turn replies to the one before.

    Rows follow ``turn``, then role and text; each row is a turn, also where a
    turn number repeats.  Rows without ``conv_id`` belong together.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), "role", "text",
                                F.row_number().over(order).cast("long").alias("message"), F.lit(0.0).alias("score")) \
        .withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from their text and loss positions."""
    turns = F.transform(read_turns(F.col("conversation")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss", lambda s: plain_text(F.substr(
        "conversation", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    read = format_conversations(threads(conversations)).select(
        F.col("tree").try_cast("long").alias("conv_id"), turns.alias("turns"), learned.alias("learned"),
        F.length("conversation").cast("long").alias("formatted_chars"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
