"""Reply trees as training conversations.

Messages name the message they answer.  Self-joins that double the distance
at each round link every message to its ancestors, so a thread of any depth
takes a logarithmic number of rounds.  Each leaf ends a branch; the branches
with the best mean score become conversations, written in a template with a
loss mask over the assistant's texts.  The format reads back to the same
turns, whatever the texts contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicrank.llm.storage import kept

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What may follow "<" or "[" in a control string of this template or of other common ones.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: F.Column) -> F.Column:
    """Put a backslash after the first character of each control string, behind any that are there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: F.Column) -> F.Column:
    """Take the backslash that ``escape`` added away again."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def _ancestors(nodes: DataFrame) -> list[DataFrame]:
    """Tables ``(tree, node, up, length, total)`` for distances 1, 2, 4 and so on.

    ``up`` is the ancestor at that distance, null beyond the root; ``length``
    and ``total`` count the messages below it and add up their scores.
    """
    tables = [kept(nodes.select("tree", "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("length"),
                                F.col("score").alias("total")))]
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 1 << (len(tables) - 1) <= largest and not tables[-1].where("up is not null").isEmpty():
        last = tables[-1]
        here, above = last.where("up is not null").alias("here"), last.alias("above")
        further = here.join(above, F.expr("here.tree = above.tree and here.up = above.node")).select(
            "here.tree", "here.node", "above.up", (F.col("here.length") + F.col("above.length")).alias("length"),
            (F.col("here.total") + F.col("above.total")).alias("total"))
        tables.append(kept(further.unionByName(last.where("up is null"))))
    return tables


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, node, place)``: the messages on the best ``branches`` paths of every tree, roots first.

    ``messages`` has ``tree, node, parent, score``; nodes are unique within a
    tree.  A path ranks by its mean score, then by length, then by the
    smaller leaf.  A null score counts as 0.  A message whose parent is null
    or missing is a root; messages that answer each other in a circle have
    no root and belong to no path.
    """
    known = messages.select(F.col("tree").alias("_tree"), F.col("node").alias("parent"))
    nodes = kept(messages.select("tree", "node", F.col("parent").alias("_parent"), F.coalesce("score", F.lit(0.0)).alias(
        "score")).join(known, F.expr("tree = _tree and _parent = parent"), "left").select("tree", "node", "parent", "score"))
    tables = _ancestors(nodes)
    whole = tables[-1].where("up is null").select("tree", "node", "length", "total")
    leaves = whole.join(nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "node")
    path = leaves.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= branches).select(
        "tree", F.col("node").alias("leaf"), "node")
    for table in reversed(tables):
        up = table.where("up is not null").select("tree", "node", "up")
        path = kept(path.unionByName(path.join(up, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"))))
    return path.join(whole.select("tree", "node", F.col("length").alias("place")), ["tree", "node"])


def format_branches(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """``(tree, leaf, formatted, loss)``: one conversation per chosen path.

    ``messages`` has ``role`` and ``text`` beside the columns of
    ``best_branches``; null ones count as empty.  ``loss`` lists start and end
    (code points, end exclusive) of each text by the role ``learn``.
    """
    path = best_branches(messages, branches)
    texts = messages.select("tree", "node", escape(F.coalesce("role", F.lit(""))).alias("role"),
                            escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = path.join(texts, ["tree", "node"]).select(
        "tree", "leaf", "place", F.concat(F.lit(TURN), "role", F.lit(TEXT)).alias("head"), "text",
        (F.col("role") == escape(F.lit(learn))).alias("learnt"))
    before = Window.partitionBy("tree", "leaf").orderBy("place")
    size = F.length("head") + F.length("text") + len(END)
    placed = turns.withColumn("start", F.sum(size).over(before) - size + F.length("head"))
    return placed.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("head", "text", F.lit(END)).alias("turn")))).alias("_turns"),
        F.array_sort(F.collect_list(F.when(F.col("learnt"), F.struct(
            "start", (F.col("start") + F.length("text")).alias("end"))))).alias("loss")
    ).select("tree", "leaf", F.concat_ws("", "_turns.turn").alias("formatted"), "loss")


def read_turns(formatted: F.Column) -> F.Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda part, i: i > 0)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text")))


def read_loss_text(formatted: F.Column, loss: F.Column) -> F.Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(loss, lambda span: unescape(F.substring(
        formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations in turns as reply trees in which each row answers the one before.

    Rows follow ``turn``, then role and text, null first; repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.struct("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text").withColumns(
        {"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and return what reads back from the output: turns, loss text and their hashes."""
    chats = format_branches(kept(threads(conversations)))
    turns = read_turns(F.col("formatted"))
    read = chats.select(F.col("tree.conv_id").alias("conv_id"), "formatted", turns.alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
