"""Reply trees to training conversations.

Messages name the message they answer.  Self-joins that double their reach
climb from every message to its root, which gives the depth and the summed
score of each branch.  The best leaves of a tree are chosen, the same joins
list the messages on the way to them, and each chosen path becomes one text.

In the text a turn is ``<|turn|>role<|text|>words<|end|>``.  Control strings
inside roles and texts get a backslash after their first character, and
backslashes are doubled, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.rows import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that common chat templates and tokenizers treat as control marks.
CONTROL = (
    TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>",
)
MAX_LEVELS = 40


def escaped(text: Column) -> Column:
    """Text in which no control string stands any more."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        out = F.replace(out, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return out


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def climbs(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of (tree, id, up): the ancestor 1, 2, 4, ... steps up; and
    (tree, id, depth, total) of every message, scores summed from its root."""
    parents = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("found"))
    reach = stored(
        messages.join(parents, ["tree", "parent"], "left").select(
            "tree", "id", F.when(F.col("found"), F.col("parent")).alias("up"), F.lit(1).alias("steps"), F.col("score").alias("total")
        ),
        "reach",
    )
    levels = []
    while not (rising := reach.where("up is not null")).isEmpty():
        levels.append(rising.select("tree", "id", "up"))
        if len(levels) > MAX_LEVELS:
            raise ValueError("messages answer each other in a circle")
        above = reach.select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("rest")
        )
        # Messages that have reached their root take no further part.
        risen = reach.where("up is not null").join(above, ["tree", "up"], "left").select(
            "tree", "id", F.col("next").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("total") + F.coalesce("rest", F.lit(0.0))).alias("total"),
        )
        reach = stored(reach.where("up is null").union(risen), "reach")
    return levels, reach.select("tree", "id", F.col("steps").alias("depth"), "total")


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best root-to-leaf paths of every reply tree.

    ``messages`` has tree, id (a number, unique in its tree), parent (null at a
    root), role, text and score.  Paths rank by mean score, then length, then
    smallest leaf id; ``branches`` of them are kept for each tree.  Returns
    (tree, rank, leaf, formatted, loss): ``loss`` lists (start, length) of the
    assistant texts inside ``formatted``, in code points.

    Null roles and texts are empty, a null score is 0, and a message whose
    parent is missing is a root.  Messages with a null tree form one tree, whose
    rows have a null tree.  Messages that answer each other in a circle raise an
    error.  Other columns are not used; no rows give no rows.
    """
    # Inside a struct a null equals another, in joins as in groups.
    nodes = messages.select(
        F.struct("tree").alias("tree"), "id", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    levels, placed = climbs(nodes.select("tree", "id", "parent", "score"))
    inner = nodes.where("parent is not null").select("tree", F.col("parent").alias("id"))
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "id")
    paths = (
        placed.join(inner, ["tree", "id"], "left_anti")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= branches)
        .select("tree", "rank", F.col("id").alias("leaf"), "id")
    )
    for level in reversed(levels):
        higher = paths.join(level, ["tree", "id"]).select("tree", "rank", "leaf", F.col("up").alias("id"))
        # Stored, since the plan would double with every level.
        paths = stored(paths.union(higher), "paths")
    turns = (
        paths.join(placed.select("tree", "id", "depth"), ["tree", "id"])
        .join(nodes.select("tree", "id", "role", "text"), ["tree", "id"])
        .withColumn("head", F.concat(F.lit(TURN), escaped("role"), F.lit(TEXT)))
        .withColumn("body", escaped("text"))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
    )
    path = ["tree", "rank", "leaf"]
    before = Window.partitionBy(*path).orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    return (
        turns.withColumn("start", start)
        .groupBy(*path)
        .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "start", F.length("body").alias("length"), "turn"))).alias("turns"))
        .select(
            "tree.tree", "rank", "leaf",
            F.array_join("turns.turn", "").alias("formatted"),
            F.transform(
                F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"], t["length"])
            ).alias("loss"),
        )
    )


def turns_of(formatted: Column) -> Column:
    """The (role, text) of each turn, read back from a formatted conversation."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)
    return F.transform(
        parts,
        lambda part: F.struct(
            unescaped(F.substring_index(part, TEXT, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(loss, lambda span: unescaped(F.substr(formatted, span["start"] + 1, span["length"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) and digest them.

    Each turn answers the one before.  The digests are taken from the formatted
    texts: conv_id, n_turns, turns_sha256 (role and text of every turn),
    loss_chars, loss_sha256 (text under the loss mask), formatted_chars.

    Turns of equal number are ordered by role and text, and repeated rows are
    turns of their own.  Null roles and texts are empty; turns with a null
    conv_id form one conversation.  Other columns are not used; no rows give no
    rows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = turns.withColumn("id", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"),
    )
    read = conversations(messages).withColumn("read", turns_of("formatted")).withColumn(
        "masked", masked_text(F.col("formatted"), F.col("loss"))
    )
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
