r"""Format reply trees as training conversations, with a loss mask.

Messages form trees: each names the message it answers.  Every root-to-leaf
path is a branch; its score is the sum of its messages' scores.  Iterative
self-joins double the length of the known path upwards from each message, so a
thread of n messages takes log2(n) joins over id columns only; the texts join
once, for the chosen branches.

Format of one conversation (``TURN`` below), role and text escaped:

    [INST] role\ntext [/INST]      turns the model reads
    <s>role\ntext</s>              assistant turns; their text is under the loss mask

A control string inside a role or text gets a backslash after its first
character and each backslash is doubled, so control strings occur only where
the template puts them and ``unescaped`` gives back the exact text.  A line
break in a role gets a backslash too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpgspark.llm.storage import saved

ASSISTANT = "assistant"
CONTROL = r"(<|\[)(/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _paths_up(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Path scores of all messages and, for each power of two, the ancestor
    that many steps up.  ``nodes``: tree, id, up (null at a root), score.  Messages
    that answer a ring never reach a root and are left out."""
    jumps, state = [], saved(nodes.select("tree", "id", "up", F.col("score").alias("sum")), "reply-paths")
    most = nodes.count().bit_length()  # steps double, and no path has more messages than there are
    while len(jumps) < most and not state.where(F.col("up").isNotNull()).isEmpty():
        jumps.append(state)
        above = state.select("tree", F.col("id").alias("up"), F.col("up").alias("up2"), F.col("sum").alias("sum2"))
        joined = state.where(F.col("up").isNotNull()).join(above, ["tree", "up"], "left")
        state = saved(joined.select("tree", "id", F.col("up2").alias("up"),
                                    (F.col("sum") + F.coalesce("sum2", F.lit(0.0))).alias("sum"))
                      .unionByName(state.where(F.col("up").isNull())), "reply-paths")
    return state.where(F.col("up").isNull()), jumps


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the ``branches`` best-scored root-to-leaf paths of each tree.

    ``messages``: tree, id, parent, role, text, score; other columns are ignored.  Of
    rows with one tree and id the least by parent, role and text counts; those
    without tree or id are left out.  A parent that is not in the tree makes its message a
    root.  Null scores count as 0; ties go to the larger leaf id, so to the
    latest reply.  Returns tree, branch (from 1), id, position (from 0), role, text.
    Messages that answer each other in a ring, and answers to them, are on no path.
    """
    row = F.min(F.struct("parent", "role", "text", "score")).alias("row")
    messages = (messages.where(F.col("tree").isNotNull() & F.col("id").isNotNull()).groupBy("tree", "id").agg(row)
                .select("tree", "id", "row.*"))
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    nodes = (messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
             .join(known, ["tree", "parent"], "left")
             .select("tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "score"))
    nodes = saved(nodes, "reply-nodes")
    sums, jumps = _paths_up(nodes)
    leaves = sums.join(nodes.select("tree", F.col("up").alias("id")).distinct(), ["tree", "id"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("sum"), F.desc("id"))
    path = (leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
            .select("tree", "branch", "id", F.lit(0).alias("below")))
    # Steps up add in powers of two: each ancestor is reached in exactly one way.
    for power in reversed(range(len(jumps))):
        up = jumps[power].where(F.col("up").isNotNull()).select("tree", "id", "up")
        path = saved(path.unionByName(path.join(up, ["tree", "id"]).select(
            "tree", "branch", F.col("up").alias("id"), (F.col("below") + 2 ** power).alias("below"))), "reply-branches")
    length = Window.partitionBy("tree", "branch")
    return (path.withColumn("position", F.max("below").over(length) - F.col("below")).drop("below")
            .join(messages.select("tree", "id", "role", "text"), ["tree", "id"])
            .select("tree", "branch", "id", "position", "role", "text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each (tree, branch) of ``best_branches``.

    Columns: tree, branch, formatted, loss_spans (array of from, chars: the code
    points of ``formatted`` that are trained on, from 0, in order).  Null roles
    and texts count as empty; an empty assistant text gives a span of no length.
    """
    trained = F.col("role").eqNullSafe(ASSISTANT)
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    head = F.concat(F.when(trained, "<s>").otherwise("[INST] "), role, F.lit("\n"))
    tail = F.when(trained, "</s>").otherwise(" [/INST]")
    parts = turns.select("tree", "branch", "position", trained.alias("trained"), head.alias("head"),
                         escaped(F.col("text")).alias("body"), tail.alias("tail"))
    before = Window.partitionBy("tree", "branch").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select(
        "tree", "branch", "position", "trained", F.concat("head", "body", "tail").alias("turn"),
        F.length("head").alias("skip"), F.length("body").alias("chars")).withColumn(
        "from", (F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("skip")).cast("long"))
    turn = F.struct("position", "turn", "trained", "from", F.col("chars").cast("long").alias("chars"))
    return (placed.groupBy("tree", "branch").agg(F.sort_array(F.collect_list(turn)).alias("t"))
            .select("tree", "branch", F.array_join("t.turn", "").alias("formatted"),
                    F.transform(F.filter("t", lambda x: x["trained"]), lambda x: F.struct(x["from"], x["chars"]))
                    .alias("loss_spans")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and trained text of formatted conversations, from the text alone.

    Adds turns (array of role, text) and loss_text to ``format_conversations``.
    """
    pieces = F.filter(F.split("formatted", r"(?<=\[/INST\]|</s>)"), lambda x: x != "")
    body = lambda x: F.regexp_replace(x, r"(?s)^(?:<s>|\[INST\] )(.*?)(?:</s>| \[/INST\])$", "$1")
    part = lambda x, n: unescaped(F.regexp_extract(body(x), r"(?s)^((?:[^\\\n]|\\.)*+)\n(.*)$", n))
    turn = lambda x: F.struct(part(x, 1).alias("role"), part(x, 2).alias("text"))
    trained = F.transform("loss_spans", lambda s: F.substring(F.col("formatted"), (s["from"] + 1).cast("int"),
                                                              s["chars"].cast("int")))
    return formatted.withColumns({"turns": F.transform(pieces, turn), "loss_text": unescaped(F.array_join(trained, ""))})


def threads_as_trees(rows: DataFrame) -> DataFrame:
    """Linear threads (conv_id, turn, role, text) as trees for ``best_branches``:
    each row answers the one before it.  Rows with the same turn follow by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select(F.col("conv_id").alias("tree"), place.alias("id"), (place - 1).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every thread and summarise what its formatted text gives back.

    ``rows``: conv_id, turn, role, text.  Returns conv_id, n_turns, turns_sha256
    (role, newline, text, newline of each turn), loss_chars, loss_sha256 and
    formatted_chars, the formatted text and its loss spans.  A null conv_id is a
    thread of its own.
    """
    # Null never equals null in a join: such a thread travels under a key of its own.
    keyed = rows.withColumn("conv_id", F.struct(F.col("conv_id").isNull().alias("none"),
                                                F.coalesce("conv_id", F.lit(0)).alias("value")))
    trees = saved(threads_as_trees(keyed), "threads")
    back = read_back(format_conversations(best_branches(trees)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.when(~F.col("tree.none"), F.col("tree.value")).alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted", "loss_spans")
