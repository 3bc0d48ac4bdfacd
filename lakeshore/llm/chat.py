"""Chat formatting: rebuild conversations from event logs and render them.

A log holds events, each belonging to a turn of a conversation. ``message`` sets
the turn's text, ``delta`` adds to it, ``edit`` and ``regenerate`` replace it.
Events are applied in the order of their sequence numbers, and one that was
logged twice is applied once. Any other kind, or none, counts as ``message``.

In the rendered text control strings mark where a turn, its text and its end
are. All of them start with ``<|``, which is escaped inside roles and texts, so
nothing a user writes can pass for a mark and the turns can be read back.

Null texts and roles are empty. Conversations without an id form one conversation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def _replace(text: Column, *pairs: tuple[str, str]) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def escape(text: Column) -> Column:
    return _replace(text, ("\\", "\\\\"), ("<|", "<\\|"))


def unescape(text: Column) -> Column:
    return _replace(text, ("<\\|", "<|"), ("\\\\", "\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the final state of every turn.

    ``events`` has ``conv_id, seq, turn, role, kind, text``. A turn's role is the
    one its latest text was set with. Work is split by turn, so a conversation
    that holds much of the log is spread over the cluster.
    """
    fields = ["conv_id", "seq", "turn", "role", "kind", "text"]
    # Whole texts stay out of the comparison of repeated events.
    log = events.select(*fields).withColumn("mark", F.xxhash64("text", "role")).dropDuplicates(["conv_id", "turn", "seq", "kind", "mark"])
    sets = F.coalesce(F.col("kind") != "delta", F.lit(True))
    turn = Window.partitionBy("conv_id", "turn")
    live = log.withColumn("since", F.max(F.when(sets, F.col("seq"))).over(turn)).where(
        F.col("since").isNull() | F.col("seq").isNull() | (F.col("seq") >= F.col("since"))
    )
    parts = F.array_sort(F.collect_list(F.struct("seq", (~sets).alias("adds"), "mark", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "turn").agg(
        F.coalesce(F.min_by("role", F.struct("seq", (~sets).alias("adds"), "mark")), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
    )


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, segments``: each conversation as marked pieces of its text.

    The pieces' texts, put together, are the formatted conversation. ``loss`` is
    true for the pieces a model learns to write: the texts of assistant turns.
    """
    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))

    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return turns.groupBy("conv_id").agg(rows.alias("turns")).select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The unescaped text under the loss mask."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(p, TEXT, 1), F.lit(TURN), F.lit(""))).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format every conversation of an event log and sum up what the output holds.

    All figures are read back from the formatted text: the number of turns, a
    digest of roles and texts (each followed by a line break), and the length and
    digest of the text under the loss mask.
    """
    out = render(fold_events(events)).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned")
    )
    turns = out.select("*", read_turns(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
