"""Chat formatting: exact round trips of made-up conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from lakeshore.llm import chat as c

EVENTS = "conv_id long, seq long, turn long, role string, kind string, text string, segments int"


def rebuilt(spark, events):
    out = c.render(c.fold_events(spark.createDataFrame([(*e, 0) for e in events], EVENTS)))
    rows = out.select(
        "conv_id", c.read_turns(c.formatted_text(F.col("segments"))).alias("turns"), c.learned_text(F.col("segments")).alias("learned")
    )
    return {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rows.collect()}


def test_events_are_folded_in_order(spark):
    events = [
        (1, 5, 2, "assistant", "delta", "lo"),
        (1, 4, 2, "assistant", "delta", "Hel"),
        (1, 1, 1, "user", "message", "hi?"),
        (1, 3, 2, "assistant", "regenerate", None),
        (1, 2, 2, "assistant", "delta", "dropped"),
        (1, 5, 2, "assistant", "delta", "lo"),  # logged twice
        (1, 6, 1, "user", "edit", "hi!"),
        (2, 1, 1, "assistant", "delta", "only "),
        (2, 2, 1, "assistant", "delta", "deltas"),
        (None, 1, 1, None, None, None),
    ]
    assert rebuilt(spark, events) == {
        1: ([("user", "hi!"), ("assistant", "Hello")], "Hello"),
        2: ([("assistant", "only deltas")], "only deltas"),
        None: ([("", "")], ""),
    }


def test_any_text_survives(spark):
    rng = random.Random(6)
    bits = ["<|end|>", "<|turn|>", "<|text|>", "<|", "\\", "<", "|", "<\\|", "é", "\n", "$1", "a", ""]
    text = lambda: "".join(rng.choices(bits, k=rng.randrange(9)))
    turns = {i: [(rng.choice(["user", "assistant", text()]), text()) for _ in range(rng.randrange(1, 6))] for i in range(200)}
    turns[500] = [("assistant", "long " * 100_000)]
    events = [(i, k, k, role, "message", body) for i, rows in turns.items() for k, (role, body) in enumerate(rows)]
    want = {i: (rows, "".join(t for role, t in rows if role == "assistant")) for i, rows in turns.items()}
    assert rebuilt(spark, events) == want


def test_digests(spark):
    events = [(3, 0, 0, "user", "message", "q<|"), (3, 1, 1, "assistant", "message", "ä")]
    table = spark.createDataFrame([(*e, 0) for e in events], EVENTS)
    row = c.conversation_digests(table).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (row.n_turns, row.turns_sha256) == (2, sha("user\nq<|\nassistant\nä\n"))
    assert (row.loss_chars, row.loss_sha256) == (1, sha("ä"))
    assert row.formatted_chars > 4
    assert c.conversation_digests(table.limit(0)).count() == 0
