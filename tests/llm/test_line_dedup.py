"""Similar lines against edit distances of all pairs."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import line_dedup as d


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def made_up_lines():
    rng = random.Random(8)
    lines = ["".join(rng.choices("ab é", k=rng.randrange(20, 40))) for _ in range(12)]
    for _ in range(110):
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(1, 4)):
            i = rng.randrange(len(line))
            line[i : i + rng.randrange(2)] = rng.choices("ab c", k=rng.randrange(2))
        lines.append("".join(line))
    return sorted({x for x in lines if len(x) >= 20})


@pytest.mark.parametrize("edits, crowd", [(1, 32), (1, 1), (2, 32)])
def test_links_match_all_pairs(spark, monkeypatch, edits, crowd):
    monkeypatch.setattr(d, "BUCKET_LINES", crowd)
    lines = made_up_lines()
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    found = d.similar_lines(d.document_lines(docs), edits)
    names = {bytes(r.line_id): r.line for r in d.document_lines(docs).collect()}
    got = {tuple(sorted((names[bytes(r.a)], names[bytes(r.b)]))) for r in found.collect()}
    want = {(a, b) for i, a in enumerate(lines) for b in lines[i + 1 :] if distance(a, b) <= edits}
    assert got == want and want


def apart(a, b):
    """Size of the one stretch in which two texts differ."""
    n = min(len(a), len(b))
    start = next((i for i in range(n) if a[i] != b[i]), n)
    end = next((i for i in range(n - start) if a[-1 - i] != b[-1 - i]), n - start)
    return max(len(a), len(b)) - start - end


@pytest.mark.parametrize("crowd", [32, 1])
def test_lines_with_a_changed_word_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(d, "BUCKET_LINES", crowd)
    rng = random.Random(5)
    lines = ["".join(rng.choices("ab é", k=rng.choice([40, 52, 63, 64, 130, 250]))) for _ in range(12)]
    for _ in range(150):
        line = rng.choice(lines)
        i = rng.randrange(len(line))
        lines.append(line[:i] + "".join(rng.choices("abc", k=rng.randrange(15))) + line[i + rng.randrange(15) :])
    lines = sorted({x for x in lines if len(x) >= 40})
    table = d.document_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    names = {bytes(r.line_id): r.line for r in table.collect()}
    got = {tuple(sorted((names[bytes(r.a)], names[bytes(r.b)]))) for r in d.reworded_lines(table).collect()}
    want = {(a, b) for i, a in enumerate(lines) for b in lines[i + 1 :] if apart(a, b) <= 12}
    assert got == want and len(want) > 50


@pytest.mark.parametrize("parts", [6, 2])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, parts):
    monkeypatch.setattr(d, "PARTS", parts)
    rng = random.Random(3)
    lines = ["".join(rng.choices("ab é", k=rng.choice([30, 39, 40, 41, 52, 90]))) for _ in range(14)]
    for _ in range(160):
        line = rng.choice(lines)
        i, size = rng.randrange(len(line)), rng.choice([1, 1, 1, 8, 14])
        lines.append(line[:i] + "".join(rng.choices("ab", k=rng.randrange(size + 1))) + line[i + rng.randrange(size + 1) :])
    lines = sorted({x for x in lines if len(x) >= 20})
    near = {i: set() for i in range(len(lines))}
    for (i, a), (j, b) in itertools.combinations(enumerate(lines), 2):
        if apart(a, b) <= (12 if min(len(a), len(b)) >= 40 else 1 if max(len(a), len(b)) <= 40 else -1):
            near[i].add(j), near[j].add(i)
    first = {}
    for i in near:
        reached, new = set(), {i}
        while new:
            reached |= new
            new = set().union(*(near[j] for j in new)) - reached
        first[i] = min(reached)
    got = d.judge_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: len(near[i]) for i in near}
    assert {r.doc_id for r in got if r.kept} == set(first.values())
    classes = {r.doc_id: bytes(r.class_id) for r in got}
    assert all(classes[i] == classes[first[i]] for i in first) and len(set(classes.values())) == len(set(first.values())) < len(lines)


def test_a_large_family_of_similar_lines_is_not_paired(spark):
    n = 2000
    lines = [(i, f"the boats of the year {1000 + i} come back to the harbour before the storm") for i in range(n)]
    table = d.document_lines(spark.createDataFrame(lines, "doc_id long, text string"))
    groups = d.line_groups(table.withColumn("stretch", F.lit(12)))
    assert groups.count() <= 20 * n
    links = d.count_links(groups)
    assert links.where(F.col("n_links") == n - 1).count() == links.count() == n


def test_a_line_with_a_changed_word_goes(spark):
    rows = [(1, "the boats come back to the harbour before the storm"), (2, "the boats come back to the village before the storm\nown")]
    out = d.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: rows[0][1], 2: "own"}


def test_repeated_lines_go(spark):
    long = "this line is long enough to be compared"
    rows = [
        (2, f"{long}\nown text of the second document\nshort"),
        (1, f"{long}!\nshort\n{long}"),
        (3, None),
        (4, ""),
        (5, "short\nshort"),
        (6, "own words of a document that comes twice"),
        (6, "own words of a document that comes twice"),
    ]
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "doc_id long, text string, kept string, line_no int")
    out = d.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    got = {r.line_no: r.text for r in out.collect()}
    assert got == {0: "own text of the second document\nshort", 1: f"{long}!\nshort", 2: None, 3: "", 4: "short\nshort", 5: rows[5][1], 6: rows[5][1]}
    assert d.judge_lines(docs.limit(0)).count() == 0


def test_long_text_keeps_its_other_lines(spark):
    body = "\n".join(["the same line of some length again"] * 3000 + [f"a line that is unlike others {i * 7919}" * 2 for i in range(50)])
    out = d.drop_repeated_lines(spark.createDataFrame([(1, body)], "doc_id long, text string")).select(F.split("text", "\n")).first()[0]
    assert len(out) == 51


def test_edit_distance_matches_the_plain_one(spark):
    pairs = list(itertools.combinations(made_up_lines()[:60], 2))
    table = spark.createDataFrame([(a, b, list(a), list(b)) for a, b in pairs], "a string, b string, x array<string>, y array<string>")
    for edits in (1, 2, 3):
        near = {(r.a, r.b) for r in table.where(d.within_edits(F.col("x"), F.col("y"), edits)).collect()}
        assert near == {(a, b) for a, b in pairs if distance(a, b) <= edits}


def test_java_compiles_the_code_for_sides(spark, capsys):
    lines = spark.range(9).selectExpr("cast(cast(id as string) as binary) line_id", "repeat(cast(id as string), 50) line", "12 stretch")
    d._sides(lines).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Longer methods are interpreted.
    assert sizes and max(sizes) < 8000
