"""Line dedup: lines that repeat earlier ones, exactly, within a few edits or but for a changed word.

Lines of at least ``LONG_CHARS`` characters count as similar if they are equal but for
one stretch of at most ``STRETCH_CHARS``, such as a changed word. Shorter lines may
differ by one edit, which is a stretch of one character.

At least half of what surrounds the stretch lies on one side of it, so similar lines
share their beginning or their end. Lines that do are compared by all that lies around
a part that may differ. Where lines meet, this part is cut into smaller ones, until it
is as small as the stretch. All lines that then meet are similar to each other. They
form a group, and no pairs are listed: links are counted from the sizes of the groups.
So the work grows in proportion to the lines, also in a large family of similar ones.

With more edits allowed, lines are also joined by segments. A line is cut into one
segment more than the edits allowed, so two lines within that distance share a segment.
Each line is filed under its segments, and looks up the substrings of its own that
could match a segment of a line of its length or slightly longer. The pairs that meet
are verified with a banded bit-parallel edit distance. All lines that share a segment
are compared then, so a large family of similar lines costs its square.

Null and empty texts have no lines to compare. Lines of fewer than ``MIN_CHARS``
characters are always kept. Equal rows (same id and text) count as one document.
Of repeated lines, that of the smallest document id is kept, a missing id first.
Characters outside the basic multilingual plane count as one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, stage
from lakeshore.llm.graph import components
from lakeshore.operators.joins import bounded_broadcast

MAX_EDITS = 1
MIN_CHARS = 20
# A changed word with the signs beside it, and the lines that are long enough to stay the same in spite of it.
STRETCH_CHARS = 12
LONG_CHARS = 40
# Pieces that a part which may differ is cut into. Most lines that share a side differ too much, which a few pieces show.
PARTS = 6
# Lines that may meet in a segment before they are told apart by smaller pieces.
BUCKET_LINES = 32
PIECES = 16


def document_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, doc_key, line_no, line_id, line`` of every line, from 0."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.split(text, "\n").alias("lines"))
    lines = rows.select("doc_id", "doc_key", F.posexplode("lines").alias("line_no", "line"))
    return lines.select("doc_id", "doc_key", "line_no", F.unhex(F.md5("line")).alias("line_id"), "line")


def within_edits(left: Column, right: Column, edits: int) -> Column:
    """Whether two texts are at most ``edits`` insertions, deletions or substitutions apart.

    Both are stored columns of characters, as every step looks into them.
    For each number of edits a bit set tells which diagonals of the alignment,
    out of the ``2 * edits + 1`` that matter, can be reached with so many.
    """
    width = (1 << (2 * edits + 1)) - 1
    start = F.struct(*[F.lit(((1 << (e + 1)) - 1) << edits & width).alias(f"r{e}") for e in range(edits + 1)])

    def step(reached: Column, place: Column) -> Column:
        same = F.lit(0)
        for d in range(-edits, edits + 1):
            equal = F.coalesce(F.get(left, place) == F.get(right, place + d), F.lit(False))
            same = same.bitwiseOR(F.when(equal, 1 << (d + edits)).otherwise(0))
        out = [reached["r0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            fewer = reached[f"r{e - 1}"]
            moves = fewer.bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(out[-1], 1))
            out.append(reached[f"r{e}"].bitwiseAND(same).bitwiseOR(moves).bitwiseAND(F.lit(width)))
        return F.struct(*[r.alias(f"r{e}") for e, r in enumerate(out)])

    places = F.when(F.size(left) > 0, F.sequence(F.lit(0), F.size(left) - 1)).otherwise(F.lit([]).cast("array<int>"))
    last = F.aggregate(places, start, step)[f"r{edits}"]
    apart = F.size(right) - F.size(left)
    return (F.abs(apart) <= edits) & (F.call_function("shiftright", last, apart + edits).bitwiseAND(F.lit(1)) == 1)


def _segments(edits: int) -> Column:
    """Where a line is filed and what it looks up: ``bucket``, and ``filed`` for the former."""
    length, keys = F.char_length("line"), []
    for longer in range(edits + 1):
        whole = length + longer
        for i in range(edits + 1):
            first = F.floor(whole * i / (edits + 1)).cast("int")
            size = F.floor(whole * (i + 1) / (edits + 1)).cast("int") - first
            # The match can be shifted by the edits before it, and by those after it.
            for shift in range(max(-i, i - edits - longer), min(i, edits - i - longer) + 1):
                bucket = F.xxhash64(whole, F.lit(i), F.substring("line", first + shift + 1, size))
                keys.append(F.struct(bucket.alias("bucket"), F.lit(longer == shift == 0).alias("filed")))
    return F.array(*keys)


def _pieces() -> Column:
    """The same for one edit, by the line without the piece that holds it."""
    length, keys = F.char_length("line"), []
    for longer in (0, 1):
        whole = length + longer
        for i in range(PIECES):
            before = F.floor(whole * i / PIECES).cast("int")
            after = whole - F.floor(whole * (i + 1) / PIECES).cast("int")
            tail = F.substring("line", length - after + 1, after)
            bucket = F.xxhash64(whole, F.lit(i), F.substring("line", F.lit(1), before), tail)
            keys.append(F.struct(bucket.alias("bucket"), F.lit(not longer).alias("filed")))
    return F.array(*keys)


def _side_size(length: Column) -> Column:
    """Characters that similar lines share at their beginning or end, if the longer one has this ``length``."""
    step = F.floor(F.col("stretch") / 2) + 2
    return (F.floor((length - F.col("stretch")) / (2 * step)) * step).cast("int")


def _sides(lines: DataFrame) -> DataFrame:
    """Each line's beginning and end as a ``bucket``, of the sizes that it shares with lines up to ``stretch`` longer."""
    # A row for each side and size first: Java does not compile the long method that computes all of them at once.
    ways = F.array(*[F.struct(F.lit(n).alias("longer"), F.lit(ending).alias("ending")) for n in (0, 1) for ending in (False, True)])
    sides = lines.select("line_id", "line", "stretch", F.char_length("line").alias("length"), F.explode(ways).alias("way"))
    size = _side_size(F.col("length") + F.col("way.longer") * F.col("stretch")).alias("size")
    sides = sides.select("line_id", "line", "stretch", "length", size, "way.ending")
    part = F.when(F.col("ending"), F.substring("line", -F.col("size"), F.col("size"))).otherwise(F.substring("line", F.lit(1), F.col("size")))
    return sides.select("line_id", "stretch", "length", F.xxhash64("stretch", "ending", "size", part).alias("bucket"), "size", "ending")


def _parts() -> Column:
    """The pieces of the part of a line that may differ, and the ``bucket`` of lines that are equal around each.

    The stretch begins at one of ``places`` characters from ``start``, counted from 0 in a
    line of ``whole`` characters. Shorter lines can be equal around it too.
    """
    count = F.least("places", F.lit(PARTS))

    def part(i: Column) -> Column:
        start, end = [(F.col("start") + F.floor(F.col("places") * j / count)).cast("int") for j in (i, i + 1)]
        after = F.col("whole") - F.col("stretch") - end + 1
        around = F.substring("line", F.lit(1), start), F.substring("line", F.char_length("line") - after + 1, after)
        # Lines hold no line ends, so these can part the values.
        bucket = F.unhex(F.md5(F.concat_ws("\n", "stretch", "whole", start, end, *around)))
        # What the stretch begins with; nothing at the last place, as no later one can follow.
        begins = F.when(start < F.col("whole") - F.col("stretch"), F.substring("line", start + 1, F.lit(1)))
        return F.struct(bucket.alias("bucket"), start.alias("start"), (end - start).alias("places"), begins.alias("begins"))

    return F.transform(F.sequence(F.lit(0), count - 1), part)


def _meeting(dealt: DataFrame) -> DataFrame:
    """The different rows of ``dealt`` whose bucket holds several lines, one of them ``filed``."""
    mark = F.xxhash64("line_id")
    shared = dealt.groupBy("bucket").agg(F.min(mark).alias("low"), F.max(mark).alias("high"), F.max("filed").alias("filed"))
    shared = stage(shared.where("filed AND low != high").select("bucket"), "shared-segments")
    return stage(dealt.join(bounded_broadcast(shared), "bucket").distinct(), "line-segments")


def line_groups(lines: DataFrame) -> DataFrame:
    """Groups of different ``lines`` (``line_id, line, stretch``) that are equal but for one stretch of that size.

    Returns ``bucket, line_id, stretch, whole, filed, begins``. Lines are similar if
    and only if they share a group where one of them is ``filed``, as its length is
    ``whole``, the largest there. They can share several; exactly one of these tells
    them apart by what the stretch ``begins`` with, or has null there.
    """
    length = F.char_length("line")
    met = _meeting(_sides(lines).withColumn("filed", F.lit(True)))
    # A bucket's lines are of few lengths, as it holds beginnings or ends of one size.
    lengths = met.groupBy("bucket").agg(F.collect_set("length").alias("lengths"))
    fits = lambda whole: whole.between(F.col("length"), F.col("length") + F.col("stretch")) & (_side_size(whole) == F.col("size"))
    wide = met.join(lengths, "bucket").select("line_id", "stretch", "size", "ending", F.explode(F.filter("lengths", fits)).alias("whole"))
    # Lines with the same beginning first differ after it; others that are similar differ before that place.
    start = F.when(F.col("ending"), 0).otherwise(F.col("size"))
    places = F.when(F.col("ending"), F.col("size")).otherwise(F.col("whole") - F.col("stretch") + 1 - F.col("size"))
    wide = wide.select("line_id", "stretch", "whole", start.alias("start"), places.alias("places")).where("places > 0")
    wide = stage(wide.distinct(), "line-layouts")
    texts = lines.select("line_id", "line").join(bounded_broadcast(wide.select("line_id").distinct(), computed=True), "line_id")
    texts = stage(texts.dropDuplicates(["line_id"]), "meeting-lines")
    groups = []
    while not groups or not wide.isEmpty():
        parts = texts.join(wide.select("line_id", "stretch", "whole", "start", "places"), "line_id")
        parts = parts.select("line_id", "stretch", "whole", (length == F.col("whole")).alias("filed"), F.explode(_parts()).alias("part"))
        met = _meeting(parts.select("line_id", "stretch", "whole", "filed", "part.*"))
        groups.append(met.where("places = 1").select("bucket", "line_id", "stretch", "whole", "filed", "begins"))
        wide = met.where("places > 1")
    return reduce(DataFrame.union, groups)


def count_links(groups: DataFrame) -> DataFrame:
    """``line_id, n_links``: how many different lines are similar to each line of ``groups``."""
    alike = groups.groupBy("bucket", "begins").agg(F.count(F.lit(1)).alias("n"), F.count_if("filed").alias("n_filed"))
    sizes = alike.groupBy("bucket").agg(F.sum("n").alias("n_all"), F.sum("n_filed").alias("n_all_filed"))
    alike = stage(alike.join(sizes, "bucket"), "group-sizes").withColumnRenamed("bucket", "group").withColumnRenamed("begins", "as")
    met = groups.join(bounded_broadcast(alike), (F.col("bucket") == F.col("group")) & F.col("begins").eqNullSafe(F.col("as")))
    # Two lines of this length are compared as long ones.
    peers = F.col("filed") & ((F.col("whole") != LONG_CHARS) | (F.col("stretch") == STRETCH_CHARS))

    def others(n: str, n_filed: str) -> Column:
        return F.when(peers, F.col(n)).when(F.col("filed"), F.col(n) - F.col(n_filed)).otherwise(F.col(n_filed))

    same = F.when(F.col("begins").isNotNull(), others("n", "n_filed")).otherwise(peers.cast("long"))
    return met.groupBy("line_id").agg(F.sum(others("n_all", "n_all_filed") - same).alias("n_links"))


def _meetings(lines: DataFrame, keys: Column) -> DataFrame:
    """``bucket, filed, line_id`` in the buckets where different lines meet, with their number of ``lines``."""
    dealt = lines.select("line_id", F.explode(keys).alias("key")).select("line_id", "key.*")
    mark = F.xxhash64("line_id")
    shared = dealt.groupBy("bucket").agg(F.min(mark).alias("low"), F.max(mark).alias("high"), F.max("filed").alias("filed"))
    shared = stage(shared.where("filed AND low != high").select("bucket"), "shared-segments")
    met = stage(dealt.join(bounded_broadcast(shared), "bucket").distinct(), "line-segments")
    return met.join(met.groupBy("bucket").agg(F.count(F.lit(1)).alias("lines")), "bucket")


def _pairs(met: DataFrame) -> DataFrame:
    other = met.select("bucket", F.col("line_id").alias("other"))
    found = met.where("filed").join(other, "bucket").where(F.col("line_id") != F.col("other"))
    return found.select(F.least("line_id", "other").alias("a"), F.greatest("line_id", "other").alias("b"))


def _candidates(lines: DataFrame, keys: Column, narrower: Column | None) -> DataFrame:
    """Pairs ``a, b`` of ids that share one of ``keys``, or of the ``narrower`` ones where many lines meet."""
    met = _meetings(lines, keys)
    if narrower is None:
        return stage(_pairs(met).distinct(), "line-pairs")
    crowded = stage(met.where(F.col("lines") > BUCKET_LINES).select("line_id").distinct(), "crowded-lines")
    again = _meetings(lines.join(bounded_broadcast(crowded), "line_id"), narrower)
    return stage(_pairs(met.where(F.col("lines") <= BUCKET_LINES)).union(_pairs(again)).distinct(), "line-pairs")


def _paired(lines: DataFrame, pairs: DataFrame, content: Column) -> DataFrame:
    """``pairs`` with the ``content`` of both lines as ``left`` and ``right``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    paired = lines.join(bounded_broadcast(ids, computed=True), "line_id").dropDuplicates(["line_id"])
    stored = stage(paired.select("line_id", content.alias("content")), "paired-lines")
    return pairs.join(stored.toDF("a", "left"), "a").join(stored.toDF("b", "right"), "b")


def similar_lines(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Links ``a, b`` between the ids of different lines at most ``edits`` apart."""
    long_enough = lines.where(F.char_length("line") >= max(min_chars, 2 * edits + 2)).select("line_id", "line")
    pairs = _candidates(long_enough, _segments(edits), _pieces() if edits == 1 else None)
    both = _paired(long_enough, pairs, F.split("line", ""))
    return both.where(within_edits(F.col("left"), F.col("right"), edits)).select("a", "b")


def reworded_lines(lines: DataFrame, stretch: int = STRETCH_CHARS, min_chars: int = LONG_CHARS) -> DataFrame:
    """Links ``a, b`` between the ids of different lines that are equal but for one stretch."""
    long_enough = lines.where(F.char_length("line") >= max(min_chars, 3 * stretch))
    return _pairs(line_groups(long_enough.withColumn("stretch", F.lit(stretch)))).distinct()


def line_classes(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``line_id, component, n_links`` of all lines that are similar to others."""
    if edits > 1:
        reworded = reworded_lines(lines, min_chars=max(min_chars, LONG_CHARS))
        links = stage(similar_lines(lines, edits, min_chars).union(reworded).distinct(), "line-links")
        degree = links.select(F.explode(F.array("a", "b")).alias("line_id")).groupBy("line_id").agg(F.count(F.lit(1)).alias("n_links"))
    else:
        length = F.char_length("line")
        # Lines of exactly this length are compared with shorter and with longer ones.
        long = F.when(length >= max(min_chars, LONG_CHARS), STRETCH_CHARS)
        short = F.when(length.between(max(min_chars, 2 * edits + 2), LONG_CHARS), edits)
        compared = lines.select("line_id", "line", F.explode(F.array(long, short)).alias("stretch")).where("stretch IS NOT NULL")
        groups = stage(line_groups(compared), "line-groups")
        firsts = groups.groupBy("bucket").agg(F.min("line_id").alias("b"))
        links = groups.join(bounded_broadcast(firsts, computed=True), "bucket").select(F.col("line_id").alias("a"), "b")
        degree = count_links(groups)
    return components(links).withColumnRenamed("node", "line_id").join(degree, "line_id")


def judge_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Every line's class of similar lines, and whether it is the first of its class.

    Returns ``doc_id, doc_key, line_no, class_id, n_links, kept``. ``n_links``
    counts the different lines that are similar to it. Other columns of ``docs``
    are ignored.
    """
    lines = stage(document_lines(docs, doc_id, text), "lines")
    linked = stage(line_classes(lines, edits, min_chars), "line-classes")
    place = F.struct("doc_id", "doc_key", "line_no").alias("place")
    classed = lines.where(F.char_length("line") >= min_chars).select("line_id", place).join(bounded_broadcast(linked), "line_id", "left")
    classed = classed.select(F.coalesce("component", "line_id").alias("class_id"), "place")
    firsts = classed.groupBy("class_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = stage(firsts.select("class_id", "first"), "first-lines")
    marked = lines.select(*lines.columns[:4], (F.char_length("line") < min_chars).alias("short"))
    marked = marked.join(bounded_broadcast(linked), "line_id", "left").withColumn("class_id", F.coalesce("component", "line_id"))
    out = marked.join(bounded_broadcast(firsts), "class_id", "left")
    kept = F.col("short") | F.col("first").isNull() | F.struct("doc_id", "doc_key", "line_no").eqNullSafe(F.col("first"))
    return out.select("doc_id", "doc_key", "line_no", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), kept.alias("kept"))


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs``, all rows and columns, with repeated lines taken out of their text."""
    judged = stage(judge_lines(docs, doc_id, text, edits, min_chars), "judged-lines")
    changed = judged.where("NOT kept").select("doc_key").distinct()
    # Equal rows share their key, so a line number can occur more than once.
    flags = judged.join(bounded_broadcast(changed, computed=True), "doc_key").groupBy("doc_key", "line_no").agg(F.max("kept").alias("kept"))
    flags = flags.groupBy("doc_key").agg(F.array_sort(F.collect_list(F.struct("line_no", "kept"))).alias("flags"))
    flags = stage(flags.select(F.struct("doc_key", F.col("flags.kept").alias("kept")).alias("line_flags")), "line-flags")
    match = F.xxhash64(docs[doc_id], docs[text]) == flags["line_flags"]["doc_key"]
    left = F.filter(F.split(docs[text], "\n"), lambda line, i: F.get(flags["line_flags"]["kept"], i))
    new = F.when(flags["line_flags"].isNull(), docs[text]).otherwise(F.array_join(left, "\n"))
    joined = docs.join(bounded_broadcast(flags), match, "left")
    return joined.select(*[new.alias(name) if name == text else docs[name] for name in docs.columns])


def document_line_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document line's class, links, and whether dedup keeps it."""
    judged = judge_lines(read_spread(spark, base_dir, "documents"))
    return judged.select("doc_id", "line_no", F.lower(F.hex("class_id")).alias("class_id"), "n_links", "kept")
