"""Collocations: phrases of two to five words that occur together more often than chance.

Phrases are counted by fingerprint. Every word is hashed from its characters and every
run of words from the hashes of its words, both by prefix sums of a polynomial, so a
batch of texts is hashed by a few array operations. Tasks add up their own fingerprints,
with the key of a document that holds the phrase; only these numbers are shuffled.

Phrases are counted from short to long. A phrase can only be frequent if the two phrases
without its last and without its first word are, so all others are passed over. Tasks
know the frequent fingerprints from a bit map of fixed size. A bit that two of them share
lets a phrase be counted in vain but never loses one.

Only frequent phrases are written out: a document that holds one is read again and
searched for its fingerprint. A second, independent fingerprint, added up over all
occurrences, tells whether several phrases share the first one; such phrases are
counted by their texts instead.

Letters A-Z count as small ones. Null and empty texts have no words, a missing language
counts as ``und``, and equal rows count each time. Other columns are ignored.
"""

from collections import Counter
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, stage
from lakeshore.operators.joins import bounded_broadcast

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN_LANG = "und"
# Bits of a fingerprint, and of the number that finds its place in the bit map.
FINGERPRINT_BITS = 64
MAP_BITS = 26
# Fingerprints that a task adds up before passing them on, and bytes that it hashes at once.
HELD = 2_000_000
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 23

BREAK, SPACE = 2, 1
KINDS = np.zeros(256, np.uint8)
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
KINDS[list(b" \t")] = SPACE
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Odd bases for the characters of a word, and for the words of a phrase in its two fingerprints.
LETTER_BASE = 0x9E3779B97F4A7C15
WORD_BASES = 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of a number over all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def prefix_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the stretches ``starts`` to ``ends`` of ``values``, by differences of prefix sums.

    Value ``i`` is multiplied with the power ``i`` of ``base``; multiplying the sum with that of the
    inverse base, which an odd number has, makes it independent of where the stretch lies.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    return (total[ends] - total[starts]) * powers(pow(base, -1, 2**64), len(values) + 1)[starts]


def slices(batches):
    """The batches cut so that each part holds one text or at most ``SLICE_BYTES`` of them."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("body")).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(sizes):
            held = sizes[at - 1] if at else 0
            stop = max(int(np.searchsorted(sizes, held + SLICE_BYTES, side="right")), at + 1)
            yield batch.slice(at, stop - at)
            at = stop


def marked(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which of the fingerprints have their bit in the map."""
    place = map_place(prints)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of a batch of texts: their hashes, pieces, documents and places in the buffer."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bytes = whole[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kinds = KINDS[self.bytes]
        inside = np.zeros(len(kinds) + 2, bool)
        inside[1:-1] = kinds == 0
        # Texts follow each other without a gap, so a word also starts with its text.
        first = np.zeros(len(kinds) + 1, bool)
        first[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        self.docs = np.searchsorted(offsets, self.starts, side="right") - 1
        breaks = np.flatnonzero(kinds == BREAK)
        self.pieces = np.searchsorted(breaks, self.starts) + self.docs
        self.hashes = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            stop = max(int(np.searchsorted(self.ends, self.starts[at] + BLOCK_BYTES)), at + 1)
            base, part = self.starts[at], slice(at, stop)
            letters = LOWER[self.bytes[base : self.ends[stop - 1]]].astype(np.uint64) + np.uint64(1)
            self.hashes[part] = mixed(prefix_hashes(letters, LETTER_BASE, self.starts[part] - base, self.ends[part] - base))
            at = stop

    def phrases(self, length: int, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words and both fingerprints of all phrases of ``length`` words, apart for each language."""
        at = np.arange(max(len(self.hashes) - max(length, 1) + 1, 0))
        if length:
            at = at[self.pieces[at] == self.pieces[at + length - 1]]
        salt = langs[self.docs[at]] + np.uint64(length)
        prints = [mixed(prefix_hashes(self.hashes, base, at, at + length) + salt) for base in WORD_BASES]
        return at, prints[0] >> np.uint64(64 - FINGERPRINT_BITS), prints[1]

    def text(self, first: int, length: int) -> bytes:
        return b" ".join(LOWER[self.bytes[self.starts[i] : self.ends[i]]].tobytes() for i in range(first, first + length))


def lang_salts(langs: list[str]) -> np.ndarray:
    """A number for each row's language."""
    known = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in set(langs)}
    return np.array([known[lang] for lang in langs], np.uint64)


def map_place(prints: np.ndarray) -> np.ndarray:
    return mixed(prints) >> np.uint64(64 - MAP_BITS)


def _count(docs: DataFrame, lengths: tuple[int, ...], known) -> DataFrame:
    """``words, print, n, doc, check`` of all phrases of ``lengths`` words that could be frequent.

    ``doc`` is the key of a document that holds the phrase, and ``check`` adds up the second
    fingerprints of all its occurrences. ``known`` is the broadcast map of the phrases one word
    shorter.
    """

    def count(batches):
        held: dict[int, list] = {length: [] for length in lengths}

        def add_up(length: int) -> None:
            prints, ns, keys, checks = (np.concatenate(column) for column in zip(*held[length]))
            order = np.argsort(prints)
            prints = prints[order]
            new = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
            held[length] = [(prints[new], np.add.reduceat(ns[order], new), keys[order[new]], np.add.reduceat(checks[order], new, dtype=np.uint32))]

        def passed_on(length: int):
            prints, ns, keys, checks = held[length].pop()
            for at in range(0, len(prints), 100_000):
                part = slice(at, at + 100_000)
                columns = [np.full(len(prints[part]), length, np.int32), prints[part].view(np.int64), ns[part], keys[part], checks[part].view(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["words", "print", "n", "doc", "check"])

        bits = None if known is None else known.value
        for batch in slices(batches):
            words, langs, keys = Words(batch.column("body")), lang_salts(batch.column("lang").to_pylist()), batch.column("doc").to_numpy()
            for length in lengths:
                at, prints, seconds = words.phrases(length, langs)
                if bits is not None and len(at):
                    starts, shorter, _ = words.phrases(length - 1, langs)
                    frequent = np.zeros(len(words.starts) + 1, bool)
                    frequent[starts] = marked(bits, shorter)
                    both = frequent[at] & frequent[at + 1]
                    at, prints, seconds = at[both], prints[both], seconds[both]
                if len(at):
                    held[length].append((prints, np.ones(len(at), np.int64), keys[words.docs[at]], seconds.astype(np.uint32)))
                if sum(len(part[0]) for part in held[length]) > HELD:
                    add_up(length)
                    if len(held[length][0][0]) > HELD // 2:
                        yield from passed_on(length)
        for length in lengths:
            if held[length]:
                add_up(length)
                yield from passed_on(length)

    parts = docs.mapInArrow(count, "words int, print long, n long, doc int, check int")
    return parts.groupBy("words", "print").agg(F.sum("n").alias("n"), F.min("doc").alias("doc"), F.sum("check").alias("check"))


def _bit_map(spark: SparkSession, frequent: DataFrame):
    """The broadcast bit map of the ``frequent`` fingerprints, at most ``2 ** MAP_BITS`` bits."""

    def places(batches):
        for batch in batches:
            place = map_place(batch.column("print").to_numpy().view(np.uint64))
            words, bits = place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (words, bits)], ["word", "bits"])

    words = frequent.select("print").mapInArrow(places, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    found, out = words.toPandas(), np.zeros(2 ** (MAP_BITS - 6), np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return spark.sparkContext.broadcast(out.view(np.uint8))


def _written_out(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``words, print, lang, phrase, n`` of the ``frequent`` fingerprints, found again in their documents.

    ``sure`` tells that all occurrences have the phrase's second fingerprint too.
    """

    def search(batches):
        for batch in batches:
            words, langs = Words(batch.column("body")), batch.column("lang").to_pylist()
            salts, found = lang_salts(langs), {}
            wanted = {(doc, w["words"], w["print"]): (w["n"], w["check"]) for doc, row in enumerate(batch.column("wanted").to_pylist()) for w in row}
            sought = np.array([key[2] for key in wanted], np.int64).view(np.uint64)
            for length in range(MAX_WORDS + 1):
                at, prints, seconds = words.phrases(length, salts)
                hits = np.flatnonzero(np.isin(prints, sought))
                rows = zip(words.docs[at[hits]].tolist(), prints[hits].view(np.int64).tolist(), seconds[hits].tolist(), at[hits].tolist())
                for doc, own, second, first in rows:
                    key = doc, length, own
                    if key in wanted and not (key in found and found[key][0]):
                        n, check = wanted[key]
                        found[key] = (n * second - check) % 2**32 == 0, first
            out = [
                (length, own, sure, langs[doc], words.text(first, length).decode("utf-8", "replace"), wanted[doc, length, own][0])
                for (doc, length, own), (sure, first) in found.items()
            ]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=schema.names), schema=schema, preserve_index=False)

    schema = pa.schema(
        [("words", pa.int32()), ("print", pa.int64()), ("sure", pa.bool_()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())]
    )
    wanted = frequent.groupBy("doc").agg(F.collect_list(F.struct("words", "print", "n", "check")).alias("wanted"))
    places = docs.join(bounded_broadcast(stage(wanted, "phrase-documents")), "doc").select("body", "lang", "wanted")
    found = places.mapInArrow(search, "words int, print long, sure boolean, lang string, phrase string, n long")
    # Several documents may have the same key.
    best = found.groupBy("words", "print").agg(F.max(F.struct("sure", "lang", "phrase", "n")).alias("best"))
    return stage(best.select("words", "print", "best.*"), "written-phrases")


def _recounted(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The same for fingerprints that several phrases share, by counting the phrases themselves."""
    known = _bit_map(docs.sparkSession, shared)

    def count(batches):
        for batch in slices(batches):
            words, langs, counts = Words(batch.column("body")), batch.column("lang").to_pylist(), Counter()
            salts = lang_salts(langs)
            for length in range(MAX_WORDS + 1):
                at, prints, _ = words.phrases(length, salts)
                hit = marked(known.value, prints)
                for first, own in zip(at[hit].tolist(), prints[hit].view(np.int64).tolist()):
                    counts[langs[words.docs[first]], words.text(first, length).decode("utf-8", "replace"), length, own] += 1
            rows = pd.DataFrame([(*key, n) for key, n in counts.items()], columns=schema.names)
            yield pa.RecordBatch.from_pandas(rows, schema=schema, preserve_index=False)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int64()), ("print", pa.int64()), ("n", pa.int64())])
    found = docs.mapInArrow(count, "lang string, phrase string, words long, print long, n long")
    counts = found.groupBy("lang", "phrase", "words", "print").agg(F.sum("n").alias("n"))
    return counts.join(shared.select("words", "print"), ["words", "print"], "left_semi").select("lang", "phrase", "words", "n")


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to ``MAX_WORDS`` words that occur ``min_count`` times.

    The phrase of no words stands for all words of its language together.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(text).alias("body"), F.coalesce(lang, F.lit(UNKNOWN_LANG)).alias("lang"), F.hash(doc_id, text, lang).alias("doc")
    )
    frequent, known = None, None
    for lengths in ((0, 1), *[(length,) for length in range(2, MAX_WORDS + 1)]):
        counts = _count(rows, lengths, known).where((F.col("n") >= min_count) | (F.col("words") == 0))
        counts = stage(counts, "phrase-counts")
        if known is not None:
            known.unpersist()
        known = _bit_map(spark, counts.where(F.col("words") == lengths[-1]))
        frequent = counts if frequent is None else frequent.union(counts)
    known.unpersist()
    found = _written_out(rows, frequent)
    written, shared = found.where("sure").select("lang", "phrase", "words", "n"), found.where("NOT sure")
    if not shared.isEmpty():
        written = written.union(_recounted(rows, shared).where(F.col("n") >= min_count))
    return stage(written, "phrases")


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("split", F.lit(first) if isinstance(first, int) else first, length), " ")


def collocations(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts suggest.

    ``phrases`` comes from ``frequent_phrases``. A phrase is cut in two where that explains it best:
    ``score`` is the least of ``1000 * a * n / (l * r)``, rounded down, where ``a``, ``l`` and ``r``
    count the phrase and its parts and ``n`` all words. Phrases that only occur inside a longer
    frequent phrase are left out.
    """
    counts = phrases.select("lang", "phrase", F.col("n").alias("count"))
    longer = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("split"))
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words").cast("int")).alias("right"))
    known = bounded_broadcast(counts)
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.toDF("lang", side, name), ["lang", side])
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    scored = cuts.join(totals, "lang").withColumn(
        "score", F.expr("(1000 * cast(a AS decimal(16,0)) * cast(n AS decimal(16,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")

    inner = longer.where("words > 2").select("lang", "a", "split", F.explode(F.sequence(F.lit(2), F.col("words").cast("int") - 1)).alias("length"), "words")
    inner = inner.select("lang", "a", "split", "length", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - F.col("length") + 1)).alias("first"))
    covered = inner.groupBy("lang", _part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("covered"))
    free = best.join(covered, ["lang", "phrase"], "left").where("covered IS NULL OR covered < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(frequent_phrases(read_spread(spark, base_dir, "documents")))
