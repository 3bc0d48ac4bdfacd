"""Benchmark decontamination: find passages of test items in documents.

A benchmark item is cut into windows of ten consecutive words. The windows are
searched for with Wu-Manber's multi-pattern method over words: a table says for
each pair of words how far the next possible end of a window is, so most
positions are skipped; a pair that ends a window selects the bucket of windows
with that ending, and a direct comparison confirms the occurrence.

Words are maximal runs of ASCII letters, digits and non-ASCII characters after
A-Z are lower-cased. Null and empty texts have no words and are never
contaminated. An item of fewer than ten words is one window; an item without
words has none. Items with the same id count once, and an item without an id
still marks words. Repeated documents are each reported.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, stage, text_function
from lakeshore.sources.tables import read_table

WINDOW_WORDS = 10
# Test items whose search tables are held by a task at once, in bytes of text.
TABLE_BYTES = 16_000_000

_WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
    for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text`` as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowTable:
    """Search tables for windows of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))

    def add(self, window: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            pair = window[end - self.block : end]
            self.shifts[pair] = min(self.shifts.get(pair, self.far), self.length - end)
        self.buckets[window[-self.block :]][window].add(item)

    def search(self, words: list[bytes]):
        """(start, end, items) of every occurrence, by start."""
        length, block, far = self.length, self.block, self.far
        shift_of, buckets = self.shifts.get, self.buckets
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block : end])
            shift = shift_of(pair, far)
            if shift:
                end += shift
                continue
            items = buckets[pair].get(tuple(words[end - length : end]))
            if items:
                yield end - length, end, items
            end += 1


def window_tables(items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS) -> list[WindowTable]:
    """Search tables for all windows of ``items``, one per window length."""
    tables: dict[int, WindowTable] = {}
    for item, text in items:
        words = split_words(text)
        length = min(window_words, len(words))
        if length:
            table = tables.setdefault(length, WindowTable(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start : start + length]), item)
    return list(tables.values())


def scan_text(text: str | None, tables: list[WindowTable]) -> tuple[int, list[dict], list[str]]:
    """Number of words, merged word ranges inside windows, and the items found."""
    words = split_words(text)
    spans, found = [], set()
    for table in tables:
        for start, end, items in table.search(words):
            spans.append((start, end))
            found |= items
    merged: list[dict] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return len(words), merged, sorted(found - {None})


_FOUND = "n_words long, passages array<struct<start: long, end: long>>, items array<string>"


def _scanners(benchmark: DataFrame, item_id: str, item_text: str, window_words: int) -> list:
    """Column functions that together search for all items.

    Each holds at most about ``TABLE_BYTES`` of items, so what is broadcast to a
    task stays bounded for a benchmark of any size. Larger ones take more passes.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = size // TABLE_BYTES + 1
    scanners = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == k)
        rows = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])

        def prepare(rows=rows):
            tables = window_tables(rows.value, window_words)
            return lambda text: scan_text(text, tables)

        scanners.append(text_function(_FOUND, prepare))
    return scanners


def _merge_passages(passages: Column) -> Column:
    """Sorted word ranges with overlapping and touching ones joined."""
    empty = F.lit([]).cast("array<struct<start: bigint, end: bigint>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joins = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(passages), empty, add)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Per document, where it repeats benchmark items and which ones.

    Returns ``doc_id, n_words, passages`` (merged word ranges, end exclusive)
    and ``items`` (ids as text, sorted). Other columns of ``docs`` are ignored.
    """
    scanners = _scanners(benchmark, item_id, item_text, window_words)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body"))
    if len(scanners) == 1:
        return rows.select("doc_id", scanners[0]("body").alias("found")).select("doc_id", "found.*")
    # Several passes: equal rows get equal results, so they are searched once.
    rows = rows.groupBy("doc_id", "body").agg(F.count(F.lit(1)).alias("copies"))
    key = F.xxhash64("doc_id", "body").alias("key")
    found = None
    for scan in scanners:
        part = stage(rows.select("doc_id", "copies", key, scan("body").alias("found")), "benchmark-pass")
        found = part if found is None else found.union(part)
    merged = found.groupBy("doc_id", "key", "copies").agg(
        F.max("found.n_words").alias("n_words"),
        _merge_passages(F.flatten(F.collect_list("found.passages"))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
    )
    return merged.select(
        "doc_id", "n_words", "passages", "items", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    ).drop("copy")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs``, all columns, without the documents that repeat a benchmark window."""
    *first, last = _scanners(benchmark, item_id, item_text, window_words)
    for scan in first:
        docs = stage(docs.where(F.size(scan(F.col(text))["passages"]) == 0), "benchmark-pass")
    return docs.where(F.size(last(F.col(text))["passages"]) == 0)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items it holds.

    ``n_hit`` counts the words inside any occurrence of a window; ``n_items`` and
    ``items_sha256`` stand for the items with occurring windows (the digest is
    over their ids, sorted as text and joined by commas).
    """
    found = find_benchmark_passages(
        read_spread(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )
