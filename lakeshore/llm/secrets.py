"""Secret scans: credentials left in texts and code.

Three patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings. On top of them, long tokens of letters and digits near a
sensitive word (such as ``auth`` or ``bearer``) are weighed by their novelty: how
many bytes they add to a zstandard frame whose dictionary holds the surrounding text
and identifiers common in code. Tokens without a digit count as names. Names and repeated values compress away; a random secret does
not, and is reported as ``novel``.

Offsets count code points, ends are exclusive. Null and empty texts hold no
secrets. Every row is scanned by itself, repeated rows included.
"""

import re
from collections.abc import Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, text_function

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SENSITIVE = re.compile(r"passw|passphrase|secret|token|credential|private|bearer|auth|api.?key|access.?key", re.IGNORECASE)
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_TOKEN_CHAR = re.compile(r"[A-Za-z0-9+/_=-]")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")

# How far from a sensitive word a candidate may be, before or after it, and how
# much text on each side of the candidate primes the dictionary.
CONTEXT_CHARS = 60
AROUND_CHARS = 2_000
# Bytes that a candidate must add to the frame, per character.
NOVELTY = 0.75

IDENTIFIERS = (
    "import export return function class public private static const string number boolean null true false "
    "username password passwd secret token api_key apiKey access_key accessKey client_id clientSecret "
    "authorization Authorization Bearer Basic credentials session_id sessionId user_id userId account "
    "host port localhost database connection config settings environment production development test "
    "example EXAMPLE placeholder changeme your_token_here your_api_key_here xxxxxxxxxxxxxxxx 0123456789 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ https://www.example.com/ application/json"
).encode()


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds after ``around``, per byte of it."""
    primed = zstandard.ZstdCompressionDict(
        IDENTIFIERS + b"\n" + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    packer = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_dict_id=False)
    body = candidate.encode("utf-8", "replace")
    return (len(packer.compress(body)) - len(packer.compress(b""))) / len(body)


def _tokens_near(text: str, word: re.Match, done: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the long tokens close to ``word``, from ``done`` on."""
    first = max(done, word.start() - CONTEXT_CHARS)
    # A token can begin before the stretch that it reaches into.
    while first > done and _TOKEN_CHAR.match(text, first - 1):
        first -= 1
    for m in _TOKEN.finditer(text, first, word.start()):
        # What touches the word is part of a name that holds it.
        if m.end() < word.start():
            yield m.span()
    for m in _TOKEN.finditer(text, max(done, word.end()), word.end() + CONTEXT_CHARS + 16):
        if m.start() - word.end() <= CONTEXT_CHARS:
            yield m.start(), _TOKEN.match(text, m.start()).end()


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind."""
    text = text or ""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in spans)
    done = 0
    for word in _SENSITIVE.finditer(text):
        for start, end in _tokens_near(text, word, done):
            if start < done:
                continue
            done = end
            value = text[start:end]
            if not (_DIGIT.search(value) and _LETTER.search(value)) or any(a < end and start < b for a, b in taken):
                continue
            around = text[max(0, start - AROUND_CHARS) : start] + "\n" + text[end : end + AROUND_CHARS]
            if novelty(value, around) >= NOVELTY:
                spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, secrets``: the spans found in each document; other columns are ignored."""

    def prepare():
        def spans(body):
            return ([{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(body)],)

        return spans

    find = text_function("secrets array<struct<kind: string, start: long, end: long>>", prepare)
    return docs.select(F.col(doc_id).alias("doc_id"), find(F.col(text)).alias("s")).select("doc_id", "s.secrets")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's secrets: counts by pattern and the spans as text.

    Spans read ``kind:start:end``, joined by commas. ``base_sha256`` is the
    digest of those that the three patterns found.
    """
    found = scan_secrets(read_spread(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "novel"],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("novel").alias("n_novel"),
    )
