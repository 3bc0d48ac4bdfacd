"""Packing: fill training sequences with documents that are about the same things.

Documents are tokenised, sorted by the tokens that set them apart most and cut into
shards, so documents on one subject share a shard. Each shard holds an inverted index
with BM25 weights, whose document frequencies cover the whole corpus. A sequence
starts with a seed document; the index returns the unused documents most like it,
which fill the sequence one after another. The one that reaches the end is cut
there and goes on as the seed of the next sequence, so only a shard's last
sequence is padded.

A null text is empty: its document consists of the end token. Repeated documents
are all packed.
"""

import os
import re
from itertools import accumulate, chain, repeat
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm.common import read_spread, stage

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
SHARD_TOKENS = 3_000_000
# Tokens of a seed that are looked up, and neighbours that are returned at a time.
QUERY_TERMS = 24
NEIGHBOURS = 64
# Heaviest tokens by which documents are sorted into shards.
SUBJECT_TERMS = 3
K1, B = 1.2, 0.75
# Words whose ids a Python worker remembers, about 60 MB.
KNOWN_WORDS = 300_000
# Texts that are encoded together, so that a word they share is looked up once.
TEXTS = 2500
# Stands for characters that are not letters.
OTHER = "\n"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Letters(dict):
    """What a tokenizer makes of each letter before its model reads a word, for ``str.translate``.

    Other characters, and letters that it does not simply take into the word, give ``OTHER``.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.normal, self.cutter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def _read(self, text: str) -> list[str]:
        text = self.normal.normalize_str(text) if self.normal else text
        return [part for part, _ in self.cutter.pre_tokenize_str(text)] if self.cutter else [text]

    def __missing__(self, code: int) -> str:
        read = self._read(f"a{chr(code)}a")
        # Later scripts have letters that merge with their neighbours.
        simple = code < 0x1100 and chr(code).isalpha() and self._read("aa") == ["aa"] and len(read) == 1
        self[code] = read[0][1:-1] if simple else OTHER
        return self[code]


class Encoder:
    """Token ids of texts as unsigned integers of ``width`` bytes.

    With a tokenizer that drops white space, words do not depend on each other
    and each distinct word is encoded once. If it also parts letters from signs, or
    ignores case, words of letters are encoded apart from signs that end them, or in
    lower case. Other tokenizers, and texts with separators or special strings that
    it may treat otherwise, are encoded whole. ``known`` holds the ids of words that
    were met before, and takes on new ones until it is full.
    """

    def __init__(self, definition: str, end: int, known: dict[str, bytes]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.model.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([end], self.dtype).tobytes()
        ids = lambda text: self.model.encode(text, add_special_tokens=False).ids
        self.by_word = ids(" one\n two ") == ids("one") + ids("two")
        special = [token.content for token in self.model.get_added_tokens_decoder().values()]
        self.odd = "|".join(["[\x1c-\x1f]", *map(re.escape, special)])
        # An apostrophe can belong to the letters around it.
        self.signs = "".join(sign for sign in punctuation if sign != "'" and self._parts_from_letters(sign))
        normal, cutter = self.model.normalizer, self.model.pre_tokenizer
        self.ignores_case = normal is not None and normal.normalize_str(ascii_uppercase) == ascii_lowercase
        self.letters = Letters(self.model)
        self.known = known

    def _parts_from_letters(self, sign: str) -> bool:
        cutter = self.model.pre_tokenizer
        return cutter is not None and cutter.pre_tokenize_str("one" + sign)[0][0] == "one"

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        # The model alone takes a fraction of the time of the whole tokenizer.
        forms, model = [word.translate(self.letters) for word in words], self.model.model
        ids = [[token.id for token in model.tokenize(form)] if OTHER not in form else None for form in forms]
        rest = [i for i, known in enumerate(ids) if known is None]
        for i, encoded in zip(rest, self.model.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            ids[i] = encoded.ids
        flat = np.fromiter(chain.from_iterable(ids), self.dtype).tobytes()
        cuts = [0, *accumulate(len(i) * self.dtype.itemsize for i in ids)]
        return {word: flat[start:stop] for word, start, stop in zip(words, cuts, cuts[1:])}

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each of the different ``words``."""
        stems = pc.utf8_rtrim(words, characters=self.signs) if self.signs else words
        lower = pc.ascii_lower(stems) if self.ignores_case else stems
        ends = pc.replace_substring_regex(words, r"^\pL+", "")
        whole = pc.add(pc.binary_length(stems), pc.binary_length(ends))
        # Words of letters and then signs, if any; others stay whole.
        parted = pc.and_(pc.utf8_is_alpha(stems), pc.equal(whole, pc.binary_length(words)))
        parts = pa.concat_arrays([pc.if_else(parted, lower, words), pc.if_else(parted, ends, "")]).dictionary_encode()
        met = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [part for part in met if part not in self.known]
        room = max(0, KNOWN_WORDS - len(self.known))
        self.known.update(self._encode_words(new))
        ids = pa.array([self.known[part] for part in met], pa.binary()).take(parts.indices)
        for part in new[room:]:
            del self.known[part]
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        odd = pc.match_substring_regex(texts, self.odd if self.by_word else "")
        split = pc.utf8_split_whitespace(pc.if_else(odd, "", texts))
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).cast(pa.large_binary()).take(words.indices)
        # The ids of all words lie one after another; these are the places where a text's words begin.
        _, places, data = ids.buffers()
        firsts = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]
        cuts = np.frombuffer(places, np.int64)[firsts].tolist() if len(ids) else [0] * len(firsts)
        out = [data[start:stop].to_pybytes() + self.end if stop > start else self.end for start, stop in zip(cuts, cuts[1:])]
        for i in np.nonzero(odd.to_numpy(zero_copy_only=False))[0].tolist():
            whole = self.model.encode(texts[i].as_py(), add_special_tokens=False).ids
            out[i] = np.array(whole, self.dtype).tobytes() + self.end
        return out


def tokenize(docs: DataFrame, tokenizer: str, doc_id: str, text: str, end: int) -> DataFrame:
    """``doc_id, deal, n, ids``: token ids, and a number that deals documents evenly."""
    with open(tokenizer, encoding="utf-8") as file:
        # A worker keeps a broadcast value from one task to the next, and so the words it has met.
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), {}))

    def run(batches):
        definition, known = shared.value
        encoder, at = Encoder(definition, end, known), 7919 * TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                ids = encoder.encode(part["body"])
                sizes = [len(i) // encoder.dtype.itemsize for i in ids]
                deal = pa.array(range(at, at + len(ids)), pa.int64())
                columns = [part["doc_id"], deal, pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "deal", "n", "ids"])
                at += len(ids)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body"))
    return rows.mapInArrow(run, f"doc_id {kind}, deal long, n long, ids binary")


def document_frequencies(tokens: DataFrame, dtype: str, vocabulary: int) -> dict[int, int]:
    """In how many documents each token occurs; at most one entry per vocabulary entry."""

    def count(frames):
        total, last = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
        for frame in frames:
            for document in frame["ids"]:
                ids = np.frombuffer(document, dtype)
                places = np.arange(len(ids))
                # Each token keeps one of its places, and is counted there.
                last[ids] = places
                total[ids[last[ids] == places]] += 1
        token = np.nonzero(total)[0]
        yield pd.DataFrame({"token": token, "n": total[token]})

    sums = tokens.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {r.token: r.n for r in sums.collect()}


def bm25(ids: np.ndarray, rarity: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct tokens and their weights."""
    term, n = np.unique(ids, return_counts=True)
    norm = K1 * (1 - B + B * len(ids) / mean_length)
    return term, (rarity[term] * n * (K1 + 1) / (n + norm)).astype(np.float32)


def by_subject(tokens: DataFrame, dtype: str, rarity: np.ndarray, shared: np.ndarray, mean_length: float) -> DataFrame:
    """``tokens`` with a ``subject``: the heaviest tokens that other documents hold too."""
    known = tokens.sparkSession.sparkContext.broadcast((rarity, shared))

    def subjects(documents: pd.Series) -> pd.Series:
        weights, common = known.value
        out = []
        for ids in documents:
            term, weight = bm25(np.frombuffer(ids, dtype), weights, mean_length)
            weight = np.where(common[term], weight, 0)
            out.append(term[np.argsort(-weight, kind="stable")[:SUBJECT_TERMS]].tolist())
        return pd.Series(out)

    return tokens.withColumn("subject", F.pandas_udf(subjects, "array<int>")("ids"))


class ShardIndex:
    """An inverted index of one shard's documents, with BM25 weights."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        terms, owners, weights = [], [], []
        for i, ids in enumerate(docs):
            term, weight = bm25(ids, rarity, mean_length)
            terms.append(term)
            owners.append(np.full(len(term), i, np.int32))
            weights.append(weight)
        self.queries = [t[np.argsort(-w, kind="stable")[:QUERY_TERMS]] for t, w in zip(terms, weights)]
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable")
        self.owners, self.weights = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self.starts = np.searchsorted(term[order], np.arange(len(rarity) + 1))
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, seed: int) -> list[int]:
        """The unused documents most like ``seed``, best first."""
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in self.queries[seed].tolist()]
        near = np.concatenate([self.owners[s] for s in spans])
        score = np.bincount(near, np.concatenate([self.weights[s] for s in spans]), len(self.unused))
        score[~self.unused] = 0
        top = np.argpartition(-score, NEIGHBOURS)[:NEIGHBOURS] if len(score) > NEIGHBOURS else np.arange(len(score))
        top = top[score[top] > 0]
        return top[np.lexsort((top, -score[top]))].tolist()


def fill_sequences(docs: list[np.ndarray], index: ShardIndex, room: int):
    """(document, start, length, sequence, offset) of every piece."""
    sequence, offset, seed, following = 0, 0, None, None
    first_unused = iter(range(len(docs)))
    for _ in repeat(None, len(docs)):
        doc = next((d for d in following or () if index.unused[d]), None)
        if seed is not None and doc is None:
            # The index returns some neighbours at a time; more may be left.
            following = iter(index.neighbours(seed))
            doc = next(following, None)
        if doc is None:
            doc = next(d for d in first_unused if index.unused[d])
            following = None
        if seed is None or following is None:
            seed, following = doc, None
        index.unused[doc] = False
        start = 0
        while start < len(docs[doc]):
            length = min(room - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == room:
                sequence, offset = sequence + 1, 0
                # What is left of the document starts the next sequence.
                seed, following = (doc if start < len(docs[doc]) else None), None


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end: int = END_TOKEN,
) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``sequence_tokens`` tokens.

    Returns a row for every piece of a document: ``doc_id, start, length, ids``
    (unsigned 32-bit, little-endian), ``doc_tokens, sequence_id, offset``. Other
    columns of ``docs`` are ignored. ``tokenizer`` is a definition file; it
    defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or tokenizer_file()
    model = Tokenizer.from_file(path)
    dtype = "<u2" if model.get_vocab_size() <= 1 << 16 else "<u4"
    tokens = stage(tokenize(docs, path, doc_id, text, end), "tokens")
    total, count = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequencies = document_frequencies(tokens, dtype, max(end, *model.get_vocab().values()) + 1)
    rarity = np.zeros(max(frequencies, default=0) + 1, np.float32)
    for token, n in frequencies.items():
        rarity[token] = np.log(1 + (count - n + 0.5) / (n + 0.5))
    mean_length = total / max(count, 1)

    def pack(frames):
        parts = [frame for frame in frames if len(frame)]
        if parts:
            yield pack_shard(pd.concat(parts), TaskContext.get().partitionId())

    def pack_shard(shard: pd.DataFrame, number: int) -> pd.DataFrame:
        shard = shard.sort_values("deal", ignore_index=True)
        own = [np.frombuffer(ids, dtype) for ids in shard["ids"]]
        pieces = list(fill_sequences(own, ShardIndex(own, rarity, mean_length), sequence_tokens))
        doc, start, length, sequence, offset = map(np.array, zip(*pieces))
        return pd.DataFrame({
            "doc_id": shard["doc_id"].iloc[doc].array,
            "start": start,
            "length": length,
            "ids": [own[d][s : s + n].astype("<u4").tobytes() for d, s, n, *_ in pieces],
            "doc_tokens": shard["n"].to_numpy()[doc],
            "sequence_id": sequence + (number << 32),
            "offset": offset,
        })

    shards = int(total // SHARD_TOKENS) + 1
    kind = tokens.schema["doc_id"].dataType.simpleString()
    if shards > 1:
        shared = np.zeros(len(rarity), bool)
        shared[[token for token, n in frequencies.items() if n > 1]] = True
        tokens = stage(by_subject(tokens, dtype, rarity, shared, mean_length), "subjects")
        # The last column splits subjects that are larger than a shard.
        dealt = tokens.repartitionByRange(shards, "subject", "deal").drop("subject")
    else:
        dealt = tokens.repartition(1)
    return dealt.mapInPandas(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_spread(spark, base_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
