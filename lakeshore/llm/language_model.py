"""Language-model scores: how probable each whole document is.

The model factors the next word into its class and the word within the class.
A gated recurrent network predicts the class from everything before it in the
document. The commonest words and the end of a document are classes of their
own; other words are classed by their ending. Within a class, words are as
likely as they are frequent in the training documents, with some of the
probability kept for words that were never seen there.

Frequencies are counted over all training documents, and the network learns from
each of them once: they are dealt over a few rounds, in which tasks train copies of
it on their own documents, and the copies are averaged after every round. Common words, a bounded number, are known
to every task; the counts of all others are joined to the documents' rare words.

Words are separated by ASCII white space after A-Z are lower-cased, and every
document ends with one more token. A null text is empty: it has only its end.
Equal rows (same id and text) are scored alike. Without training documents all
words are unknown and the base score takes the training counts as zero.
"""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_spread, stage
from lakeshore.llm.recurrent import END, GatedNetwork

HIDDEN = 32
# Words known to every task, and how many of them are classes of their own.
COMMON_WORDS = 200_000
OWN_CLASS = 95
ENDINGS = 96
# Count that a seen word gives up for unseen ones.
DISCOUNT = 0.5
# The training documents are dealt over so many rounds.
ROUNDS = 4
TASK_TOKENS = 400_000
# Tokens a task scores together, and distinct words it counts before passing them on.
SCORE_TOKENS = 1_500_000
COUNT_WORDS = 400_000


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def ending(word: bytes) -> int:
    """The class of a word that is not a class of its own, by its last characters."""
    return 1 + OWN_CLASS + zlib.crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word, class, n`` over all ``docs``; tasks add up their own documents first."""

    def count(frames):
        counts: Counter = Counter()

        def flush():
            words = list(counts)
            out = pd.DataFrame({"word": [w.decode("utf-8", "replace") for w in words], "class": [ending(w) for w in words], "n": list(counts.values())})
            counts.clear()
            return out

        for frame in frames:
            for body in frame["body"]:
                counts.update(split_words(body))
                if len(counts) > COUNT_WORDS:
                    yield flush()
        if counts:
            yield flush()

    parts = docs.select(F.col(text).alias("body")).mapInPandas(count, "word string, class long, n long")
    return parts.groupBy("word", "class").agg(F.sum("n").alias("n"))


class Vocabulary:
    """What tasks know of the words: classes, and log-probabilities of common words."""

    def __init__(self, common: list[tuple[str, int]], classes: dict[int, tuple[int, int]], train_docs: int):
        own = {word for word, _ in common[:OWN_CLASS]}
        in_class = dict(classes)
        for word, n in common[:OWN_CLASS]:
            total, words = in_class[ending(word.encode())]
            in_class[ending(word.encode())] = total - n, words - 1
        self.words = {word.encode("utf-8", "surrogatepass"): i for i, (word, _) in enumerate(common)}
        self.in_class = {c: in_class.get(c, (0, 0)) for c in range(1 + OWN_CLASS, 1 + OWN_CLASS + ENDINGS)}
        self.tokens = sum(n for n, _ in classes.values()) + train_docs
        self.distinct = sum(w for _, w in classes.values()) + (train_docs > 0)
        self.classes = np.array([1 + i if word in own else ending(word.encode()) for i, (word, _) in enumerate(common)], np.int16)
        counts = np.array([n for _, n in common], float)
        self.base = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))
        self.base_end = float(np.log10((train_docs + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))))
        totals = np.array([self.in_class.get(c, (0, 0))[0] for c in self.classes.tolist()], float)
        self.within = np.where(self.classes <= OWN_CLASS, 0.0, np.log10(np.maximum(counts - DISCOUNT, 1e-9) / (totals + 1)))
        shares = np.ones(1 + OWN_CLASS + ENDINGS)
        shares[END] += train_docs
        shares[1 : 1 + len(own)] += counts[: len(own)]
        shares[1 + OWN_CLASS :] += [total for total, _ in self.in_class.values()]
        self.shares = shares

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Numbers of the common words (-1 for others), the classes with the end, and the other words."""
        known = np.array([self.words.get(w, -1) for w in words] or [], np.int64)
        classes = np.zeros(len(words) + 1, np.int16)
        classes[:-1] = self.classes[known] if len(self.classes) else 0
        other = np.nonzero(known < 0)[0].tolist()
        rare = [words[i] for i in other]
        classes[other] = [ending(w) for w in rare]
        return known, classes, rare


def read_vocabulary(counts: DataFrame, train_docs: int) -> Vocabulary:
    """The commonest words, at most ``COMMON_WORDS``, and the totals of each class."""
    least, total = 1, 0
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).collect():
        total += row.words
        if total > COMMON_WORDS:
            least = row.n + 1
            break
    common = sorted(((r.word, r.n) for r in counts.where(F.col("n") >= least).collect()), key=lambda r: (-r[1], r[0]))
    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    return Vocabulary(common, {r["class"]: (r.n, r.words) for r in sums}, train_docs)


def _shared(spark: SparkSession, vocabulary: Vocabulary):
    """A function that gives tasks the vocabulary; only plain values are broadcast."""
    values = spark.sparkContext.broadcast(vars(vocabulary))

    def load() -> Vocabulary:
        out = object.__new__(Vocabulary)
        out.__dict__.update(values.value)
        return out

    return load


def train_network(docs: DataFrame, text: str, vocabulary: Vocabulary) -> GatedNetwork:
    """Fit the network on ``docs`` by averaging copies trained in parallel."""
    load = _shared(docs.sparkSession, vocabulary)

    def encode(frames):
        known = load()
        for frame in frames:
            codes = [known.encode(split_words(body))[1] for body in frame["body"]]
            yield pd.DataFrame({"turn": frame["turn"], "codes": [c.tobytes() for c in codes], "n": [len(c) for c in codes]})

    rows = docs.select(F.col(text).alias("body"), F.pmod(F.xxhash64(text), F.lit(ROUNDS)).alias("turn"))
    lessons = stage(rows.mapInPandas(encode, "turn long, codes binary, n long"), "lessons")
    tokens = lessons.agg(F.sum("n")).first()[0] or 0
    tasks = int(tokens // (ROUNDS * TASK_TOKENS)) + 1
    network = GatedNetwork.start(vocabulary.shares, HIDDEN)
    shapes = {name: w.shape for name, w in network.weights.items()}
    for turn in range(ROUNDS):
        weights, rate = network.weights, 0.01 / (1 + turn)

        def learn(frames, weights=weights, rate=rate):
            own, seen = GatedNetwork({name: w.copy() for name, w in weights.items()}), 0
            batch, size = [], 0
            for frame in frames:
                for codes in frame["codes"]:
                    batch.append(np.frombuffer(codes, np.int16))
                    size += len(batch[-1])
                    if size > TASK_TOKENS:
                        seen += own.train(batch, rate)
                        batch, size = [], 0
            seen += own.train(batch, rate)
            if seen:
                flat = np.concatenate([own.weights[name].ravel() for name in own.NAMES]).astype(float)
                yield pd.DataFrame({"place": np.arange(len(flat)), "total": flat * seen, "seen": float(seen)})

        part = lessons.where(F.col("turn") == turn).select("codes").repartition(tasks)
        mean = part.mapInPandas(learn, "place long, total double, seen double").groupBy("place")
        found = mean.agg((F.sum("total") / F.sum("seen")).alias("w")).toPandas().sort_values("place")["w"].to_numpy()
        if len(found):
            cuts = np.cumsum([int(np.prod(shapes[name])) for name in network.NAMES])[:-1]
            network = GatedNetwork({name: w.reshape(shapes[name]) for name, w in zip(network.NAMES, np.split(found, cuts))})
    return network


def score_documents(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all ``docs`` by a model of those where ``learn_from`` holds.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is that of a smoothed unigram model, for comparison. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("body"), F.coalesce(learn_from, F.lit(True)).alias("learned")
    )
    lessons = rows.where("learned")
    counts = stage(count_words(lessons, "body"), "word-counts")
    vocabulary = read_vocabulary(counts, lessons.count())
    weights = train_network(lessons, "body", vocabulary).weights
    load = _shared(spark, vocabulary)
    fields = "key long, word string, class long, n long, doc_id long, learned boolean, copies long, n_tokens long, n_known long, base double, score double"

    def score(frames):
        known, network = load(), GatedNetwork(weights)
        docs, codes, rare, size = [], [], [], 0

        def flush():
            gains = network.score(codes) / np.log(10)
            table = pd.DataFrame(docs, columns=["key", "doc_id", "learned", "n_tokens", "n_known", "base", "score"])
            # No word starts with a space, so these rows meet no count and are spread evenly.
            table = table.assign(score=table["score"] + gains, word=" " + table["key"].astype(str), copies=1, n=0, **{"class": 0})
            words = pd.DataFrame(rare, columns=["key", "word", "class", "n"])
            words = words.assign(doc_id=None, learned=None, copies=0, n_tokens=0, n_known=0, base=0.0, score=0.0)
            docs.clear(), codes.clear(), rare.clear()
            return [t[names] for t in (table, words)]

        names = [f.split()[0] for f in fields.split(", ")]
        for frame in frames:
            for key, doc_id, learned, body in zip(frame["key"], frame["doc_id"], frame["learned"], frame["body"]):
                words = split_words(body)
                numbers, classes, others = known.encode(words)
                common = numbers[numbers >= 0]
                base, within = known.base[common].sum() + known.base_end, known.within[common].sum()
                docs.append((key, doc_id, learned, len(classes), len(common) + (known.tokens > 0), base, within))
                codes.append(classes)
                rare += [(key, w.decode("utf-8", "replace"), ending(w), n) for w, n in Counter(others).items()]
                size += len(classes)
                if size > SCORE_TOKENS:
                    yield from flush()
                    size = 0
        if docs:
            yield from flush()

    scored = rows.select(F.xxhash64("doc_id", "body").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "learned", "body").mapInPandas(score, fields)
    classes = spark.createDataFrame(
        [(int(c), float(total), float(words)) for c, (total, words) in vocabulary.in_class.items()], "class long, total double, words double"
    )
    seen = counts.select("word", F.col("n").alias("seen"))
    # The classes are a fixed, small number.
    met = scored.join(seen, "word", "left").join(F.broadcast(classes), "class", "left")
    all_tokens = F.lit(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1))
    rare_base = F.col("n") * F.log10((F.coalesce("seen", F.lit(0)) + 0.1) / all_tokens)
    share = F.coalesce(F.col("seen") - DISCOUNT, F.col("words") * DISCOUNT + 1) / (F.col("total") + 1)
    rare_score = F.when(F.col("n") > 0, F.col("n") * F.log10(share)).otherwise(0.0)
    sums = met.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"),
        F.bool_or("learned").alias("learned"),
        F.sum("copies").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare_base).alias("base_score"),
        F.sum(F.col("score") + rare_score).alias("score"),
    )
    return sums.select(
        "doc_id",
        "learned",
        *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")],
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen the held-out tenth."""
    docs = read_spread(spark, base_dir, "documents")
    scored = score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
