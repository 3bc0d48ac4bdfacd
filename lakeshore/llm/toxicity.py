"""Toxicity scores from a subsequence string kernel over words.

Two words are similar if they share subsequences of three characters; a
subsequence counts less the longer the stretch it spans, so an insult is still
recognised with characters inserted, left out or swapped for others. A support
vector machine separates insults from other words. It sees the kernel through
its values at some landmark words (the Nystrom method). A document is as toxic
as its worst word; sentences are not judged, so a toxic phrase of ordinary words
is not recognised. The second worst word
counts too, as one odd word alone is often harmless. A repeated word fills both places.

Labels belong to whole documents, so training first looks for witnesses: words
that occur in toxic documents far more often than by chance. Witnesses are the
positive examples, the words of clean documents the negative ones.

Null and empty texts have no words and get the score of a text with nothing
toxic in it. Without any toxic or any clean training document every score is 0.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import batch_function, labelled_sample, read_spread
from lakeshore.llm.simhash import close_links, fingerprint
from lakeshore.sources.tables import read_table

# At most this many labelled documents of each class are used for training.
TRAIN_DOCS = 3_000
LANDMARKS = 300
NEGATIVES = 10_000
# Standard deviations above chance from which a word can be a witness.
TYPICAL = 5.0
DECAY = 0.6
MAX_SPAN = 5
PIECE_CHARS = 24
# Scores of words that a task keeps.
CACHE_WORDS = 400_000

_NOT_ALNUM = re.compile(r"[^\w\s]+|_+")
_SPELLED_OUT = re.compile(r"(?<!\S)\S(?:\s\S(?!\S)){3,}")
_STEPS = [(i, i + j) for i in range(1, MAX_SPAN) for j in range(1, MAX_SPAN - i + 1)]


def text_words(text: str | None) -> list[str]:
    """Words without punctuation, repeated ones twice; letters set apart by spaces are also joined."""
    plain = _NOT_ALNUM.sub("", (text or "").lower())
    words = Counter(plain.split())
    words.update("".join(run.split()) for run in _SPELLED_OUT.findall(plain))
    half = PIECE_CHARS // 2
    long = [word for word in words if len(word) > PIECE_CHARS]
    for word in long:
        pieces = {word[i : i + PIECE_CHARS] for i in range(0, len(word) - half, half)}
        words.update(dict.fromkeys(pieces, words.pop(word)))
    return [word for word, n in words.items() for _ in range(min(n, 2))]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised kernel features of each word: (word number, subsequence, weight).

    Characters are mapped to 64 codes, so a subsequence is one of 64**3.
    """
    text = "".join(f"\n{word}\r" for word in words)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    codes = np.where((chars >= 97) & (chars <= 122), chars - 96, 27 + chars % 37).astype(np.int64)
    keys, weights = [], []
    for i, j in _STEPS:
        n = len(codes) - j
        if n <= 0:
            continue
        same = owner[:n] == owner[j:]
        key = (owner[:n] << 18) | (codes[:n] << 12) | (codes[i : i + n] << 6) | codes[j:]
        keys.append(key[same])
        weights.append(np.full(int(same.sum()), DECAY ** (j + 1), np.float32))
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    weight = np.bincount(place, np.concatenate(weights))
    word = key >> 18
    norm = np.sqrt(np.bincount(word, weight**2, len(words)))
    return word, key & (64**3 - 1), weight / norm[word]


@dataclass
class ToxicWords:
    """A linear function of a word's features, and its calibration for documents."""

    weights: np.ndarray
    bias: float
    slopes: tuple[float, float] = (1.0, 1.0)
    offset: float = 0.0

    def score_words(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty(0)
        word, feature, weight = subsequences(words)
        return np.bincount(word, weight * self.weights[feature], len(words)) + self.bias

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(worst @ np.array(self.slopes) + self.offset, -30, 30)))


def worst_two(scores: Iterable[float]) -> list[float]:
    """The two highest word scores; -1, a harmless word's score, stands for missing and lower ones."""
    return sorted([-1.0, -1.0, *scores])[:-3:-1]


def _kernel(words: list[str], landmarks: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Kernel values between ``words`` and landmarks; ``column`` says where a subsequence's weights are."""
    out = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 500):
        part = words[start : start + 500]
        word, feature, weight = subsequences(part)
        edges = np.searchsorted(word, np.arange(len(part)))
        out[start : start + 500] = np.add.reduceat(landmarks[:, column[feature]] * weight, edges, axis=1).T
    return out


def _support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss, by accelerated descent.

    Negative examples weigh ten times as much as positive ones in total: a
    document holds hundreds of words, and one false alarm condemns it.
    """
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.1 / (y > 0).sum(), 1 / (y < 0).sum())
    w = last = np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * slack))
    return w


def _calibrate(model: ToxicWords, worst: np.ndarray, toxic: np.ndarray) -> None:
    """Fit the sigmoid from a document's two worst words to the chance that it is toxic."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    want = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w, ridge = np.column_stack([worst, np.ones(len(worst))]), np.zeros(3), np.diag([1.0, 1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (p - want) + ridge @ w)
        w -= step * min(1, 2 / max(abs(step).max(), 1e-9))
    model.slopes, model.offset = (max(w[0], 1e-3), max(w[1], 0.0)), w[2]


def _without_copies(docs: list[tuple[int, list[str]]]) -> list[list[str]]:
    """One document of each group of near copies, whose words would all look typical."""
    marks = np.array([mark for mark, _ in docs], np.int64).view(np.uint64)
    extra = set(close_links(np.unique(marks), marks[:0], 6)[0].tolist())
    seen, kept = set(), []
    for mark, (_, words) in zip(marks.tolist(), docs):
        if mark not in extra and mark not in seen:
            seen.add(mark)
            kept.append(words)
    return kept


def train_on_words(toxic: list[list[str]], clean: list[list[str]], seed: int = 7) -> ToxicWords:
    """Fit the model on the words of toxic and clean documents."""
    if not any(toxic) or not any(clean):
        return ToxicWords(np.zeros(64**3), 0.0, offset=-30.0)
    in_toxic, in_clean = (Counter(word for words in docs for word in set(words)) for docs in (toxic, clean))
    base = len(toxic) / (len(toxic) + len(clean))

    def typical(word: str) -> float:
        """How much more often than by chance the word's documents are toxic."""
        n, k = in_toxic[word] + in_clean[word], in_toxic[word]
        return (k - n * base) / np.sqrt(n * base * (1 - base))

    # Words that merely keep an insult company are rarely among the most typical of their documents.
    degree, explains = {word: typical(word) for word in in_toxic}, Counter()
    for words in toxic:
        most = max(map(degree.__getitem__, words), default=0)
        explains.update(word for word in set(words) if degree[word] >= max(TYPICAL, most / 2))
    common = sorted((w for w, n in explains.items() if 2 * n > in_toxic[w]), key=lambda w: (-in_toxic[w], w))
    common = common or sorted({max(words, key=lambda w: (typical(w), w)) for words in toxic if words})
    rng = np.random.default_rng(seed)
    others = sorted(set(in_clean) - set(common))
    others = [others[i] for i in rng.permutation(len(others))[: 10 * NEGATIVES]]
    negatives = hard = others[:NEGATIVES]
    for _ in range(2):
        marks = common[: LANDMARKS // 2] + hard[: LANDMARKS // 2]
        word, feature, weight = subsequences(marks)
        used = np.unique(feature)
        # The last column stays empty, for subsequences that no landmark has.
        column = np.full(64**3, len(used))
        column[used] = np.arange(len(used))
        rows = np.zeros((len(marks), len(used) + 1))
        rows[word, column[feature]] = weight
        values, vectors = np.linalg.eigh(_kernel(marks, rows, column))
        keep = values > 1e-6
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        x = _kernel(common + negatives, rows, column) @ whiten
        w = _support_vectors(x, np.repeat([1.0, -1.0], [len(common), len(negatives)]))
        model = ToxicWords((rows.T @ (whiten @ w[:-1]))[column], float(w[-1]))
        # Then once more with the clean words that looked most toxic.
        scores = np.concatenate([model.score_words(others[i : i + 20_000]) for i in range(0, len(others), 20_000)])
        hard = [others[i] for i in np.argsort(-scores)[: NEGATIVES // 2]]
        negatives = hard + others[: NEGATIVES // 2]
    worst = np.array([worst_two(model.score_words(words).tolist()) for words in toxic + clean])
    _calibrate(model, worst, np.arange(len(worst)) < len(toxic))
    return model


def train_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicWords:
    """Fit the model on at most ``TRAIN_DOCS`` labelled documents of each class."""

    def summary(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"mark": [fingerprint(t) for t in texts], "words": [" ".join(text_words(t)) for t in texts]})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body"))
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("toxic"))
    sample = labelled_sample(rows, marked, "toxic", TRAIN_DOCS)
    summarise = batch_function("mark long, words string", lambda: summary)
    found = sample.select("label", summarise("body").alias("s")).select("label", "s.*").collect()
    classes = [[(r.mark, r.words.split()) for r in found if r.label == y] for y in (1, 0)]
    return train_on_words(*(_without_copies(sorted(c)) for c in classes))


def toxicity(spark: SparkSession, model: ToxicWords):
    """A column function from a text to its chance of being toxic."""
    shared = spark.sparkContext.broadcast(vars(model))

    def prepare():
        fitted, known = ToxicWords(**shared.value), {}

        def score(texts: pd.Series) -> pd.DataFrame:
            worst = np.empty((len(texts), 2))
            for start in range(0, len(texts), 500):
                docs = [text_words(t) for t in texts[start : start + 500]]
                new = list({w for words in docs for w in words if w not in known})
                if len(known) + len(new) > CACHE_WORDS:
                    known.clear()
                    new = list({w for words in docs for w in words})
                for i in range(0, len(new), 20_000):
                    known.update(zip(new[i : i + 20_000], fitted.score_words(new[i : i + 20_000]).tolist()))
                worst[start : start + 500] = [worst_two(map(known.__getitem__, words)) for words in docs]
            return pd.DataFrame({"score": fitted.probability(worst)})

        return score

    return batch_function("score double", prepare)


def training_labels(labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Labels of the four fifths of the documents that models may learn from."""
    return labels.where(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the held-out fifth's labels."""
    docs = read_spread(spark, base_dir, "documents")
    score = toxicity(spark, train_toxicity(docs, training_labels(read_table(spark, base_dir, "labels"))))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), score("text")["score"].alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
