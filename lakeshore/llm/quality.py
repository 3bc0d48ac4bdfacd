"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are fitted: one to documents
labelled good (the target), one to all documents (the raw text). A document's
importance is the ratio of its likelihoods under the two. Adding Gumbel noise to
the logarithms and taking the largest draws documents without replacement in
proportion to their importance.

Likelihoods are taken per n-gram and scaled to a text of ``SCALE_GRAMS``, so that
long documents are neither favoured nor punished. A short text says little about
itself; it is judged as if ``PRIOR_GRAMS`` typical good n-grams were added. Null and empty texts have no
n-grams and an importance of one. Repeated documents get the same importance and
noise, and ties at the end of the selection are broken by their text. Without
any document labelled good, all importances are one.
"""

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import labelled_sample, read_spread, stage, text_function
from lakeshore.operators.relational import row_positions
from lakeshore.sources.tables import read_table

BUCKETS = 16_384
SCALE_GRAMS = 200
PRIOR_GRAMS = 30
# N-grams of the raw model that smooth the target model, per bucket.
SMOOTHING = 5
# At most this many documents labelled good fit the target model.
TARGET_DOCS = 10_000

_TOKEN = re.compile(r"\w+|[^\w\s]+")


class Hashes(dict):
    """CRC-32 of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = code = zlib.crc32(word.encode("utf-8", "replace"))
        return code


def gram_buckets(text: str | None, hashes: Hashes, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words."""
    tokens = _TOKEN.findall(text or "")
    codes = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
    return np.concatenate([codes % np.uint64(buckets), (pairs ^ (pairs >> np.uint64(29))) % np.uint64(buckets)]).astype(np.int64)


def gram_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all ``docs`` fall into each bucket.

    Each task adds up its own documents, so it sends one row a bucket at most.
    """

    def count(frames):
        total, hashes = np.zeros(buckets, np.int64), Hashes()
        for frame in frames:
            for body in frame["body"]:
                np.add.at(total, gram_buckets(body, hashes, buckets), 1)
        used = np.nonzero(total)[0]
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    parts = docs.select(F.col(text).alias("body")).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def importance(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """``doc_id, body_hash, log_weight``: each document's log importance."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body"))
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("good"))
    good = labelled_sample(rows, marked, "good", TARGET_DOCS).where("label = 1")
    target, raw = gram_counts(good, "body"), gram_counts(rows, "body")
    ratio, typical = np.zeros(BUCKETS), 0.0
    if target.sum():
        # The target is smoothed with the raw model, as a bucket that the sample missed is not a bad sign.
        prior = (raw + 1) / (raw + 1).sum()
        wanted = (target + SMOOTHING * BUCKETS * prior) / (target.sum() + SMOOTHING * BUCKETS)
        ratio = np.log(wanted / prior)
        typical = float(wanted @ ratio)
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def prepare():
        gain, hashes = shared.value, Hashes()

        def weigh(body):
            grams = gram_buckets(body, hashes)
            if not len(grams):
                return (0.0,)
            mean = (float(gain[grams].sum()) + PRIOR_GRAMS * typical) / (len(grams) + PRIOR_GRAMS)
            return (mean * SCALE_GRAMS,)

        return weigh

    weigh = text_function("log_weight double", prepare)
    weighed = rows.select("doc_id", F.xxhash64("body").alias("body_hash"), weigh("body").alias("w"))
    return weighed.select("doc_id", "body_hash", "w.log_weight")


def resample(weighed: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """The ``share`` of the rows drawn by importance: Gumbel top-k over all rows.

    The noise is a hash of the row, so a repeated run draws the same documents.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "body_hash"), F.lit(2**52)) + 0.5) / float(2**52)
    noisy = weighed.withColumn("drawn_by", F.col("log_weight") - F.log(-F.log(uniform)))
    order = [F.desc("drawn_by"), F.col("doc_id"), F.col("body_hash")]
    keep = int(round(share * weighed.count()))
    return row_positions(noisy, order, "place").where(F.col("place") <= keep)


def quality_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn to look like those labelled good.

    As large a share of all documents is drawn as is good among the labelled ones.
    """
    labels = read_table(spark, base_dir, "labels")
    good = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    weighed = stage(importance(read_spread(spark, base_dir, "documents"), labels), "importance")
    return resample(weighed, 1.0 if good is None else good).select("doc_id", "log_weight", "place")
