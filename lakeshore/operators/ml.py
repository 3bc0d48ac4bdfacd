"""Machine-learning helpers on MLlib: deterministic splits, feature vectors and
evaluation metrics computed as distributed aggregations.

Models are fitted with MLlib estimators (distributed tree aggregation); metrics
are one-pass aggregates over the scored rows, so nothing but the fitted
coefficients and the final numbers reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def unit_hash(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) from ``seed`` and the key columns; the
    same key always gets the same number, under any partitioning or row order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def hash_split(
    df: DataFrame, key: Sequence[str], weights: Sequence[float], seed: int, names: Sequence[str] = ("train", "test")
) -> Column:
    """Split label per row: ``names[i]`` for the i-th share of ``weights``.

    Adding rows never moves existing ones, and the shares converge to the
    weights as the table grows.
    """
    total = float(sum(weights))
    u = unit_hash(seed, *key)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    label = F.lit(names[len(weights) - 1])
    for edge, name in reversed(list(zip(edges, names))):
        label = F.when(u < edge, F.lit(name)).otherwise(label)
    return label


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Rows with every feature non-null, with the features as one vector column.

    Rows holding a null feature are routed away first: the assembler would fail
    on them.
    """
    kept = df.dropna(subset=list(features))
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(kept)


def vector_columns(df: DataFrame, vec: str, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Flatten a vector column into one double column per name."""
    arr = vector_to_array(F.col(vec))
    return df.select(*keep, *[arr[i].alias(n) for i, n in enumerate(names)])


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, RMSE, R-squared, mean prediction and mean label, and RMSE over each
    mean (plain ratios), in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("ss_res"),
        F.avg(p).alias("mean_prediction"),
        F.avg(y).alias("mean_label"),
        F.var_pop(y).alias("var_y"),
    )
    rmse = F.sqrt(F.col("ss_res") / F.col("n"))
    return stats.select(
        "n",
        rmse.alias("rmse"),
        (1 - F.try_divide(F.col("ss_res"), F.col("var_y") * F.col("n"))).alias("r2"),
        "mean_prediction",
        "mean_label",
        F.try_divide(rmse, F.col("mean_prediction")).alias("rmse_over_mean_prediction"),
        F.try_divide(rmse, F.col("mean_label")).alias("rmse_over_mean_label"),
    )


def binary_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall, F-measure and false-positive
    rate of a 0/1 prediction, from the four confusion counts (one aggregation).

    Each class's metric is weighted by its share of actual labels; a class that
    is never predicted has precision 0, and an undefined F-measure or rate is 0.
    """
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(prec, rec):
        return F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))

    n, tp, fp, fn, tn = (F.col(x) for x in ("n", "tp", "fp", "fn", "tn"))
    pos, neg = tp + fn, tn + fp
    w1, w0 = ratio(pos, n), ratio(neg, n)
    prec1, prec0 = ratio(tp, tp + fp), ratio(tn, tn + fn)
    rec1, rec0 = ratio(tp, pos), ratio(tn, neg)
    fpr1, fpr0 = ratio(fp, neg), ratio(fn, pos)
    return c.select(
        "n",
        ratio(tp + tn, n).alias("accuracy"),
        (w1 * prec1 + w0 * prec0).alias("precision_w"),
        (w1 * rec1 + w0 * rec0).alias("recall_w"),
        (w1 * f1(prec1, rec1) + w0 * f1(prec0, rec0)).alias("f1_w"),
        (w1 * fpr1 + w0 * fpr0).alias("fpr_w"),
    )


def roc_auc(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` for a 0/1 ``label``.

    MLlib's evaluator with no binning: one ROC point per distinct score, so
    tied scores count half, as in the Mann-Whitney statistic. Distributed sort
    and aggregation.
    """
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return ev.evaluate(
        scored.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    )


def confusion_counts(scored: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts by (actual, predicted) over every pair of ``classes``, 0 when none."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = scored.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).alias("count")
    )


def linear_batch_scorer(features: Sequence[str], coefficients, intercept: float, out: str, digits: int = 2):
    """A ``mapInPandas`` function scoring Arrow batches with a linear model.

    The coefficients travel with the function to every task (a handful of
    numbers); each batch is scored with one matrix product and rounded half-up
    to ``digits`` places.
    """
    import numpy as np

    coef = np.asarray(list(coefficients), dtype="float64")
    scale = 10.0**digits

    def score(batches):
        for frame in batches:
            x = frame[list(features)].to_numpy(dtype="float64")
            raw = x @ coef + intercept
            frame[out] = np.sign(raw) * np.floor(np.abs(raw) * scale + 0.5) / scale
            yield frame

    return score


def apply_python_batches(df: DataFrame, fn, schema) -> DataFrame:
    """Run a Python function over Arrow batches of every partition (``mapInPandas``)."""
    return df.mapInPandas(fn, schema)


def feature_moments(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per ``group``, the row count ``n`` and the sums of all products of two of ``columns``,
    and of the columns themselves, as one array of doubles.

    These sums are all that least squares needs of the rows. They can be added up over
    groups, so that models of many sets of rows come from one pass over the table."""
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in columns]]
    sums = [F.sum(terms[i] * terms[j]) for i in range(len(terms)) for j in range(i, len(terms))]
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("moments"))


def solve_least_squares(moments: np.ndarray, n_features: int) -> np.ndarray | None:
    """Intercept and coefficients from added-up ``feature_moments`` of features and label,
    or None if the rows don't determine them uniquely.

    The features are centred and scaled first, so neither their units nor their
    level decides what counts as undetermined."""
    size = n_features + 2
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = moments
    products = products + np.triu(products, 1).T
    n, means = products[0, 0], products[0, 1:] / products[0, 0]
    spread = products[1:, 1:] / n - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
    # Below this, the deviation is rounding error of the squares that it is left from.
    if n <= n_features or (scale <= 1e-7 * np.sqrt(np.diag(products)[1:-1] / n)).any():
        return None
    related = spread[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < 1e-12:
        return None
    slopes = np.linalg.solve(related, spread[:-1, -1] / scale) / scale
    return np.concatenate([[means[-1] - slopes @ means[:-1]], slopes])
