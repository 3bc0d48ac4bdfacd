"""Helpers shared by the corpus operators: staged tables and text functions."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from lakeshore.session import run_folder
from lakeshore.sources.tables import read_table, spread


# Whether a query's shuffle files are removed when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_spread(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of ``base_dir``, dealt over the cluster's cores if it is one small file."""
    return spread(read_table(spark, base_dir, name))


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a reread and not a
    recomputation, and no step sees two different evaluations of ``df``. The shuffle
    files that it took to write them are removed at once.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, job)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.unset(REMOVE_SHUFFLES) if before is None else spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def batch_function(schema: str, prepare: Callable[[], Callable[[pd.Series], pd.DataFrame]]):
    """A column function from Arrow batches of texts to structs of ``schema``.

    ``prepare`` runs once per task (to load a broadcast model, say) and returns
    the function that is applied to each batch.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        apply = prepare()
        for texts in batches:
            yield apply(texts)

    return F.pandas_udf(run, _parse_datatype_string(schema))


def text_function(schema: str, prepare: Callable[[], Callable[[str | None], tuple]]):
    """Like ``batch_function`` for a function of one text that returns a tuple."""
    names = _parse_datatype_string(schema).fieldNames()

    def prepare_batch():
        apply = prepare()
        return lambda texts: pd.DataFrame([apply(text) for text in texts], columns=names)

    return batch_function(schema, prepare_batch)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with a known 0/1 ``label``, at most ``limit`` ids of each class.

    The ids with the smallest hashes are taken, so the choice is uniform and
    repeatable. Only those ids, at most ``2 * limit``, are broadcast; the texts
    are not shuffled. An id that is labelled twice counts as 1 if any label is 1.
    """
    known = labels.select(F.col(doc_id).alias("key"), F.col(label).cast("int").alias("label")).where(
        F.col("key").isNotNull() & F.col("label").isin(0, 1)
    )
    known = known.groupBy("key").agg(F.max("label").alias("label"))
    order = F.xxhash64("key"), F.col("key")
    ids = known.where("label = 0").orderBy(*order).limit(limit).union(known.where("label = 1").orderBy(*order).limit(limit))
    return docs.join(F.broadcast(ids), docs[doc_id] == ids["key"]).drop("key")
