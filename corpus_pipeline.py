"""Turn raw documents into packed training sequences.

The stages run in order, each on all that its predecessor kept: toxic documents
go, lines that repeat earlier ones are taken out, one document of each group of
near duplicates stays, documents that repeat the benchmark go, and the rest is
packed into sequences. Every stage's result is written to the shared checkpoint
folder and read again, so a run can lose executors at any time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import stage
from lakeshore.llm.decontamination import drop_contaminated
from lakeshore.llm.line_dedup import drop_repeated_lines
from lakeshore.llm.packing import pack_documents
from lakeshore.llm.simhash import drop_near_duplicates
from lakeshore.llm.toxicity import toxicity, train_toxicity, training_labels
from lakeshore.sources.tables import read_table, spread


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    docs = spread(docs)
    score = toxicity(spark, train_toxicity(docs, training_labels(read_table(spark, sf_dir, "labels"))))
    return docs.where(score(docs["text"])["score"] < 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document or line holds."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids and places in the sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``sf_dir``'s documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
