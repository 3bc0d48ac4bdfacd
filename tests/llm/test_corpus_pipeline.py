"""The corpus pipeline's stages keep clean documents and the columns of documents."""

import corpus_pipeline
from lakeshore.llm.common import stage


def test_stages_in_order(spark, sf_tiny):
    first = docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    sizes = [docs.count()]
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, sf_tiny), name.replace(" ", "-"))
        assert docs.dtypes == first.dtypes
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_tiny)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
