"""The corpus pipeline on odd and on empty documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import folder


@pytest.mark.parametrize("table", ["made", "odd", "nothing"])
def test_stages(spark, docs, empty, table):
    import corpus_pipeline

    docs = {"made": docs, "nothing": empty, "odd": spark.read.parquet(f"{folder('odd')}/documents.parquet")}[table]
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""), "stage")
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and set(kept) <= ids
        assert len(set(kept)) == len(kept) or name == "mix sources"
        assert kept or table == "nothing"
        ids = set(kept)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == ids


def test_clashing_columns_and_repeated_ids(spark, docs):
    """Extra columns named like the operators' own pass through unchanged,
    and rows with no or a repeated doc_id are not multiplied."""
    import corpus_pipeline

    extra = ["lang_pred", "score", "id", "copies", "copy", "size", "bucket", "doc", "digest", "keep_id", "kept",
             "class", "cluster", "component_id", "n_shingles", "node", "ids", "cell", "length", "offset", "source_size"]
    ids = F.when(F.col("doc_id") > 3, F.col("doc_id"))
    docs = docs.filter("doc_id in (0, 3, 33)").withColumn("doc_id", ids).withColumn("text", F.concat("text", F.lit(" "), F.rand(1)))
    docs = docs.union(docs).select("*", *[F.lit(name).alias(name) for name in extra])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""), "stage")
        rows = docs.collect()
        assert rows and all(r[c] == c for r in rows for c in extra), name
        assert max(Counter((r.doc_id, r.text) for r in rows).values()) <= (4 if name == "mix sources" else 2)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").filter("piece = 0").count() == docs.count()


def test_run(spark):
    """All stages in a row, each reading only what the one before it kept."""
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder('odd')}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder("odd")).collect()
    assert packed and {r.doc_id for r in packed} <= {r.doc_id for r in docs.select("doc_id").collect()}
