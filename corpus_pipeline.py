"""A training corpus from raw documents: five stages, each on all that the
stage before it kept.

Each stage takes (spark, docs, folder) and returns the columns of ``docs``;
the last returns where each piece of the corpus lies in the training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duowiki.llm import exact, language, mixing, packing, shingle_join
from duowiki.llm.queries import held_out, tokenizer_file
from duowiki.llm.saved import intermediate_tables, saved
from duowiki.session import fresh_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts in no language go."""
    model = language.fit(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select("text", F.struct("*").alias("doc"))
    found = language.identify(rows, model).filter(F.col("lang_pred") != language.UNKNOWN)
    return found.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that differ only in white space one stays."""
    return _without(docs, exact.exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate texts one stays."""
    return _without(docs, shingle_join.near_duplicates(docs, words=5, percent=80).filter("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat each document as often as the source mix takes it; documents
    that it takes no time go.  Rows that share a doc_id, or have none, are each
    repeated as often as the most taken of them."""
    taken = (mixing.mix(docs, weights=[5, 2, 1], share=1.5, max_epochs=2).filter("copies > 0")
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")))
    return (docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("id")))
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    # The workers serve all stages, so their encoders keep little.
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048, memo_pieces=600_000)
    return packing.pack(saved(pieces, "pieces"), capacity=2048)


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    What each stage kept stays below the shared checkpoint folder; the tables
    that its operators made on the way are deleted.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with intermediate_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
