"""The operators applied to the tables of a folder: each function takes
(spark, folder) and returns one row per document, vector or piece."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duowiki.llm import bpe, chat, exact, language, mixing, packing, repeats, secret_scan, shingle_join, token_files, vector_join
from duowiki.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: where each
    document starts, its length and the checksum of its ids."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path, zlib.crc32, "bigint").withColumnRenamed("ids", "ids_crc32")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are the same but for white space."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights takes."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=[5, 2, 1], share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that learns from the labelled
    documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.filter(~held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return packing.pack(packing.saved(pieces, "pieces"), capacity=2048)


BASE_SECRETS = ("assign", "access", "hex")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_scan.secret_spans(_table(spark, folder, "documents"))

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in BASE_SECRETS]
    base = of_kind(*BASE_SECRETS)
    return found.select("doc_id", *counts, F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations as training text, without snapshots of longer ones."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose runs of four words are the same by 85 % or more."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of a label that point the same way."""
    return vector_join.near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.93)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more
    that stand elsewhere too.  Where a passage ends within a character, the text
    has U+FFFD."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=400)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to, as
    digests."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    found = bpe.decode(bpe.encode(_table(spark, folder, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
