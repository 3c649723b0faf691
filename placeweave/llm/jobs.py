"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, folder)``; ``folder`` holds ``documents``,
``embeddings``, ``pages`` and ``labels`` as Parquet files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm import byte_pairs, caps, collocations, language, licences, main_text, ngram_join, packing, quality, repeats, top_scores, word_pieces
from placeweave.session import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by five-word shingles."""
    found = ngram_join.linked_documents(_table(spark, folder, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "component": "component_id"})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that occur earlier in the corpus."""
    found = repeats.without_repeats(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences of 2048 tokens."""
    found = packing.packed_pieces(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.withColumnRenamed("id", "doc_id")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-scoring vectors for every twentieth vector, among all vectors."""
    found = top_scores.top_inner_products(_table(spark, folder, "embeddings"))
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors, keeping the smallest id of each."""
    found = caps.similar_vectors(_table(spark, folder, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, and whether to keep it."""
    found = quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy vocabulary pieces of each document."""
    found = word_pieces.token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = byte_pairs.decoded(byte_pairs.encoded(_table(spark, folder, "documents"), ranks), ranks)
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    found = main_text.main_texts(_table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licences.licence_scan(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = lambda ident: F.crc32(F.col(ident).cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out("doc_id")))
    return language.predicted_languages(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents")).withColumnRenamed("group", "lang")
