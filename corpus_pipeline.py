"""From raw documents to packed training sequences, one stage after another.

Each stage reads what its predecessor kept.  :func:`run` writes every stage's
result as a table in the shared work folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm import jobs, ngram_join, packing, quality, repeats
from placeweave.llm.storage import WorkTables
from placeweave.session import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    scores = quality.quality_scores(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.join(scores.where("not keep").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    copies = ngram_join.linked_documents(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that occur earlier; untouched texts stay as they are.

    Documents without an id have no place in that order and stay whole."""
    found = repeats.without_repeats(docs, carry=docs.columns)
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    kept = found.select(*(changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))
    return kept.unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 2048 tokens."""
    return packing.packed_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    work = WorkTables(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(f"stage{number}", stage(spark, docs, sf_dir))
    return docs
