"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on all that
the one before it kept.  ``run`` writes every stage's result as Parquet and
reads it back, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import jaccard, mixing, packing, quality, substrings
from forumlens.llm.queries import word_tokenizer_file
from forumlens.session import work_dir
from forumlens.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't reject."""
    forest = quality.fit_quality(quality.with_statistics(docs), read_table(spark, tables_dir, "labels"))
    return quality.keep_quality(docs, forest)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    others = jaccard.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 13-word passages that earlier ones have."""
    return substrings.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs, mixing.count_words(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(packing.token_pieces(docs, word_tokenizer_file()))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
