"""Each text operator applied to whole tables, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import (
    bytestrings, divergence, hadamard, jaccard, language, licences, mixing, neighbours, packing, quality, substrings, token_files,
)
from forumlens.session import work_dir
from forumlens.sources.tables import read_table


def word_tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A fixed part of the documents by id, from 0; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def licence_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document: how many, where, and which."""
    found = licences.scan_licences(read_table(spark, tables_dir, "documents"))
    base = [x.label for x in licences.BASE_LICENCES]
    names = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.withColumn("_base", F.filter("matches", lambda m: m["label"].isin(base))).select(
        "doc_id", "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.transform("_base", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("_base", lambda m: m["start"])).alias("last_word"),
        names(F.col("_base")).alias("base_labels"),
        names(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a classifier that never saw a fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    return quality.score_quality(docs, labels).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), word_tokenizer_file())
    return packing.pack(pieces)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.count_words(F.col("text")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 80% similarity of their five-word runs."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language by a model that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    return language.predict_languages(docs, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings met before."""
    return bytestrings.cut_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster after five rounds of k-means with 40 centroids."""
    return hadamard.cluster(hadamard.integer_vectors(read_table(spark, tables_dir, "embeddings"))).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each source differs from its language's others, and in which terms."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's tokens, read back from the files they are written to."""
    folder = work_dir(spark, "tokens") + "/documents"
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, word_tokenizer_file())
    return token_files.with_checksums(token_files.read_token_files(spark, folder))
