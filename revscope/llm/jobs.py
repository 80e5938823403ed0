"""Corpus jobs over a folder of stored tables: each takes (spark, root) and returns one result table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.llm import (decontaminate, language, ngram_join, passages, quality, sentencepiece_bpe, sharding, token_files,
                          toxicity, vector_clusters, vector_search)
from revscope.llm.scratch import Scratch
from revscope.llm.training import sampled
from revscope.sources.tables import read_table

#: Models are fitted, by the driver, on about so many documents of each label.
TRAINING_DOCS = 1500
TRAINING_DOCS_A_LANGUAGE = 400


def _fold(folds: int) -> Column:
    """A document's share of the corpus, from 0, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by a model of two thirds of the labelled documents; the others are held out."""
    docs = read_table(spark, root, "documents")
    model = language.fit(language_sample(docs))
    return language.identify(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "shares")


def language_sample(docs: DataFrame) -> DataFrame:
    """(text, label) of a bounded sample of the documents whose language is known, without one third."""
    known = docs.where("lang is not null and text is not null").where(_fold(3) != 1)
    return sampled(known.select("text", F.col("lang").alias("label")), "label", TRAINING_DOCS_A_LANGUAGE)


def labelled_sample(spark: SparkSession, root: str, label: str, folds: int, held_out: int) -> DataFrame:
    """(text, label, weight) of a bounded sample of the labelled documents outside one fold."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col(label).alias("label"))
    few = sampled(labels.where("label is not null").where(_fold(folds) != held_out), "label", TRAINING_DOCS)
    return read_table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(few), "doc_id").select(
        "text", "label", "weight")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality; a quarter of the labels is held out."""
    model = quality.fit(labelled_sample(spark, root, "quality", 4, 2))
    return quality.score(read_table(spark, root, "documents"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability to be toxic, and the sentences to blame; a fifth of the labels is held out."""
    model = toxicity.fit(labelled_sample(spark, root, "toxic", 5, 0))
    return toxicity.score(read_table(spark, root, "documents"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of 5-word shingles and its group of near copies (Jaccard similarity 0.8)."""
    return ngram_join.similar_groups(read_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside 10-word passages of benchmark items, and a digest of those items."""
    found = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's place in equally weighted shards, and its shard if there were one more."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.place(docs, "doc_id", [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in token-id files written from the whole corpus and read back."""
    path = Scratch(spark, "token-files").path("corpus")
    token_files.write_token_files(read_table(spark, root, "documents"), path, _tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = _tokenizer_file("piece_bpe_32k.model")
    decoded = sentencepiece_bpe.decode(sentencepiece_bpe.encode(read_table(spark, root, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all other embeddings."""
    return vector_search.top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster of 40 after five rounds of exact k-means, and how tight the clusters are."""
    assigned, made = vector_clusters.clusters(read_table(spark, root, "embeddings"))
    made = made.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                       F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(made), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def distinct_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier in the corpus."""
    found = passages.without_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
