"""The operators applied to whole tables: each query takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontamination, hosts, language, lexicon, quality, sharding, simhash, token_counts, toxicity, vectors
from quire.session import run_folder
from quire.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(folds: int) -> Column:
    """A row's fold, from the checksum of its document number."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, whether they exceed 1,024, and how many characters fit into that."""
    return token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document with digests of its token ids and of the text decoded from them."""
    return lexicon.encode_texts(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the other four folds' labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    filters = language.learn_filters(docs.where(_fold(5) != 0))
    return language.identify_language(docs, filters).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def _labelled(spark: SparkSession, root: str, label: str, folds: int, held_out: int) -> DataFrame:
    labels = _table(spark, root, "labels").where(_fold(folds) != held_out).select("doc_id", F.col(label).alias("label"))
    return _table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two folds in three."""
    model = toxicity.learn_toxicity(_labelled(spark, root, "toxic", 3, 1))
    scored = toxicity.score_toxicity(_table(spark, root, "documents"), model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three folds in four."""
    model = quality.learn_quality(_labelled(spark, root, "quality", 4, 2))
    scored = quality.score_quality(_table(spark, root, "documents"), model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document over three-word runs, and the component of fingerprints within two bits."""
    return simhash.group_near_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test items that stand in documents, copied or edited, with their similarity and place."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings whose cosine is at least 0.95."""
    return vectors.group_near_vectors(_table(spark, root, "embeddings"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts; null texts weigh as empty ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    shards = sharding.shuffle_into_shards(docs, run_folder(spark, "shards"), 8)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document measured, and kept unless it fails the quality rules or its source mostly does."""
    return hosts.judge_hosts(_table(spark, root, "documents"))
