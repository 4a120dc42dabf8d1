"""A corpus cleaned and encoded for language-model training, stage by stage.

Each stage takes (session, documents, folder of the tables) and returns the
documents that it keeps, with all their columns; the last one returns their
tokens. doc_id identifies a document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontamination, language, lexicon, simhash, toxicity
from quire.operators.joins import broadcastable, materialize
from quire.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the corpus teaches; those without a letter or with only unknown words go."""
    filters = language.learn_filters(docs)
    rows, keep = _wrapped(docs)
    judged = language.identify_language(rows, filters, keep)
    return _unwrapped(judged.where((F.col("lang_pred") != "und") & (F.col("score") > 0)), docs)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the toxicity labels scores below 0.7."""
    labels = spark.read.parquet(table_path(root, "labels"))
    learnt = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    labelled = docs.select("doc_id", "text").join(labels.where(learnt).select("doc_id", F.col("toxic").alias("label")), "doc_id")
    model = toxicity.learn_toxicity(labelled)
    rows, keep = _wrapped(docs)
    return _unwrapped(toxicity.score_toxicity(rows, model, keep=keep).where("predicted = 0"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest number of each group of near duplicates."""
    groups = simhash.group_near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def no_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, copied or edited."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    return _without(docs, decontamination.find_leaks(docs, items))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, their number, and digests of the ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return lexicon.encode_texts(docs, tokenizer, with_ids=True)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs


def _wrapped(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """The text, and all other columns as one, so that no name can clash with a verdict's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("_row"), "text"), ["_row", "text"]


def _unwrapped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    def column(name: str) -> Column:
        return F.col("text") if name == "text" else F.col("_row").getField(name).alias(name)

    return rows.select(*map(column, docs.columns))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose number is not rejected; the list is broadcast only after a check of its size."""
    ids = materialize(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(F.broadcast(ids) if broadcastable(ids) else ids, "doc_id", "left_anti").select(docs.columns)
