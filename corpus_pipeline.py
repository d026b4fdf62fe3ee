"""Prepares a training corpus from raw documents, one stage after another.

Texts in no recognisable language are dropped, repeated lines are cut, one document of each group of near copies is kept,
documents that repeat benchmark items are dropped, and the rest is sampled to balanced shares of sources,
languages and topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.llm import decontaminate, language_id, mixing, repeated_lines, similar
from marginline.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model can tell. It learns from the documents' own labels; without any, all stay."""
    labelled = docs.where("text is not null and lang is not null")
    if labelled.isEmpty():
        return docs.select(COLUMNS)
    found = language_id.identify(docs, language_id.fit_languages(labelled))
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("ambiguous")).select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less their repeated lines; those of which only white space is left go."""
    cut = repeated_lines.remove_repeated_lines(docs)
    changed = F.col("n_lines_removed") > 0
    return (
        cut.where(~changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(COLUMNS)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    groups = similar.similar_documents(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    dirty = decontaminate.contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti").select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sampled documents, with the probability each was kept with."""
    return mixing.mix(docs).where("sampled").select(*COLUMNS, "topic", "n_tokens", "keep_probability")


STAGES = [
    ("language", identified),
    ("lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark_text),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
