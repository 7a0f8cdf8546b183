"""Prepares a corpus for training: each stage works on the documents that the one before it kept.

Run it with ``run(spark, data_dir)``, which reads ``documents`` and ``labels``
from the folder and returns the encoded training mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import content_sort, simhash, source_mix, toxicity, word_bpe
from logloom.llm.common import renamed, saved
from logloom.llm.queries import TOXIC, toxicity_model, vocabulary
from logloom.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    rows, names = renamed(docs)
    scored = toxicity.score_documents(rows, toxicity_model(spark, docs, data_dir), names["text"])
    return scored.where(F.col("score") < TOXIC).select(*rows.columns).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of documents that are equal apart from white space."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of documents with nearly equal fingerprints."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once, and half as many words again, repeated from the sources by weight."""
    rows, names = renamed(docs)
    mixed = source_mix.mix_sources(rows, names["text"], names["doc_id"], names["source"], least_copies=1)
    return source_mix.mixed_documents(mixed, rows.columns).toDF(*docs.columns)


def encode_words(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix with each document's token ids."""
    return word_bpe.encode(docs, vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("word BPE", encode_words),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is saved before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
