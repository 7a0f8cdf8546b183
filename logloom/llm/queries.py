"""The corpus operators applied to the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import content_sort, disclosure, kd_search, line_chunks, shards, simhash, source_mix, toxicity, word_bpe
from logloom.llm.common import pinned
from logloom.sources.tables import read_table

TOXIC = 0.3  # documents that score at least this are rejected
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary(name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, by source weight."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies that it belongs to."""
    groups = simhash.near_copies(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy that stays of all that are equal apart from white space."""
    marked = content_sort.mark_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", *content_sort.RESULT)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 24 shuffled shards of equal numbers of documents."""
    dealt = shards.shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), 24)
    return dealt.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    path = vocabulary()
    encoded = word_bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(word_bpe.decode(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"),
    )


def whole_vectors(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The embeddings with components scaled by 256 and rounded down, each with a unique ``row``.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        read_table(spark, data_dir, "embeddings")
        .where(finite & F.col("vec_id").isNotNull())
        .select(
            F.monotonically_increasing_id().alias("row"),
            *(F.col(c).cast("long").alias(c) for c in ("vec_id", *more)),
            scaled.alias("vector"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth embedding."""
    vectors = pinned(whole_vectors(spark, data_dir))
    return kd_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """The toxicity model learned from the labels of a data folder."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and where: the sentences that make it so."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "sentences",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and the positions of all that has to go."""
    found = disclosure.sanitise(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    entities = F.filter("spans", lambda s: s.kind != disclosure.TERM)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, disclosure.PATTERNS), F.sha2(listed(entities), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of several lines that stand earlier in the corpus."""
    cleaned = line_chunks.remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "lines", "removed", "clean_text")
