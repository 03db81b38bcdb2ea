"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on every document that the stage before it kept, and
returns documents with the same columns; the last one returns token sequences.  ``run`` writes each
stage's result to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.llm import language, mixing, packing, simhash, toxicity
from exchflow.llm.filters import keep_texts, send_few_rows
from exchflow.session import read_table, stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages."""
    send_few_rows(spark)
    model = language.fit_languages(docs)
    return keep_texts(docs, model.accepts)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; null and empty texts stay."""
    send_few_rows(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id"))
    return keep_texts(docs, lambda text: model.score(text) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    send_few_rows(spark)
    return simhash.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which large and small sources alternate by their tempered weights.

    Every document has a place, whatever its text; those without a source are a source of their own.
    """
    whole = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    mixed = mixing.mix_sources(whole, mixing.tempered_weights(docs))
    return mixed.orderBy("mix_block", "mix_offset").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of at most 4096 tokens; null and empty texts are an end mark alone."""
    send_few_rows(spark)
    return packing.packed_sequences(docs)


STAGES = [
    ("language-id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source-mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
