"""A corpus made ready for language-model training, stage by stage.

Toxic documents go, then all but one of equal texts, then all but one of each class of near
duplicates; the rest is mixed to target weights and packed into training sequences. Every
stage takes ``(spark, docs, tables_dir)`` and is written before the next one reads it, so a
stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm import jobs
from trackwise.llm.exact_dedup import drop_duplicates
from trackwise.llm.jaccard_join import drop_near_duplicates
from trackwise.llm.mixing import mix_sources
from trackwise.llm.packing import pack_documents
from trackwise.llm.store import land
from trackwise.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not read as toxic; learned from labels outside the held-out quarter."""
    return drop_toxic(docs, jobs.labels(spark, tables_dir).where(~jobs.held_out()))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each near-duplicate class."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and as many tokens again, taken from the sources with a lift for
    small ones, none of which is used more than four times."""
    given = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("given"))
    tagged = land(jobs.sized(jobs.with_domain(given)).drop("text"), "source_mix")
    levels = ["domain", "lang", "source"]
    again = mix_sources(tagged, levels, F.col("n_tokens"), temper=0.5, max_epochs=3)
    return tagged.select("given.*").unionAll(again.select("given.*"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, one row per piece with its token ids."""
    return pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of ``tables_dir``."""
    docs = jobs.documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = land(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
