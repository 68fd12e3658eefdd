"""Corpus jobs: each applies one operator to a whole table of a corpus folder.

The folder holds ``documents.parquet`` (``doc_id, text, lang, source, n_chars``),
``labels.parquet`` (``doc_id, quality, toxic``) and ``embeddings.parquet`` (``vec_id,
embedding``). Tokenizer files are read from the folder given, by default the one named by the
environment variable TOKENIZER_DIR, at the same path on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.collocations import collocations
from trackwise.llm.exact_dedup import duplicate_classes
from trackwise.llm.jaccard_join import near_duplicate_classes
from trackwise.llm.license_scan import license_labels
from trackwise.llm.line_dedup import drop_shared_lines
from trackwise.llm.line_labels import quality_rules
from trackwise.llm.mixing import mix_sources
from trackwise.llm.packing import pack_documents
from trackwise.llm.quality import quality_scores
from trackwise.llm.store import land
from trackwise.llm.token_files import token_spans, write_token_files
from trackwise.llm.tokens import token_count
from trackwise.llm.top_k import top_k
from trackwise.llm.toxicity import toxicity_scores
from trackwise.session import new_run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
EMBEDDINGS = "vec_id long, embedding array<float>"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(os.path.join(tables_dir, "documents.parquet"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(os.path.join(tables_dir, "labels.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training, to measure classifiers on: a fixed quarter."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate class: four-word n-grams, similarity 0.85."""
    return near_duplicate_classes(documents(spark, tables_dir), size=4, percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, by the inner product of whole 256ths."""
    vectors = spark.read.schema(EMBEDDINGS).parquet(os.path.join(tables_dir, "embeddings.parquet"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.where(finite).select("vec_id", steps.alias("embedding"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the labelled documents outside the held-out quarter."""
    known = labels(spark, tables_dir).where(~held_out())
    return _judged(quality_scores(documents(spark, tables_dir), known), 0.7)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, and whether the plain rules and the line labeller keep it."""
    return quality_rules(documents(spark, tables_dir), labels(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return duplicate_classes(documents(spark, tables_dir))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines, those dropped because ten documents share them, and what is left."""
    kept = drop_shared_lines(documents(spark, tables_dir), documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens."""
    pieces = pack_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    crc = F.crc32("tokens").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's span in token files written for the corpus, as read back from them."""
    path = new_run_dir(spark, "token_files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return token_spans(spark, path)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside the held-out quarter."""
    known = labels(spark, tables_dir).where(~held_out())
    return _judged(toxicity_scores(documents(spark, tables_dir), known), 0.3)


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with ``domain``: tables (cells between bars) or prose."""
    return docs.withColumn("domain", F.when(F.contains("text", F.lit(" | ")), "table").otherwise("prose"))


def sized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents with ``n_tokens``, the number of ids that packing makes of their texts.
    Write the result before reading it twice, so that each text is encoded once."""
    return docs.withColumn("n_tokens", token_count("text", tokenizer_file("byte_bpe_50k.json", tokenizer_dir)))


def source_mix(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents of a training mix as large as the corpus, small sources lifted: one row for
    each epoch a document is used in."""
    docs = sized(with_domain(documents(spark, tables_dir)), tokenizer_dir)
    # The text's hash tells rows apart that repeat an id.
    docs = land(docs.select("doc_id", "domain", "lang", "source", "n_tokens", F.xxhash64("text").alias("text_hash")), "source_mix")
    mix = mix_sources(docs, ["domain", "lang", "source"], F.col("n_tokens"), temper=0.7, max_epochs=4)
    return mix.select("doc_id", "domain", "lang", "source", F.col("mix_epoch").alias("epoch"), F.col("mix_tokens").alias("tokens"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license notices."""
    return license_labels(documents(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most often stand together."""
    return collocations(documents(spark, tables_dir))
