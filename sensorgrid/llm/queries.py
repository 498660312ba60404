"""Ready-made corpus jobs: each takes (spark, tables_dir), reads whole stored tables and returns its answer.

The operators behind them live in the other modules of this package, with
their own parameters and outputs; a job here fixes the parameters and reduces
spans, texts or token ids to the columns it returns. Tokenizer files come from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm import language_id, language_model, personal_data, toxicity
from sensorgrid.llm.mixing import mix, word_count
from sensorgrid.llm.near_duplicates import near_duplicates
from sensorgrid.llm.near_vectors import near_vectors
from sensorgrid.llm.packing import pack, token_pieces
from sensorgrid.llm.tokens import token_counts
from sensorgrid.llm.url_filter import judge_urls
from sensorgrid.operators.ranking import global_row_number
from sensorgrid.session import scratch_path

WINDOW = 4096
END_ID = 2
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One document in five, by a checksum of its doc_id: no model learns from these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = token_pieces(_read(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID, WINDOW)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), WINDOW)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl keeps each page, by the longest rule that fits its URL."""
    return judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a model that saw none of the held-out documents."""
    docs = _read(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, and whether it exceeds a context of 512 tokens."""
    return token_counts(_read(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 512)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates: sets of 4-word shingles with a likeness of at least 0.8."""
    return near_duplicates(_read(spark, tables_dir, "documents"), width=4, percent=80)


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, 5, ... for the distinct values of ``source`` by code point, null last."""
    numbered = global_row_number(sources.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    return numbered.select("source", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), ((F.col("place") - 1) % 3 + 1).cast("int")).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = _read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "source", word_count("text").alias("size"))
    return mix(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that saw none of the held-out labels."""
    docs = _read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    model = toxicity.train(docs, _read(spark, tables_dir, "labels"), ~held_out())
    return (toxicity.score(docs.select("doc_id", "text"), model, "score")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to others with a cosine of at least 0.95, and its group."""
    return near_vectors(_read(spark, tables_dir, "embeddings"), 0.95)


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of exact matches, a digest of their places, and all spans."""
    docs = _read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    found = personal_data.find(docs, personal_data.train(docs))
    counts = [F.size(F.filter("base", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("found").alias("spans"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-probability, by a bigram model that learned from nine documents in ten."""
    docs = _read(spark, tables_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    folder = scratch_path(spark, "language_model")
    totals = language_model.train(docs.where(~apart), folder)
    return (language_model.log_probabilities(docs, folder, totals)
            .select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
