"""A training corpus from raw documents: toxic texts go, near-duplicates go, personal data is blanked out,
sources are mixed to their weights, and what is left is packed into training sequences.

``run(spark, tables_dir)`` applies all stages. Each stage is written as Parquet to
the session's shared folder and read back, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm import personal_data, toxicity
from sensorgrid.llm.mixing import mix, word_count
from sensorgrid.llm.near_duplicates import near_duplicates
from sensorgrid.llm.packing import pack, token_pieces
from sensorgrid.llm.queries import END_ID, WINDOW, _read, _tokenizer, cycled_weights, held_out
from sensorgrid.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely labelled harmless than toxic."""
    model = toxicity.train(docs, _read(spark, tables_dir, "labels"), ~held_out())
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    groups = near_duplicates(docs)
    # ids that go are far fewer than documents; a doc_id that repeats is one document
    gone = groups.where("not kept").select("doc_id").distinct()
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def blank_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in its place and ``n_chars`` to match."""
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    found = personal_data.find(rows, personal_data.train(docs), redact=True)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("found") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(dict(docs.dtypes)["n_chars"])
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for, from not at all to three times."""
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count("text").alias("size"))
    mixed = mix(sized, cycled_weights(docs)).where("times > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each piece, and its place in a training sequence."""
    return pack(token_pieces(docs, _tokenizer("word_bpe_49k.json"), END_ID, WINDOW), WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", blank_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus of the ``documents`` table."""
    folder = scratch_path(spark, "corpus")
    docs = _read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
