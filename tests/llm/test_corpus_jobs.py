"""The corpus pipeline and every ready-made corpus job, on small stored tables with awkward rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sensorgrid.llm import queries

TOXIC, COPIES = range(0, 240, 6), range(240, 250)
CLASHES = ["target", "size", "times", "source_size", "found", "base", "key", "row", "length"]


def words(seed, n):
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, 3000, n)]


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """Made-up texts: one insult marks the toxic ones, document 1 has ten copies, and each text holds an address."""
    text = lambda k: " ".join([*words(k, 60 + k % 9), *(["grumblewort"] * 3 if k in TOXIC else []), f"mail p{k}@mail.example.org"])
    rows = [(k, text(1 if k in COPIES else k), "ab"[k % 2], None if k % 7 == 0 else f"s{k % 3}") for k in range(250)]
    rows += [(250, None, "a", "s0"), (251, "", None, None), (252, " ", "b", "empty"), (253, "long " * 9000, "a", "s1"), (3, rows[3][1], "b", "s0"), (None, "no id", "a", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    folder = f"{scratch}/corpus_tables"
    docs.select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHES)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k in TOXIC)) for k in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "http://A.com/x"), (2, None), (3, "http://b.net/es/1")], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    vectors = np.random.default_rng(1).standard_normal((50, 8))
    spark.createDataFrame([(k, v) for k, v in enumerate([*vectors.tolist(), vectors[4].tolist(), None])], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_the_rest(spark, tables):
    docs = raw = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.dtypes == raw.dtypes
        assert docs.where(" or ".join(f"`{c}` is distinct from 'own {c}'" for c in CLASHES)).isEmpty()
        kept[name] = docs.toPandas()
    ids = lambda name: set(kept[name].doc_id.dropna().astype(int))
    assert ids("toxicity") == set(range(254)) - set(TOXIC)
    assert ids("near_duplicates") == ids("toxicity") - set(COPIES) and kept["near_duplicates"].doc_id.is_unique
    clean = kept["personal_data"]
    assert ids("personal_data") == ids("near_duplicates") and not clean.text.str.contains("@", na=False).any()
    assert (clean.text.str.len() == clean.n_chars)[clean.text.notna()].all() and clean.text.isna().sum() == 1
    assert kept["mixing"].doc_id.value_counts().max() <= 3 and len(kept["mixing"]) > 100


def test_pipeline_packs_what_is_left(spark, tables):
    rows = corpus_pipeline.run(spark, tables).toPandas()
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 4096
    assert not set(rows.doc_id.dropna()) & {*TOXIC, *COPIES}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    one = np.frombuffer(rows[rows.doc_id == rows.doc_id[rows.doc_tokens > 50].min()].ids.iloc[0], "<u4").tolist()
    assert one[-1] == queries.END_ID and "mail" in library.decode(one) and "example.org" not in library.decode(one)


def test_pipeline_of_an_empty_table(spark, tables, scratch):
    folder = f"{scratch}/empty_tables"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize("job, columns", [
    (queries.packed_documents, "doc_id start length ids_crc32 doc_tokens sequence_id offset"),
    (queries.document_languages, "doc_id held_out lang_pred score"),
    (queries.document_tokens, "doc_id n_bytes n_tokens over_limit"),
    (queries.duplicate_documents, "doc_id n_shingles component_id kept"),
    (queries.mixed_documents, "doc_id size source_size target taken"),
    (queries.toxicity_scores, "doc_id held_out score predicted"),
    (queries.private_spans, "doc_id n_email n_ip n_card n_phone base_sha256 spans"),
    (queries.document_probabilities, "doc_id held_out n_tokens n_known train_tokens base_score score"),
], ids=lambda value: getattr(value, "__name__", ""))
def test_jobs_answer_for_every_document(spark, tables, job, columns):
    rows = job(spark, tables).toPandas()
    assert set(columns.split()) <= set(rows.columns)
    if "start" in rows:
        rows = rows[rows.start == 0]
    assert len(rows) == 256 and set(rows.doc_id.dropna()) == set(range(254))
    if "held_out" in rows:
        share = 10 if "n_known" in rows else 5
        known = rows[rows.doc_id.notna()]
        assert (known.held_out == [zlib.crc32(str(int(k)).encode()) % share == 0 for k in known.doc_id]).all()


def test_pages_and_vectors(spark, tables):
    pages = queries.judged_pages(spark, tables).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in pages] == [("a.com", "/x", "com/", "allow"), ("", "", None, "allow"), ("b.net", "/es/1", "net/es/", "block")]
    vectors = {r.vec_id: r for r in queries.duplicate_vectors(spark, tables).collect()}
    assert len(vectors) == 52 and vectors[50].component_id == 4 and vectors[51].n_links == 0
