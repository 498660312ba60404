"""Language identification with a string kernel.

Two texts are alike by the character n-grams that both have: the blended
spectrum kernel over their presence, normalised by each text's number of
distinct n-grams. A few hundred training texts serve as Nystroem landmarks; one
kernel ridge regression per language separates it from the rest. The kernel is
a product of presence vectors, so landmarks and regression weights fold into
one matrix, and a batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.llm.shingles import lower_bytes, text_slices
from sensorgrid.session import ship_package

LENGTHS = (2, 3, 4)
"""Lengths of the n-grams, in UTF-8 bytes."""
WIDTH = 1 << 15
"""N-grams are hashed to so many places."""
BATCH = 256


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text: which n-grams it has. Reads whole texts; null counts as empty."""
    raw, bounds = lower_bytes(texts)
    out = np.zeros((len(bounds) - 1, WIDTH), dtype=bool)
    code = raw.astype(np.uint32)
    for n in range(2, max(LENGTHS) + 1):
        code = (code[:-1] << np.uint32(8)) | raw[n - 1 :] if len(code) > 1 else code[:0]
        if n in LENGTHS:
            places = ((code * np.uint32(0x9E3779B1)) ^ np.uint32(n * 0x1F35)) >> np.uint32(17)
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                out[row, places[a : max(a, b - n + 1)]] = True
    return out


@dataclass
class LanguageModel:
    """``weights`` has a column for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, has: np.ndarray) -> np.ndarray:
        """The estimated probability of each language, from presence rows."""
        norm = np.sqrt(np.maximum(has.sum(axis=1), 1))
        return np.clip((has.astype(np.float32) @ self.weights / norm[:, None] + 1) / 2, 0, 1)


def _unit_rows(bits: np.ndarray) -> np.ndarray:
    """Presence rows from packed bits, scaled to length 1."""
    has = np.unpackbits(bits, axis=1).astype(np.float32)
    has /= np.sqrt(np.maximum(has.sum(axis=1, keepdims=True), 1))
    return has


def fit(bits: np.ndarray, languages: list[str], landmarks: int = 400, ridge: float = 0.1) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nystroem features of texts, given as packed presence rows.

    Only the landmarks are unpacked as a whole; all other rows are compared with them in small blocks.
    """
    names = sorted(set(languages))
    chosen = _unit_rows(bits[np.random.default_rng(0).permutation(len(bits))[:landmarks]])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    good = values > 1e-4 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([_unit_rows(bits[k : k + BATCH]) @ chosen.T for k in range(0, len(bits), BATCH)]) @ whiten
    sides = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    beta = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ sides)
    return LanguageModel(names, chosen.T @ (whiten @ beta).astype(np.float32))


def train(docs: DataFrame, usable: Column, per_language: int = 500, most: int = 8000) -> LanguageModel | None:
    """A model from at most ``per_language`` rows of each non-null ``lang`` for which ``usable`` holds, and ``most`` in all.

    The rows are those with the smallest hash of doc_id, so reruns agree; with many
    languages, each gets fewer. None if there is no such row.
    """
    ship_package(docs.sparkSession)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang").distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .orderBy("place", "lang").limit(most).select("doc_id", F.col("lang").alias("label")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                bits = np.packbits(presence(part["text"]), axis=1)
                yield pa.RecordBatch.from_arrays([part["label"], pa.array([row.tobytes() for row in bits], pa.binary())], names=["label", "bits"])

    # the sample is bounded, and so is what comes back: 4 KB for each row
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = sample.mapInArrow(run, "label string, bits binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row.label, bytes(row.bits)))
    bits = np.frombuffer(b"".join(bytes(row.bits) for row in rows), np.uint8).reshape(len(rows), -1)
    return fit(bits, [row.label for row in rows])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of each row's whole text; ``und`` with score 0 where it has no letter or is null."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for large in text_slices(batch, "text"):
                for at in range(0, large.num_rows, BATCH):
                    part = large.slice(at, BATCH)
                    known = np.asarray(pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False)) & (model is not None)
                    names, best = np.full(part.num_rows, "und", dtype=object), np.zeros(part.num_rows)
                    if known.any():
                        scores = model.scores(presence(part["text"]))
                        names = np.where(known, np.array(model.languages, dtype=object)[scores.argmax(axis=1)], names)
                        best = np.where(known, scores.max(axis=1), 0.0)
                    yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(best, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
