"""Toxic passages: maximum-scoring segments over word log-odds.

Each word scores its log-odds between toxic and other documents, shrunk towards
zero by a Dirichlet prior, less a fixed cost for length. One pass over a text
finds all its maximal segments (Ruzzo and Tompa, 1999): passages that no
neighbouring words would improve. The best score that a harmless text reaches by
chance follows an extreme-value distribution, which grows with the logarithm of
its length (Karlin and Altschul, 1990). Passages are added up, measured against
it, and turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.shingles import text_slices, word_hashes
from sensorgrid.session import shared_dir, ship_package

PRIOR = 20.0
"""Documents' worth of prior evidence that a word is no more frequent in toxic texts."""
COST = 0.05
"""Taken off for each word of a passage."""
LEAST_ODDS = 1.0
"""Words with smaller log-odds count as neutral."""
MOST_EVIDENCE = 30.0
"""More evidence than this changes no verdict, and would outweigh all other texts in the regression."""


@dataclass
class ToxicityModel:
    """Toxic words (ascending hashes) with their log-odds, chance passages for each word, and regression weights."""

    words: np.ndarray
    odds: np.ndarray
    chance: float = 1.0
    weights: tuple[float, float, float] = (0.0, 0.0, -3.0)

    def segments(self, hashes: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal passages of a text as (first word, end, score), from its word hashes."""
        if not len(self.words) or not len(hashes):
            return []
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hits = np.flatnonzero(self.words[at] == hashes)
        found: list[tuple[int, int, float, float]] = []  # start, end, sum of scores before it, and up to its end
        total, last = 0.0, 0
        for place, odds in zip(hits.tolist(), self.odds[at[hits]].tolist()):
            total -= COST * (place - last)
            start, before = place, total
            total += odds - COST
            last = place + 1
            # join with earlier passages as long as that raises the sum
            while found:
                k = len(found) - 1
                while k >= 0 and found[k][2] >= before:
                    k -= 1
                if k < 0 or found[k][3] >= total:
                    break
                start, before = found[k][0], found[k][2]
                del found[k:]
            found.append((start, place + 1, before, total))
        return [(start, end, up - before) for start, end, before, up in found]

    def evidence(self, hashes: np.ndarray) -> tuple[float, float]:
        """The score of all passages together, and how unlikely chance gives as much in a text of that length.

        Of n harmless words, about ``chance`` n exp(-s) passages reach the score s.
        The second number is the negative logarithm of the probability of one or more.
        """
        scores = np.array([s for _, _, s in self.segments(hashes)])
        if not len(scores):
            return 0.0, 0.0
        total = float(scores.max() + np.log(np.exp(scores - scores.max()).sum()))
        expected = np.log(self.chance * len(hashes)) - total
        # for tiny x, 1 - exp(-x) is x
        rarity = -expected if expected < -30 else -np.log(-np.expm1(-np.exp(expected)))
        return min(total, MOST_EVIDENCE), float(min(rarity, MOST_EVIDENCE))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """From rows of ``evidence``."""
        a, b, shift = self.weights
        return 1 / (1 + np.exp(-np.clip(evidence @ np.array([a, b]) + shift, -30, 30)))


def _regression(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the evidence, by Newton steps with a weak prior."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 30_000) -> ToxicityModel:
    """A model from at most ``sample_rows`` labelled documents for which ``usable`` (on doc_id) holds.

    ``labels`` has doc_id and toxic (0 or 1; others are left out). The rows are
    those with the smallest hash of doc_id, so reruns agree and toxic texts keep
    their share. Without labelled documents of both kinds the model finds nothing
    and gives every text the same low score.
    """
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, bounds = word_hashes(part["text"], letters_only=True)
                yield pa.RecordBatch.from_arrays([part["toxic"].cast(pa.int32()), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.view(np.int64)))],
                                                 names=["toxic", "words"])

    # the sample is bounded, so its doc_ids may go to every task
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
              .mapInArrow(hashed, "toxic int, words array<long>").checkpoint())
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    share = bad / (bad + good)
    in_bad, in_good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = F.log((F.col("bad") + PRIOR * share) / (bad * (1 + PRIOR / (bad + good)))) - F.log((F.col("good") + PRIOR * (1 - share)) / (good * (1 + PRIOR / (bad + good))))
    # each word counts once for a document; only clearly toxic words leave Spark, a small part of a bounded sample's vocabulary
    table = (sample.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(in_bad.alias("bad"), in_good.alias("good"))
             .withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS).select("word", "odds").toPandas())
    words = table["word"].to_numpy(np.int64).view(np.uint64)
    by = np.argsort(words)
    model = ToxicityModel(words[by], table["odds"].to_numpy(np.float64)[by])

    hashes = lambda words: np.asarray(words.values, dtype=np.int64).view(np.uint64)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.segments(hashes(words)) for words in batch["words"]]
            yield pa.RecordBatch.from_arrays([pa.array([len(words) for words in batch["words"]], pa.int64()), pa.array([len(x) for x in found], pa.int64())], names=["n", "passages"])

    n, chance = sample.where("toxic = 0").mapInArrow(passages, "n long, passages long").agg(F.sum("n"), F.sum("passages")).first()
    model.chance = (chance + 1) / (n + 1) * float(np.exp(LEAST_ODDS))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.evidence(hashes(words)) for words in batch["words"]]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found[:, 0]), pa.array(found[:, 1])], names=["toxic", "total", "rarity"])

    seen = sample.mapInArrow(evidence, "toxic int, total double, rarity double").toPandas()
    model.weights = _regression(seen[["total", "rarity"]].to_numpy(), seen["toxic"].to_numpy(np.float64))
    return model


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``: the probability that each row's whole text is labelled toxic. Null counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, bounds = word_hashes(part["text"], letters_only=True)
                found = np.array([model.evidence(words[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(model.probability(found), pa.float64())], names=[*names, column])

    names = [c for c in docs.columns if c != column]
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes if c != column)
    return docs.select(*(F.col(f"`{c}`") for c in names)).mapInArrow(run, f"{schema}, `{column}` double")
