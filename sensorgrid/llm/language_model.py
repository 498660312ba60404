"""A bigram language model of a corpus, held as Elias-Fano tries, and the log-probability of texts under it.

A text is its words, then one end. The probability of a word after another is
``(c(before, word) + WEIGHT * p(word)) / (c(before) + WEIGHT)``: counts of the
pair, smoothed by the word's own frequency. Its numerator needs counts of the
word and its denominator only counts of the word before, so each word can be
judged where its own counts are, as a word and as what comes before the next.

So the model is cut into shards by word. A shard is a trie: the words in
ascending order, for each a pointer to where its range begins on the next
level, and there the words that came before it, with their smoothed numerators
in 16 bits. All three are Elias-Fano sequences that are read in place. Numbers
on the second level count on from the range before, so a pair is found by one
successor search from the start of its word's range.

Texts are never joined to the model. Blocks of documents send each shard the
pairs that it knows about, and get back one sum for each document. The few words
so common that a shard could not hold their pairs have them in all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.elias_fano import Ascending, encode
from sensorgrid.llm.shingles import text_slices, word_hashes
from sensorgrid.session import shared_dir, ship_package

WEIGHT = 100.0
"""How many occurrences of a word before count as much as the frequencies of all words."""
SHARD_TOKENS = 4_000_000
BLOCK_TOKENS = 2_000_000
BLOCK_DOCS = 1 << 16
STEP = 1 / 2048
"""Logarithms to base 10 are kept in steps of this size, from -16 up."""
END, START = 1, 2
_BEFORE_BITS = 40


@dataclass(frozen=True)
class Totals:
    """What holds for the whole training corpus. ``common`` has the counts of words with pairs in all shards."""

    texts: int
    tokens: int
    words: int
    shards: int
    common: dict[int, int]

    def frequency(self, count: np.ndarray) -> np.ndarray:
        """The smoothed frequency of words that occur so often."""
        return (count + 0.1) / (self.tokens + 0.1 * (self.words + 1))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """The batches' documents in large blocks: each word's number, the document's place in the block, what comes before, and the doc_ids."""
    held, ids, tokens = [], [], 0

    def block():
        words, sizes = np.concatenate([w for w, _ in held]), np.concatenate([s for _, s in held])
        first = np.cumsum(sizes) - sizes
        before = np.concatenate([[START], words[:-1]])
        before[first] = START
        return words, np.repeat(np.arange(len(sizes)), sizes), before, pa.concat_arrays(ids)

    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, bounds = word_hashes(part["text"])
            sizes = np.diff(bounds) + 1
            words = np.full(len(hashes) + len(sizes), END, dtype=np.int64)
            inner = np.ones(len(words), dtype=bool)
            inner[np.cumsum(sizes) - 1] = False
            words[inner] = (hashes >> np.uint64(1)).astype(np.int64)
            if held and (tokens + len(words) > BLOCK_TOKENS or sum(map(len, ids)) + len(sizes) > BLOCK_DOCS):
                yield block()
                held, ids, tokens = [], [], 0
            held.append((words, sizes))
            ids.append(part["doc_id"])
            tokens += len(words)
    if held:
        yield block()


def _shard(words: np.ndarray, before: np.ndarray, totals: Totals) -> np.ndarray:
    """The shard of each pair: by its word, or by both where the word is common."""
    common = np.isin(words, np.array(list(totals.common), dtype=np.int64))
    return np.where(common, words ^ before * 0x5DEECE66D, words) % totals.shards


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the keys begins."""
    new = np.ones(len(sorted_keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return np.flatnonzero(new)


def _sizes(starts: np.ndarray, end: int) -> np.ndarray:
    return np.diff(np.append(starts, end))


def _packets(words: np.ndarray, before: np.ndarray, totals: Totals, docs: np.ndarray | None = None) -> Iterator[tuple[int, tuple[bytes, ...]]]:
    """For each shard its distinct pairs: words, pairs of each word, words before, occurrences of each pair, and their documents."""
    shard = _shard(words, before, totals)
    before = before & ((1 << _BEFORE_BITS) - 1)
    order = np.lexsort((before, words, shard))
    shard, words, before = shard[order], words[order], before[order]
    cuts = np.append(_runs(shard), len(shard))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        w, v = words[a:b], before[a:b]
        pairs = _runs(w, v)
        heads = _runs(w[pairs])
        fives = np.ascontiguousarray(v[pairs].astype("<u8")).view(np.uint8).reshape(-1, 8)[:, : _BEFORE_BITS // 8]
        places = b"" if docs is None else docs[order[a:b]].astype("<u2").tobytes()
        yield int(shard[a]), (w[pairs][heads].astype("<i8").tobytes(), _sizes(heads, len(pairs)).astype("<u4").tobytes(), fives.tobytes(),
                              _sizes(pairs, b - a).astype("<u4").tobytes(), places)


def _unpacked(words: bytes, pairs: bytes, before: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A packet's words, the place of each pair's word among them, words before, and occurrences."""
    wide = np.zeros((len(before) * 8 // _BEFORE_BITS, 8), dtype=np.uint8)
    wide[:, : _BEFORE_BITS // 8] = np.frombuffer(before, np.uint8).reshape(-1, _BEFORE_BITS // 8)
    sizes = np.frombuffer(pairs, "<u4")
    return np.frombuffer(words, "<i8"), np.repeat(np.arange(len(sizes)), sizes), wide.view("<i8")[:, 0], np.frombuffer(counts, "<u4").astype(np.int64)


def _quantised(values: np.ndarray) -> bytes:
    return np.clip(np.rint((np.log10(values) + 16) / STEP), 0, 0xFFFF).astype("<u2").tobytes()


class Trie:
    """One shard of the model, read in place from what ``Trie.build`` wrote."""

    def __init__(self, words: bytes, counts: bytes, pointers: bytes, before: bytes, values: bytes):
        self.words, self.pointers, self.before = Ascending(words), Ascending(pointers), Ascending(before)
        self.counts, self.values = np.frombuffer(counts, "<i8"), np.frombuffer(values, "<u2")

    @staticmethod
    def build(words: np.ndarray, before: np.ndarray, counts: np.ndarray, totals: Totals) -> tuple[bytes, ...]:
        """The levels of a trie from pairs in any order and with any repeats."""
        order = np.lexsort((before, words))
        words, before, counts = words[order], before[order], counts[order]
        starts = _runs(words, before)
        counts = np.add.reduceat(counts, starts) if len(starts) else counts
        words, before = words[starts], before[starts]
        own = np.union1d(words, np.array(list(totals.common), dtype=np.int64))
        place = np.searchsorted(own, words)
        single = np.bincount(place, counts, minlength=len(own)).astype(np.int64)
        for word, count in totals.common.items():
            single[np.searchsorted(own, word)] = count
        pointers = np.searchsorted(place, np.arange(len(own) + 1))
        last = np.zeros(len(own), dtype=np.int64)
        filled = pointers[1:] > pointers[:-1]
        last[filled] = before[pointers[1:][filled] - 1] + 1
        values = counts + WEIGHT * totals.frequency(single[place])
        return (encode(own), single.astype("<i8").tobytes(), encode(pointers), encode(before + (np.cumsum(last) - last)[place]), _quantised(values))

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, and how often it occurs in the training texts."""
        place, known = self.words.successor(words)
        counts = np.zeros(len(words), dtype=np.int64)
        counts[known] = self.counts[place[known]]
        return np.where(known, place, -1), counts

    def pair_logs(self, places: np.ndarray, which: np.ndarray, before: np.ndarray, single: np.ndarray) -> np.ndarray:
        """log10 of each pair's smoothed numerator; ``which`` names the pair's word in ``places``, ``single`` is the log without a count."""
        out = single[which]
        known = places >= 0
        start, end, base = (np.zeros(len(places), dtype=np.int64) for _ in range(3))
        start[known], end[known] = self.pointers.at(places[known]), self.pointers.at(places[known] + 1)
        later = start > 0
        base[later] = self.before.at(start[later] - 1) + 1
        asked = np.flatnonzero((end > start)[which])
        at, equal = self.before.successor(base[which[asked]] + before[asked])
        found = equal & (at < end[which[asked]])
        out[asked[found]] = self.values[at[found]] * STEP - 16
        return out


_PACKET = "words binary, pairs binary, before binary, counts binary"
_TRIE = "words binary, counts binary, pointers binary, before binary, `values` binary"


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _binaries(numbers: dict[str, pa.DataType], *names: str) -> pa.Schema:
    return pa.schema([*numbers.items(), *((name, pa.binary()) for name in names)])


def train(docs: DataFrame, folder: str) -> Totals:
    """Learn from the whole texts of ``docs`` and store the model's shards in ``folder``, a new one on shared storage.

    Null texts count as empty ones. An empty table gives a model in which every word is unknown.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, _, _ in _blocks(batches):
            found, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "n"])

    vocabulary = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    sums = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    tokens, words, ends = sums
    # at most 65,536 words can have so many occurrences
    common = vocabulary.where(F.col("n") > max(SHARD_TOKENS // 4, tokens >> 16)).collect()
    totals = Totals(ends, tokens, words, tokens // SHARD_TOKENS + 1, {row.word: row.n for row in common})
    schema = _binaries({"shard": pa.int64()}, "words", "pairs", "before", "counts")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, before, _ in _blocks(batches):
            for shard, packet in _packets(words, before, totals):
                yield _rows([(shard, *packet[:4])], schema)

    def build(table: pa.Table) -> pa.Table:
        parts = [_unpacked(*(row[c] for c in ("words", "pairs", "before", "counts"))) for row in table.to_pylist()]
        joined = [np.concatenate(x) for x in zip(*((words[which], before, counts) for words, which, before, counts in parts))]
        levels = Trie.build(*joined, totals)
        return pa.table([pa.array([table["shard"][0].as_py()]), *(pa.array([level], pa.binary()) for level in levels)], names=["shard", "words", "counts", "pointers", "before", "values"])

    empty = spark.range(totals.shards).select(F.col("id").alias("shard"), *(F.lit(b"").alias(c) for c in ("words", "pairs", "before", "counts")))
    (texts.mapInArrow(pack, f"shard long, {_PACKET}").unionByName(empty).repartition(totals.shards, "shard")
     .groupBy("shard").applyInArrow(build, f"shard long, {_TRIE}").write.parquet(folder))
    return totals


def log_probabilities(docs: DataFrame, folder: str, totals: Totals) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each row's whole text, by the model in ``folder``.

    ``score`` is log10 of the text's probability, ``base_score`` that of its words
    one by one, by their smoothed frequencies. Null texts count as empty: they have
    one token, the end. ``docs`` is a stored table, or the result of a checkpoint.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = _binaries({"shard": pa.int64(), "block": pa.int64()}, "words", "pairs", "before", "counts", "docs")
    answered = _binaries({"block": pa.int64()}, "docs", "known", "base", "score")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, (words, docs_of, before, ids) in enumerate(_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + k
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            # the block's own row passes by the shards, spread over their tasks
            yield _rows([(-1 - block % totals.shards, block, ids.fill_null(0).to_numpy().tobytes(), known.tobytes(), np.bincount(docs_of, minlength=len(ids)).tobytes(), None, None)], asked)
            for shard, packet in _packets(words, before, totals, docs_of):
                yield _rows([(shard, block, *packet)], asked)

    def judge(trie: Trie, row: dict) -> tuple[bytes, ...]:
        words, which, before, counts = _unpacked(row["words"], row["pairs"], row["before"], row["counts"])
        places, single = trie.count(words)
        frequency = totals.frequency(single)
        logs = trie.pair_logs(places, which, before, np.log10(WEIGHT * frequency))
        logs -= np.where(words == END, 0.0, np.log10(single + WEIGHT))[which]
        docs_of, place = np.unique(np.frombuffer(row["docs"], "<u2"), return_inverse=True)
        sums = [np.bincount(place, np.repeat(x, counts)) for x in ((single > 0)[which], np.log10(frequency)[which], logs)]
        return docs_of.tobytes(), sums[0].astype("<u4").tobytes(), sums[1].astype("<f8").tobytes(), sums[2].astype("<f4").tobytes()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch[c][k].as_py() for c in batch.schema.names}
                if row["trie"] is not None:
                    trie = Trie(*(row["trie"][c] for c in ("words", "counts", "pointers", "before", "values")))
                elif row["shard"] < 0:
                    yield _rows([(row["block"], None, row["pairs"], row["words"], row["before"])], answered)
                else:
                    yield _rows([(row["block"], *judge(trie, row))], answered)

    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(row for row in rows if row["docs"] is None)
        ids, known, sizes = np.frombuffer(own["base"], "<i8"), np.frombuffer(own["known"], bool), np.frombuffer(own["score"], "<i8")
        sums = np.zeros((3, len(ids)))
        for row in rows:
            if row["docs"] is not None:
                places = np.frombuffer(row["docs"], "<u2")
                for total, name, kind in zip(sums, ("known", "base", "score"), ("<u4", "<f8", "<f4")):
                    total[places] += np.frombuffer(row[name], kind)
        return pa.table({"doc_id": pa.array(ids, mask=~known), "n_tokens": sizes, "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2] - np.log10(totals.texts + WEIGHT)})

    levels = ("words", "counts", "pointers", "before", "values")
    tries = spark.read.parquet(folder).select("shard", F.lit(-1).cast("long").alias("block"), *(F.lit(None).cast("binary").alias(c) for c in asked.names[2:]), F.struct(*levels).alias("trie"))
    packets = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(ask, f"shard long, block long, {_PACKET}, docs binary")
    return (packets.withColumn("trie", F.lit(None).cast(dict(tries.dtypes)["trie"])).unionByName(tries)
            .repartition(totals.shards, "shard").sortWithinPartitions("shard", "block")
            .mapInArrow(answer, "block long, docs binary, known binary, base binary, score binary")
            .groupBy("block").applyInArrow(add, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
