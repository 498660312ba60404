"""Spelling variants: words of a corpus that differ in one letter, and the common word that a rare one stands for.

Words are arranged in a trie by how often each group of letters occurs in them:
the first level by the letters of the first group, and so on. One inserted,
deleted or replaced letter changes these counts by one letter too many, one too
few, or both. So a depth-first search that may spend one surplus and one
deficit on its way down meets every word within reach; the words at its leaves
are then compared letter by letter.

The trie is cut below its first levels into parts that tasks search on their
own. A word goes to its own part and to those that it can reach within the
same budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.shingles import lower_bytes, text_slices
from sensorgrid.session import shared_dir, ship_package

GROUPS = ("e", "n", "t", "i", "r", "a", "s", "h", "o", "d", "l", "u", "c", "g", "m", "bk", "fq", "pj", "vwx", "yz")
"""The letters of each level. Letters beyond a-z are dealt over all levels by their code."""
BITS = 3
"""Bits of a level's count in a word's key; higher counts read as the highest."""
PART_WORDS = 100_000
"""The trie is cut so far down that no part has more words, if its levels allow that."""
SHORT = 32
PAIRS = 1 << 20

_LEVEL = np.arange(256) % len(GROUPS)
for _k, _letters in enumerate(GROUPS):
    _LEVEL[[ord(c) for c in _letters]] = _k
_SHIFTS = np.array([BITS * (len(GROUPS) - 1 - k) for k in range(len(GROUPS))])
_MOST = (1 << BITS) - 1

_ASCII = np.zeros(256, dtype=bool)
_ASCII[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def letter_runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in bytes, of each maximal run of letters (a-z, A-Z, U+00C0 to U+00FF) of UTF-8 texts laid end to end."""
    letter = _ASCII[raw]
    lead = raw == 0xC3  # of two bytes; together they are U+00C0 to U+00FF
    letter |= lead
    letter[1:] |= lead[:-1]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], letter])
    after = np.concatenate([letter, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def word_counts(docs: DataFrame, least_letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n): letter runs of at least ``least_letters`` that occur ``least`` times or more in all texts, A-Z lower-cased."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                raw, bounds = lower_bytes(part["text"])
                starts, ends = letter_runs(raw, bounds)
                letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                long = letters[ends] - letters[starts] >= least_letters
                starts, ends = starts[long], ends[long]
                marks = np.zeros(len(raw) + 1, dtype=np.int8)
                marks[starts] += 1
                marks[ends] -= 1
                data = raw[np.cumsum(marks[:-1], dtype=np.int8).astype(bool)]
                offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)



def _level_counts(words: list[str]) -> np.ndarray:
    """A row for each word: how many of its letters each level counts."""
    letters = [word.encode("latin-1") for word in words]
    row = np.repeat(np.arange(len(words)), [len(x) for x in letters])
    places = row * len(GROUPS) + _LEVEL[np.frombuffer(b"".join(letters), np.uint8)]
    return np.minimum(np.bincount(places, minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS)), _MOST)


def _parts_within_reach(counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the parts that they go to: their own, and those with larger numbers that one surplus and one deficit reach.

    Of two words in different parts, the one in the lower part visits the other, so they meet once.
    """
    shifts = BITS * np.arange(depth)[::-1]
    own = (counts[:, :depth] << shifts).sum(axis=1)
    rows, parts = [np.arange(len(counts))], [own]
    for more in range(depth):
        room = counts[:, more] < _MOST
        for less in [None, *range(more + 1, depth)]:
            goes = np.flatnonzero(room if less is None else room & (counts[:, less] > 0))
            rows.append(goes)
            parts.append(own[goes] + (1 << shifts[more]) - (0 if less is None else 1 << shifts[less]))
    return np.concatenate(rows), np.concatenate(parts)


def _search(levels: np.ndarray, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) with a <= b and b >= ``first`` of rows of ``levels`` within one surplus and one deficit.

    Rows are distinct and sorted, so that a node of the trie is a range of them.
    All rows descend together: a node gets those that still can reach it.
    """
    def descend(low: int, high: int, depth: int, rows: np.ndarray, more: np.ndarray, less: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if (high - low) * len(rows) <= 8192 or depth == len(GROUPS):
            gap = levels[rows][:, None, depth:] - levels[None, low:high, depth:]
            more = more[:, None] + np.maximum(gap, 0).sum(axis=2, dtype=np.int8)
            less = less[:, None] + np.maximum(-gap, 0).sum(axis=2, dtype=np.int8)
            a, b = np.nonzero((more < 2) & (less < 2) & (rows[:, None] <= np.arange(low, high)))
            yield rows[a], b + low
            return
        cuts = [0, *(np.flatnonzero(np.diff(levels[low:high, depth])) + 1).tolist(), high - low]
        for start, end in zip(cuts, cuts[1:]):
            gap = levels[rows, depth] - levels[low + start, depth]
            surplus, deficit = more + np.maximum(gap, 0), less + np.maximum(-gap, 0)
            left = (surplus < 2) & (deficit < 2) & (rows < low + end)
            if left.any():
                yield from descend(low + start, low + end, depth + 1, rows[left], surplus[left], deficit[left])

    none = np.zeros(len(levels), dtype=np.int8)
    if first < len(levels):
        yield from descend(first, len(levels), 0, np.arange(len(levels)), none, none)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


class _Words:
    """Compares many pairs of words at once. Two words one letter apart agree in their first or in their last half."""

    def __init__(self, words: list[str]):
        self.words = words
        self.sizes = np.array([len(w) for w in words])
        # the halves of the shorter word's length: of the word's own, and of one letter less
        self.heads = np.array([[hash(w[: len(w) // 2]), hash(w[: (len(w) - 1) // 2])] for w in words])
        self.tails = np.array([[hash(w[len(w) // 2 :]), hash(w[(len(w) - 1) // 2 + 1 :])] for w in words])
        self.left = np.zeros((len(words), SHORT), dtype=np.uint8)
        self.right = np.zeros((len(words), SHORT), dtype=np.uint8)
        for k, w in enumerate(words):
            if len(w) <= SHORT:
                letters = np.frombuffer(w.encode("latin-1"), np.uint8)
                self.left[k, : len(w)] = letters
                self.right[k, : len(w)] = letters[::-1]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair whether the words are one letter apart; the two are never equal."""
        gap = self.sizes[a] - self.sizes[b]
        of_a, of_b = (gap == 1).astype(int), (gap == -1).astype(int)
        out = (np.abs(gap) < 2) & ((self.heads[a, of_a] == self.heads[b, of_b]) | (self.tails[a, of_a] == self.tails[b, of_b]))
        left = np.flatnonzero(out)
        a, b = a[left], b[left]
        longest = np.maximum(self.sizes[a], self.sizes[b])
        same = (self.left[a] != self.left[b]).argmax(axis=1) + (self.right[a] != self.right[b]).argmax(axis=1)
        out[left] = same >= longest - 1
        for k in np.flatnonzero(longest > SHORT).tolist():
            out[left[k]] = one_letter_apart(self.words[a[k]], self.words[b[k]])
        return out


def _pairs(a: np.ndarray, b: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of leaf a with those of leaf b, for all given leaves, in blocks; within one leaf each pair once."""
    made = np.cumsum(sizes[a] * sizes[b])
    for cut in np.split(np.arange(len(a)), np.flatnonzero(np.diff(made // PAIRS)) + 1):
        x, y = a[cut], b[cut]
        count = sizes[x] * sizes[y]
        k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        width = np.repeat(sizes[y], count)
        one, other = np.repeat(starts[x], count) + k // width, np.repeat(starts[y], count) + k % width
        once = (one < other) | np.repeat(x != y, count)
        yield one[once], other[once]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) of the words (word, n) that have others one letter apart: how many, and the most frequent.

    ``word`` is distinct and has only letters up to U+00FF. Of equally frequent
    words, the first by code points counts as the most frequent.
    """
    spark = words.sparkSession
    shared_dir(spark)
    ship_package(spark)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _level_counts(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array((counts << _SHIFTS).sum(axis=1))], names=["word", "n", "key"])

    placed = words.select("word", "n").mapInArrow(place, "word string, n long, key long").checkpoint()
    prefix = lambda depth: F.shiftright("key", BITS * (len(GROUPS) - depth))
    depth, sizes = 1, placed.groupBy("key").count().checkpoint()
    while depth < len(GROUPS) and (sizes.groupBy(prefix(depth)).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0) > PART_WORDS:
        depth += 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = _parts_within_reach((batch["key"].to_numpy()[:, None] >> _SHIFTS) & _MOST, depth)
            yield pa.RecordBatch.from_arrays([pa.array(parts), *batch.take(pa.array(rows)).columns], names=["part", "word", "n", "key"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys, starts, sizes = np.unique(table["key"].to_numpy(), return_index=True, return_counts=True)
        first = int(np.searchsorted(keys, table["part"][0].as_py() << int(_SHIFTS[depth - 1])))
        names, n = table["word"].to_pylist(), table["n"].to_numpy()
        order = np.array(sorted(range(len(names)), key=lambda k: (-n[k], names[k])))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        count, best = np.zeros(len(names), dtype=np.int64), np.full(len(names), len(names))
        if first < len(keys):
            compared = _Words(names)
            for found in _search(((keys[:, None] >> _SHIFTS) & _MOST).astype(np.int8), first):
                for a, b in _pairs(*found, starts, sizes):
                    near = compared.near(a, b)
                    for one, other in ((a[near], b[near]), (b[near], a[near])):
                        count += np.bincount(one, minlength=len(names))
                        np.minimum.at(best, one, place[other])
        some = np.flatnonzero(count)
        near = pa.array(order[best[some]])
        return pa.table([table["word"].take(pa.array(some)), pa.array(count[some]), table["word"].take(near), table["n"].take(near)], names=["word", "n_near", "near", "near_n"])

    found = (placed.mapInArrow(deal, "part long, word string, n long, key long").groupBy("part")
             .applyInArrow(search, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def spelling_variants(docs: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word of the texts that ``word_counts`` keeps.

    ``form`` is the most frequent word one letter apart, if it is at least ``times``
    as frequent, else null. ``root`` is where the forms lead to in the end. Null
    and empty texts have no words; other columns of ``docs`` are not read.
    """
    shared_dir(docs.sparkSession)
    words = word_counts(docs).checkpoint()
    own = F.col("near_n") >= times * F.col("n")
    found = (words.join(near_words(words), "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(own, F.col("near")).alias("form"), F.when(own, F.col("near_n")).alias("form_n")).checkpoint())
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # each step doubles the way that a root has been followed; every form is more frequent, so ways end
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if not moved:
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
