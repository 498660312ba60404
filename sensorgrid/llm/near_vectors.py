"""Near-duplicate embeddings with an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codewords is a cell of
the index (Babenko and Lempitsky, 2012). A vector lies in one cell, and is
compared with those of the nearest cells. A multi-sequence traversal finds these:
it merges the two lists of codewords, each sorted by how far the vector is from
their borders, into cells in ascending order. It goes as far as nearly all links
need, measured on the links within a sample and on made neighbours at exactly the
wanted cosine. Links are decided in double precision, by matrix products over
blocks of cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.components import connected_components, spanning_edges
from sensorgrid.session import shared_dir, ship_package

CELL_VECTORS = 200
"""The codebooks grow with the table, so that an average cell has about so many vectors."""
FEWEST_CODEWORDS, MOST_CODEWORDS = 16, 256
SAMPLE = 5_000
"""Vectors on which codebooks are fitted."""
RECALL = 0.999
BLOCK = 2_000


def _distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (half**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * half @ book.T


def _codebook(half: np.ndarray, words: int, rng: np.random.Generator) -> np.ndarray:
    """Centres by k-means."""
    book = half[rng.permutation(len(half))[:words]]
    for _ in range(12):
        near = _distances(half, book).argmin(axis=1)
        book = np.stack([half[near == k].mean(axis=0) if (near == k).any() else book[k] for k in range(len(book))])
    return book


@dataclass
class MultiIndex:
    books: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def place(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own cell, and its squared distance from the borders of each half's codewords."""
        cut, cells, costs = unit.shape[1] // 2, [], []
        for half, book in zip((unit[:, :cut], unit[:, cut:]), self.books):
            far = _distances(half, book)
            near = far.argmin(axis=1)
            apart = np.sqrt(np.maximum(_distances(book, book), 1e-12))[near]
            cells.append(near)
            costs.append((np.maximum(far - far.min(axis=1)[:, None], 0) / (2 * apart)) ** 2)
        return cells[0] * len(self.books[1]) + cells[1], *costs

    def cost(self, first: np.ndarray, second: np.ndarray, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How far each cell is from the row beside it, by both halves' distances."""
        return first[rows, cells // len(self.books[1])] + second[rows, cells % len(self.books[1])]

    def traverse(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and the next nearest cell of each, step by step, until a row's next cell is out of reach.

        For each codeword of the first list, ``ahead`` is the place in the second
        list up to which their cells have been visited.
        """
        by_first, by_second = np.argsort(first, axis=1), np.argsort(second, axis=1)
        first = np.take_along_axis(first, by_first, axis=1)
        second = np.pad(np.take_along_axis(second, by_second, axis=1), ((0, 0), (0, 1)), constant_values=np.inf)
        rows, ahead = np.arange(len(first)), np.zeros(first.shape, dtype=np.int64)
        while len(rows):
            costs = first[rows] + np.take_along_axis(second[rows], ahead[rows], axis=1)
            next_one = costs.argmin(axis=1)
            near = costs[np.arange(len(rows)), next_one] <= self.reach
            rows, next_one = rows[near], next_one[near]
            yield rows, by_first[rows, next_one] * len(self.books[1]) + by_second[rows, ahead[rows, next_one]]
            ahead[rows, next_one] += 1

    @staticmethod
    def fit(unit: np.ndarray, cosine: float, words: int = FEWEST_CODEWORDS) -> "MultiIndex":
        rng = np.random.default_rng(0)
        cut = unit.shape[1] // 2
        index = MultiIndex((_codebook(unit[:, :cut], words, rng), _codebook(unit[:, cut:], words, rng)))
        side = rng.standard_normal(unit.shape)
        side -= (side * unit).sum(axis=1)[:, None] * unit
        side /= np.maximum(np.linalg.norm(side, axis=1), 1e-12)[:, None]
        home, *costs = index.place(unit)
        rows = np.arange(len(unit))
        made, *_ = index.place(cosine * unit + np.sqrt(1 - cosine**2) * side)
        reach = np.quantile(index.cost(*costs, rows, made), RECALL)
        own = [np.zeros(0)]
        for at in range(0, len(unit), 500):
            one, other = np.nonzero(unit[at : at + 500] @ unit.T >= cosine)
            own.append(index.cost(*costs, one + at, home[other]))
        index.reach = float(max(reach, np.quantile(np.concatenate(own), RECALL))) + 1e-9
        return index


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one batch, scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1)[:, None]
    return flat / np.linalg.norm(flat, axis=1)[:, None]


def _visits(index: MultiIndex):
    """A row for each cell that a vector has to be compared in, its own among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                home, *costs = index.place(_matrix(part["vector"]))
                row, cell = (np.concatenate(x) for x in zip(*index.traverse(*costs)))
                # copies of one vector side by side take little room in a shuffle
                order = np.argsort(row, kind="stable")
                row, cell = row[order], cell[order]
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(cell == home[row]), part["id"].take(pa.array(row)), part["n"].take(pa.array(row)), part["vector"].take(pa.array(row)), pa.array(home[row])],
                                                 names=["cell", "own", "id", "n", "vector", "home"])
    return run


def _compare(index: MultiIndex, cosine: float):
    """Links of one block of a cell with one block of its visitors: rows (a, null, links of a) and spanning edges (a, b, null)."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        unit = _matrix(table["vector"].combine_chunks())
        lives, comes = np.asarray(table["lives"]), ~np.asarray(table["lives"])
        ids, n, home = (table[c].to_numpy() for c in ("id", "n", "home"))
        linked = unit[comes] @ unit[lives].T >= cosine
        linked &= ids[comes][:, None] != ids[lives][None, :]
        # most hosts visit their visitor's cell as well and find the link there; it counts here for those that do not
        guest, host = np.nonzero(linked)
        unseen = index.cost(*index.place(unit[lives])[1:], host, home[comes][guest]) > index.reach
        links = np.zeros(len(ids), dtype=np.int64)
        links[comes] = linked @ n[lives]
        links[lives] = np.bincount(host[unseen], n[comes][guest[unseen]], lives.sum())
        some = np.flatnonzero(links)
        whole = np.zeros((len(ids), len(ids)), dtype=bool)
        whole[np.ix_(np.flatnonzero(comes), np.flatnonzero(lives))] = linked
        whole |= whole.T
        child, parent = spanning_edges(whole)
        a = np.concatenate([ids[some], ids[child]])
        edge = np.arange(len(a)) >= len(some)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(np.concatenate([np.zeros(len(some), np.int64), ids[parent]]), pa.int64(), mask=~edge),
                         "links": pa.array(np.concatenate([links[some], np.zeros(len(child), np.int64)]), pa.int64(), mask=edge)})
    return run


def _links(distinct: DataFrame, count: int, cosine: float) -> DataFrame:
    """What ``_compare`` returns for all vectors (id, n, vector) of one length."""
    sample = distinct.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    words = int(np.clip(np.sqrt(count / CELL_VECTORS), FEWEST_CODEWORDS, MOST_CODEWORDS))
    index = MultiIndex.fit(_matrix(sample), cosine, words)
    kind = dict(distinct.dtypes)["vector"]
    visits = distinct.select("id", "n", "vector").mapInArrow(_visits(index), f"cell long, own boolean, id long, n long, vector {kind}, home long").checkpoint()
    # a row for each cell of the index, whose number is bounded by the codebooks
    blocks = visits.groupBy("cell").agg(F.ceil(F.sum(F.col("own").cast("int")) / BLOCK).cast("int").alias("lived"), F.ceil(F.count("*") / BLOCK).cast("int").alias("visited")).where("lived > 0")
    visits = visits.join(F.broadcast(blocks), "cell")
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    hashed = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    guests = visits.select("cell", "id", "n", "vector", "home", F.lit(False).alias("lives"), hashed("visited").alias("guest"), spread("lived").alias("host"))
    hosts = visits.where("own").select("cell", "id", "n", "vector", "home", F.lit(True).alias("lives"), spread("visited").alias("guest"), hashed("lived").alias("host"))
    return guests.unionByName(hosts).groupBy("cell", "guest", "host").applyInArrow(_compare(index, cosine), "a long, b long, links long").checkpoint()


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding; other columns are ignored).

    Two vectors are linked if their cosine is at least ``cosine``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks the row that has it. Vectors that
    are null, empty, zero, or hold a null or non-finite component have no links.
    Each length that occurs has an index of its own: vectors of different lengths
    are never linked. Equal vectors are compared once. A row without a vec_id has no
    links and is kept.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    number = F.col("embedding")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull(), number).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector"), F.hash("vector"), F.xxhash64(F.lit(1), "vector"))))
    distinct = (rows.where("vector is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")).checkpoint())
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    found = spark.createDataFrame([], "a long, b long, links long")
    for size, count in lengths:
        found = found.unionByName(_links(distinct.where(F.size("vector") == size), count, cosine))
    links = found.where("links is not null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    judged = (distinct.select("key", "id", "n").join(links, "id", "left").join(groups, "id", "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    return (rows.select("vec_id", "key").join(judged, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
