"""Near-duplicate documents: MinHash candidates, links confirmed on full shingle sets, connected components.

1. One scan gives each document the minima of 200 universal hash functions
   over its word shingles, in 40 bands of 5. Two documents with a likeness of
   0.8 agree in no band once in ten million pairs.
2. Documents with equal shingle sets count as one from here on.
3. In each bucket (band and its minima) every document is paired with the
   smallest one, and a pair stays if its signatures agree in enough places.
   Documents that are not close to the smallest one, such as pages that only
   share a passage with it, are also compared with each other. Signatures that
   are alike differ in few places, so of two linked documents either both are
   paired with the smallest one or both are in that comparison. The components
   of these pairs are the families: small groups outside of which no links can be.
4. Within a family every pair is decided on full shingle sets, by sparse counts
   and matrix products. A family too large for one task is cut into blocks, and
   each pair of blocks is a task. Only the edges that span the links come out.
5. The components of those edges are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.components import connected_components, spanning_edges
from sensorgrid.llm.shingles import mix, shingle_hashes, text_slices
from sensorgrid.session import shared_dir, ship_package

BANDS, ROWS = 40, 5
FAMILY_LIKENESS = 0.4
"""Estimated likeness from which a document and its bucket's smallest one share a family: far below any link."""
MARGIN = 0.15
"""How far the estimated likeness of a link can be below its true one: five standard deviations."""
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_500_000, 1_500

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS.astype(np.uint32)


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and each text's bounds."""
    hashes, bounds = shingle_hashes(texts, width)
    new = np.ones(len(hashes), dtype=bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = hashes[a:b]
        own.sort()
        np.not_equal(own[1:], own[:-1], out=new[a + 1 : b])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per hash function: its minimum over each text's shingles."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(starts)), dtype=np.uint32)
    work = np.empty_like(short)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        np.multiply(short, factor, out=work)
        np.add(work, shift, out=work)
        np.minimum.reduceat(work, starts, out=out[k])
    return out


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                hashes, bounds = distinct_shingles(part["text"], width)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                n = len(sizes)
                keys = np.zeros((2, n), dtype=np.uint64)
                signature = np.zeros((n, BANDS * ROWS), dtype=np.uint8)
                buckets = np.zeros((n, BANDS), dtype=np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    keys[0, full] = np.add.reduceat(hashes, starts)
                    keys[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
                    least = _minima(hashes, starts)
                    signature[full] = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).T
                    for band in range(BANDS):
                        rolled = np.full(len(full), band + 1, dtype=np.uint64)
                        for row in least[band * ROWS : (band + 1) * ROWS]:
                            rolled = mix(rolled ^ row)
                        buckets[full, band] = rolled
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(sizes.astype(np.int64)),
                    pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(buckets.view(np.int64).ravel())),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "buckets"])
    return run


def _agreement(likeness: float) -> float:
    """The share of places in which signatures of texts with that likeness agree, some of them by chance."""
    return likeness + (1 - likeness) / 256


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def _judge(least: float, close: float):
    """Whether each pair is ``alike``, and as ``apart`` the buckets of those that are not close."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                agree = (_signatures(batch["signature"]) == _signatures(batch["signature_b"])).mean(axis=1)
                apart = pc.if_else(pa.array(agree < _agreement(close)), batch["buckets"], pa.scalar(None, batch["buckets"].type))
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(agree >= _agreement(least)), apart], names=["a", "b", "alike", "apart"])
    return run


def _compare(least: float):
    """Edges that span the documents with at least that likeness in one bucket, or in two blocks of it."""
    def run(table: pa.Table) -> pa.Table:
        signatures = _signatures(table["signature"])
        agree = np.zeros((len(signatures), len(signatures)), dtype=np.uint8)
        for place in np.ascontiguousarray(signatures.T):
            agree += place[:, None] == place
        linked = agree >= signatures.shape[1] * _agreement(least)
        np.fill_diagonal(linked, False)
        child, parent = spanning_edges(linked)
        ids = table["doc_id"].to_numpy()
        return pa.table({"a": pa.array(ids[child], pa.int64()), "b": pa.array(ids[parent], pa.int64())})
    return run


def _block_pairs(members: DataFrame, blocks: DataFrame, group: str) -> DataFrame:
    """``members`` (doc_id and ``group``) dealt over their group's ``blocks``: a row for each pair of blocks (i, j) to compare them in."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, group).withColumn("block", block)
            .select("doc_id", group, "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("doc_id", group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))


def shared_counts(sets: np.ndarray, owners: np.ndarray, n: int, common: int = 32) -> np.ndarray:
    """An n x n matrix: how many values each two owners share. ``owners`` says whose each value is."""
    order = np.argsort(sets, kind="stable")
    values, owners = sets[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.diff(np.append(starts, len(values)))
    held = np.repeat(counts, counts)
    shared = np.zeros(n * n, dtype=np.float32)
    rare = (held > 1) & (held <= common)
    few, whose = values[rare], owners[rare]
    for k in range(1, common):
        same = np.flatnonzero(few[k:] == few[:-k])
        if not len(same):
            break
        np.add.at(shared, whose[same] * n + whose[same + k], np.float32(1))
    shared = shared.reshape(n, n)
    shared += shared.T
    often = held > common
    column = np.cumsum(np.concatenate([[0], np.diff(values[often]) != 0])) if often.any() else np.zeros(0, int)
    rows = owners[often]
    wide = 4096
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        part = slice(*np.searchsorted(column, [a, a + wide]))
        has = np.zeros((n, wide), dtype=np.float32)
        has[rows[part], column[part] - a] = 1
        shared += has @ has.T
    return shared


def _confirm(width: int, percent: int):
    """All links within one family, or between two blocks of it, on full sets; as edges that span them."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets, bounds = distinct_shingles(table["text"].combine_chunks(), width)
        sizes = np.diff(bounds)
        shared = shared_counts(sets, np.repeat(np.arange(len(sizes)), sizes), len(sizes)).astype(np.int64)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, False)
        child, parent = spanning_edges(linked)
        ids = table["doc_id"].to_numpy()
        return pa.table({"a": pa.array(ids[child], pa.int64()), "b": pa.array(ids[parent], pa.int64())})
    return run


def _texts_of_one_id(sketches: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links from a doc_id that has several shingle sets to the documents that stand for these sets."""
    held = sketches.where("doc_id is not null and n_shingles > 0").select("doc_id", F.struct("set_a", "set_b").alias("held"))
    several = held.groupBy("doc_id").agg(F.min("held").alias("least"), F.max("held").alias("most")).where("least != most").select("doc_id")
    return (held.join(several, "doc_id").select("doc_id", "held.*").distinct()
            .join(firsts.select("set_a", "set_b", F.col("doc_id").alias("b")), ["set_a", "set_b"])
            .where("doc_id != b").select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents are linked if their sets of distinct ``width``-word shingles
    share at least ``percent`` hundredths of their union; ``component_id`` is the
    smallest doc_id that links reach, and ``kept`` marks the document that has it.
    A text with fewer words is one shingle. Empty and null texts have no
    shingles and no links. Rows with the same doc_id are one node of the graph,
    which has the links of all their texts.
    A row without a doc_id has no links, no component_id, and is kept.
    """
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = texts.mapInArrow(_sketch(width), "doc_id long, n_shingles long, set_a long, set_b long, signature binary, buckets array<long>").checkpoint()
    firsts = (sketches.where("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b")
              .agg(F.min(F.struct("doc_id", "n_shingles", "signature", "buckets")).alias("first")).select("set_a", "set_b", "first.*").checkpoint())

    placed = firsts.select("doc_id", F.explode("buckets").alias("bucket"))
    heads = placed.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = placed.join(heads, "bucket").where("doc_id > head").groupBy(F.col("doc_id").alias("a"), F.col("head").alias("b")).agg(F.collect_list("bucket").alias("buckets"))
    signatures = firsts.select("doc_id", "signature")
    # two signatures that differ in few places are about as far from any third one
    linked = percent / 100 - MARGIN
    judged = (pairs.join(signatures.withColumnRenamed("doc_id", "a"), "a")
              .join(signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("signature_b")), "b")
              .mapInArrow(_judge(FAMILY_LIKENESS, FAMILY_LIKENESS + 1 - linked), "a long, b long, alike boolean, apart array<long>").checkpoint())
    apart = judged.select(F.col("a").alias("doc_id"), F.explode("apart").alias("bucket"))
    crowds = apart.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    others = (_block_pairs(apart, crowds, "bucket").join(signatures, "doc_id")
              .groupBy("bucket", "i", "j").applyInArrow(_compare(linked), "a long, b long"))
    families = connected_components(judged.where("alike").select("a", "b").unionByName(others))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())

    members = families.withColumnRenamed("node", "doc_id").join(firsts.select("doc_id", "n_shingles"), "doc_id")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = _block_pairs(members, blocks, "component")
    # rows that repeat a doc_id count once for each text
    links = (texts.withColumn("hash", F.xxhash64("text")).join(members, "doc_id").dropDuplicates(["doc_id", "i", "j", "hash"]).drop("hash")
             .groupBy("component", "i", "j").applyInArrow(_confirm(width, percent), "a long, b long").where("a != b"))
    groups = connected_components(links.unionByName(_texts_of_one_id(sketches, firsts)))

    found = (firsts.select("set_a", "set_b", F.col("doc_id").alias("first"))
             .join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("set_a", "set_b", F.coalesce("component", "first").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
