"""A Merkle manifest of a dataset: one digest that vouches for every document, and a short proof for each.

A document's leaf is a SHA-256 over its fields. The leaves of a source, in
order of doc_id, form a tree in which up to three nodes have one parent; the
sources' roots form another tree, whose root stands for the whole table.

The tree is stored as records: a digest and the digests of its children. A
record is found by its content, so equal subtrees need one record, and a node
never has to know where its parent lies. A request for a leaf descends from the
root by the digits of the leaf's rank and collects the children that it does
not take; read backwards, they are the leaf's proof.

Records lie in segments, the subtrees of six levels. Building a tree and
descending it both go from segment to segment, so no task holds more than 729
nodes and their requests, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.operators.ranking import global_row_number
from sensorgrid.session import ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
LEVELS = 6
WIDTH = FANOUT**LEVELS


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """SHA-256 (hex) of the fields one after another: ``-`` for null, else UTF-8 length, ``:`` and the value."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _parent(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _build(nodes: DataFrame, folder: str) -> None:
    """Store the segments above ``nodes`` (tree, place, n, digest), tier by tier; ``n`` counts the tree's nodes.

    A segment is a row: its place in the tier, the number of segments in the
    tier, the digest of its top, its height and its records.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, place, n = (table[c][0].as_py() for c in ("tree", "place", "n"))
        level, records, height = table["digest"].to_pylist(), {}, 0
        while len(level) > 1 or (n > WIDTH and height < LEVELS):
            runs = [level[k : k + FANOUT] for k in range(0, len(level), FANOUT)]
            level = [hashlib.sha256("".join(children).encode()).hexdigest() for children in runs]
            records.update(zip(level, runs))
            height += 1
        kind = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
        return pa.table([[tree], [place // WIDTH], [-(-n // WIDTH)], level, pa.array([height], pa.int32()),
                         pa.array([[{"digest": top, "children": children} for top, children in records.items()]], kind)],
                        names=["tree", "place", "n", "digest", "height", "records"])

    spark, tier = nodes.sparkSession, 0
    while tier == 0 or not nodes.isEmpty():
        (nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("segment"))
         .applyInArrow(run, "tree long, place long, n long, digest string, height int, records array<struct<digest: string, children: array<string>>>")
         .write.parquet(f"{folder}/tier={tier}"))
        nodes = spark.read.parquet(f"{folder}/tier={tier}").where("n > 1").select("tree", "place", "n", "digest")
        tier += 1


def _descend(requests: DataFrame, segments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the requests (tree, place, ...) with the ``digest`` that each reaches, its ``path`` and its tree's ``top``.

    ``segments`` holds with each segment the path from its top to the root, and its tree's top.
    """

    def run(wanted: pa.Table, segment: pa.Table) -> pa.Table:
        reached, paths, tops = [], [], []
        if wanted.num_rows:
            start, height, above, top, records = (segment[c][0].as_py() for c in ("digest", "height", "path", "top", "records"))
            children = {record["digest"]: record["children"] for record in records}
            tops = [top] * wanted.num_rows
            for place in wanted["place"].to_pylist():
                node, passed = start, []
                for level in reversed(range(height)):
                    digit = place // FANOUT**level % FANOUT
                    passed.append([None if k == digit else other for k, other in enumerate(children[node])])
                    node = children[node][digit]
                reached.append(node)
                paths.append(passed[::-1] + above)
        return pa.table([*(wanted[c] for c in columns), pa.array(reached, pa.string()), pa.array(paths, pa.list_(pa.list_(pa.string()))), pa.array(tops, pa.string())],
                        names=[*columns, "digest", "path", "top"])

    # both sides may come from one table, whose columns need new identities then
    requests, segments = (side.select(*(F.col(c).alias(c) for c in side.columns)) for side in (requests, segments))
    kinds = dict(requests.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", digest string, path array<array<string>>, top string"
    return (requests.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("segment"))
            .cogroup(segments.groupBy("tree", F.col("place").alias("segment"))).applyInArrow(run, schema))


def _paths(leaves: DataFrame, segments: DataFrame, roots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """What ``_descend`` returns for leaves, going down from ``roots``: (tree, path, top) of each tree."""
    above = None
    for tier in reversed(range(segments.agg(F.max("tier")).first()[0] + 1)):
        here = segments.where(F.col("tier") == tier)
        known = here.where("n = 1").join(roots, "tree")
        if above is not None:
            known = known.unionByName(here.where("n > 1").join(above, ["tree", "place"]).select(known.columns))
        if tier:
            nodes = segments.where((F.col("tier") == tier - 1) & (F.col("n") > 1)).select("tree", "place")
            above = _descend(nodes, known, ["tree", "place"]).drop("digest")
    return _descend(leaves, known, columns)


def write_manifest(docs: DataFrame, folder: str, fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()) -> None:
    """Store the manifest of ``docs`` in ``folder``, a new one on storage that the whole cluster shares.

    ``fields`` go into each leaf; columns named in ``keep`` are stored beside it, all
    others are left out. A null source is a source of its own, the first. Rows with
    the same doc_id are in order of their leaves, rows without one come first. An
    empty table has a manifest without any nodes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    leaves = docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"), *keep)
    ranked = global_row_number(leaves, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "leaf"], "row")
    # the first row of a source names its tree, so trees are in order of their sources
    trees = ranked.groupBy(F.col("source").alias("_source")).agg(F.min("row").alias("tree"), F.count("*").alias("n"))
    (ranked.join(trees, F.col("source").eqNullSafe(F.col("_source")))
     .select("doc_id", "source", "leaf", *keep, "tree", (F.col("row") - F.col("tree")).alias("place"), "n").write.parquet(f"{folder}/leaves"))
    _build(spark.read.parquet(f"{folder}/leaves").select("tree", "place", "n", F.col("leaf").alias("digest")), f"{folder}/sources")
    tops = spark.read.parquet(f"{folder}/sources").where("n = 1").select("tree", "digest")
    (global_row_number(tops, ["tree"], "row").select(F.lit(0).cast("long").alias("tree"), (F.col("row") - 1).alias("place"), F.lit(tops.count()).alias("n"), "digest",
                                                     F.col("tree").alias("source_tree")).write.parquet(f"{folder}/subroots"))
    _build(spark.read.parquet(f"{folder}/subroots").drop("source_tree"), f"{folder}/root")


def proofs(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """Each document's proof from the manifest in ``folder``: doc_id, source, leaf, subroot, root, path and what was kept.

    ``path`` has a list for each level, from the leaf's to the root's: the digests
    that share a parent, in order, with null in the place of the node on the way.
    ``wanted`` selects leaves by their columns; all are taken without it.
    """
    ship_package(spark)
    leaves = spark.read.parquet(f"{folder}/leaves")
    leaves = leaves if wanted is None else leaves.where(wanted)
    columns = [c for c in leaves.columns if c not in ("leaf", "tree", "place", "n")]
    top = spark.read.parquet(f"{folder}/root")
    root = top.where("n = 1").select("digest").first()
    if root is None:
        return leaves.select(*columns, "leaf", *(F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("path", "array<array<string>>"))))
    start = top.where("n = 1").select("tree", F.array().cast("array<array<string>>").alias("path"), F.col("digest").alias("top"))
    subroots = _paths(spark.read.parquet(f"{folder}/subroots"), top, start, ["source_tree"])
    roots = subroots.select(F.col("source_tree").alias("tree"), "path", F.col("digest").alias("top"))
    return (_paths(leaves, spark.read.parquet(f"{folder}/sources"), roots, columns)
            .select(*columns, F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(root.digest).alias("root"), "path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of a proof: its digests one after another, level by level."""
    return F.sha2(F.array_join(F.flatten(path), "").cast("binary"), 256)


def folded(path: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to when it stands at the start of ``path``."""
    def parent(node: Column, level: Column) -> Column:
        return F.sha2(F.array_join(F.transform(level, lambda other: F.coalesce(other, node)), "").cast("binary"), 256)

    return F.aggregate(path, leaf, parent)
