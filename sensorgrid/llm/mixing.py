"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the total, but no more than a fixed
number of passes over its own words; what it cannot take is shared out among the
others by weight until none is above its cap. A source is then repeated whole as
often as its target allows, and a seeded choice of its documents fills the rest.

Only ids, sources and sizes are shuffled. What is decided about a source fits in
one small row, so documents and their texts stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.session import shared_dir

PLACES = 1 << 60
FAN = 32
GROUP = 8192
"""Documents of one source, at most, that one task puts in order."""
MISSES = 200
"""Documents around the place where a source is full that are tried by length; after twice as many that do not fit, it stays as it is."""
BROADCAST_BYTES = 64 << 20


def word_count(text: str):
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_level(sources: DataFrame, total: float) -> float:
    """The amount per unit of weight at which the capped shares add up to ``total``.

    ``sources`` has ``weight`` and ``cap``. Only sums leave Spark.
    """
    level = 0.0
    while True:
        full = F.col("cap") <= level * F.col("weight")
        capped, weight = sources.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return level
        new = (total - (capped or 0.0)) / weight
        if new <= level:
            return level
        level = new


def _beside(sources: DataFrame) -> DataFrame:
    """``sources`` marked for broadcast if they are small; if not, Spark joins them by key."""
    used = sources.agg(F.sum(F.octet_length("key") + 16 * MISSES + 64)).first()[0] or 0
    return F.broadcast(sources) if used <= BROADCAST_BYTES else sources


def _edges(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with the stretch of places, ``start`` and ``width``, in which each one's rest is used up.

    ``before`` is the size of all documents ahead of it. Stretches are divided
    until each holds few enough documents for one task.
    """
    edges = sources.where("rest > 0").select("key", "rest", "n", F.lit(0).cast("long").alias("start"), F.lit(PLACES).alias("width"), F.lit(0).cast("long").alias("before"))
    done = edges.where(F.col("n") <= GROUP)
    wide = edges.where(F.col("n") > GROUP).checkpoint()
    while not wide.isEmpty():
        part = F.expr(f"(place - start) div (width div {FAN})")
        up_to = Window.partitionBy("key").orderBy("part")
        parts = (sizes.join(_beside(wide.drop("n")), "key").where("place >= start and place < start + width")
                 .groupBy("key", "rest", "start", "width", "before", part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                 .withColumn("upto", F.col("before") + F.sum("size").over(up_to)))
        # the first part that exceeds the rest or, where rounding leaves none, the last one
        found = F.struct("part", "rest", "start", "width", "size", "n", "upto")
        chosen = parts.groupBy("key").agg(F.coalesce(F.min(F.when(F.col("upto") > F.col("rest"), found)), F.max(found)).alias("at"))
        width = F.expr(f"at.width div {FAN}")
        narrower = chosen.select("key", "at.rest", "at.n", (F.col("at.start") + F.col("at.part") * width).alias("start"), width.alias("width"), (F.col("at.upto") - F.col("at.size")).alias("before")).checkpoint()
        done = done.unionByName(narrower.where(F.col("n") <= GROUP))
        wide = narrower.where(F.col("n") > GROUP)
    return done


def _fill(frame: pd.DataFrame) -> pd.DataFrame:
    """Up to which place a source's documents are taken once more, and which of them are passed over as too long."""
    frame = frame.sort_values("place")
    places, sizes = frame["place"].to_numpy(), frame["size"].to_numpy()
    room = float(frame["rest"].iloc[0] - frame["before"].iloc[0])
    full = int(np.searchsorted(np.cumsum(sizes), room, side="right"))
    first, last = max(0, full - MISSES // 2), min(len(sizes), full + MISSES // 2)
    room -= float(sizes[:first].sum())
    # around the place where the room runs out, the longest documents go first, so that short ones fill what is left
    order = [*(first + np.argsort(-sizes[first:last], kind="stable")).tolist(), *range(last, len(sizes))]
    taken, misses = np.arange(len(sizes)) < first, 0
    for k in order:
        if sizes[k] <= room:
            taken[k], room = True, room - float(sizes[k])
        else:
            misses += 1
        if room <= 0 or misses == 2 * MISSES:
            break
    end = int(np.flatnonzero(taken)[-1]) + 1 if taken.any() else 0
    stop = int(places[end - 1]) + 1 if end else int(frame["start"].iloc[0])
    return pd.DataFrame({"key": frame["key"].iloc[:1], "end": stop, "missed": [places[:end][~taken[:end]].tolist()]})


def mix(docs: DataFrame, weights: DataFrame, most_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` (with doc_id, source and size) plus source_size, target and times: how often each document is taken.

    ``weights`` has one row for each source (null is one too) with a positive
    ``weight``. The targets share the total size. A source's taken sizes stay below
    its target by less than the documents that were tried last and did not fit.
    Every row comes back, also with ``times`` 0, and none is taken more than
    ``most_epochs`` times. The choice depends on doc_id, source and size only, so
    reruns agree. Rows of a source that share a doc_id, or have none, are taken
    equally often. A source without any words is taken once. Other columns stay,
    but for any named source_size, target or times, which are replaced. An empty
    table gives an empty one.
    """
    shared_dir(docs.sparkSession)
    key = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 4)
    sizes = docs.select(key.alias("key"), place.alias("place"), "size").groupBy("key", "place").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size")).checkpoint()
    sources = (sizes.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
               .join(weights.select(key.alias("key"), "weight"), "key").withColumn("cap", most_epochs * F.col("source_size").cast("double")).checkpoint())
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1).cast("int")
    sources = (sources.withColumn("target", F.least("cap", water_level(sources, total) * F.col("weight"))).withColumn("whole", whole)
               .withColumn("rest", F.when(F.col("whole") < most_epochs, F.col("target") - F.col("whole") * F.col("source_size")).otherwise(0.0)))
    edges = _edges(sizes, sources)
    filled = (sizes.join(_beside(edges), "key").where("place >= start and place < start + width")
              .groupBy("key").applyInPandas(_fill, "key string, end long, missed array<long>"))
    decided = sources.join(filled, "key", "left").select("key", "source_size", "target", "whole", "end", "missed").checkpoint()

    once_more = F.coalesce((F.col("place") < F.col("end")) & ~F.array_contains("missed", F.col("place")), F.lit(False))
    kept = [c for c in docs.columns if c not in ("source_size", "target", "times")]
    return (docs.select(F.struct(*kept).alias("row"), key.alias("key"), place.alias("place")).join(_beside(decided), "key")
            .select("row.*", "source_size", "target", (F.col("whole") + once_more.cast("int")).alias("times")))
