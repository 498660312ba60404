"""Which homes lie within a radius of each other, settled between cells instead of homes.

Two cells are compared by the boxes around their homes. If even their farthest
corners are close enough, all their homes are neighbours; if their nearest sides
are too far apart, none are. Only what is left in doubt, a thin band at the
radius, is cut into smaller cells and compared again, and the last few homes one
by one. A town's work so grows with its area, not with the square of its homes.

Homes at one position count as one place with several homes.

Joins of cells and places ask for a merge: each of many levels has its own, and
tables to broadcast would all pass through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km, neighbour_cells
from sensorgrid.operators.clusters import connected_components
from sensorgrid.operators.nearest import nearest
from sensorgrid.operators.spatial import located
from sensorgrid.schemas import DEFAULT_RADIUS_KM
from sensorgrid.session import shared_dir

FEW = 512
"""Two cells with so few pairs of places between them are compared place by place."""
MARGIN_KM = 1e-10
"""Cells are only judged as a whole if rounding can't change the verdict."""
AXES = ("x", "y", "z")


def places(homes: DataFrame) -> DataFrame:
    """(latitude, longitude, homes, first_id, x, y, z): the distinct positions of located homes."""
    grouped = located(homes).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("homes"), F.min("device_id").alias("first_id"))
    return grouped.select("*", *[value.alias(axis) for axis, value in zip(AXES, cartesian_km(F.col("latitude"), F.col("longitude")))])


def _cell(edge_km: float, level: int) -> Column:
    """The cell at ``level``; each level halves the edge, so a cell's parent is half its number."""
    return F.struct(*[F.floor(F.col(axis) / F.lit(edge_km / 2**level)).alias(f"c{axis}") for axis in AXES])


def _ancestor(cell: str, levels: int) -> Column:
    return F.struct(*[F.shiftright(F.col(f"{cell}.c{axis}"), levels).alias(f"c{axis}") for axis in AXES])


def _cells(found: DataFrame, edge_km: float, level: int) -> DataFrame:
    """(cell, places, homes, box) at ``level``."""
    box = F.struct(*[f(axis).alias(f"{axis}{k}") for axis in AXES for k, f in enumerate((F.min, F.max))])
    return found.groupBy(_cell(edge_km, level).alias("cell")).agg(F.count(F.lit(1)).alias("places"), F.sum("homes").alias("homes"), box.alias("box"))


def _gap(farthest: bool) -> Column:
    """The square of the shortest or the longest way between the boxes of the pair (a, b)."""
    total = F.lit(0.0)
    for axis in AXES:
        a_low, a_high, b_low, b_high = (F.col(f"{side}.box.{axis}{end}") for side in "ab" for end in (0, 1))
        way = F.greatest(b_high - a_low, a_high - b_low) if farthest else F.greatest(b_low - a_high, a_low - b_high, F.lit(0.0))
        total = total + way * way
    return total


def _chord(radius_km: float) -> float:
    """The straight line through the sphere between two points that lie so far apart on it."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def _edge(radius_km: float) -> float:
    """The edge of the largest cells: neighbours lie in the same or in adjacent ones."""
    return max(_chord(radius_km), 1e-6) * (1 + 1e-9)


@dataclass
class Close:
    """What lies within the radius: ``cells`` has pairs (level, a, b) of whole cells, ``places`` pairs (level, a, b, one, other) of single places in them."""

    cells: DataFrame
    places: DataFrame


def close_cells(found: DataFrame, radius_km: float, top: int = 0) -> Close:
    """All pairs of places within the radius, in both directions, each in one pair of cells or by itself.

    With ``top`` above 0, one pair is enough to join two cells of that level: once
    it is found, the search between these two ends.
    """
    chord, edge = _chord(radius_km), _edge(radius_km)
    cells = _cells(found, edge, 0).select("cell", F.struct("cell", "places", "homes", "box").alias("a"))
    around = cells.select("a", F.explode(neighbour_cells(F.col("cell"))).alias("cell"))
    pairs = around.join(cells.withColumnRenamed("a", "b").hint("merge"), "cell").select("a", "b")
    whole, single, level = [], [], 0
    while True:
        inside = _gap(True) <= max(chord - MARGIN_KM, 0.0) ** 2
        judged = pairs.where(_gap(False) <= (chord + MARGIN_KM) ** 2).withColumn("inside", inside if level >= top else F.lit(False)).checkpoint()
        whole.append(judged.where("inside").select(F.lit(level).alias("level"), "a", "b"))
        doubt = judged.where("not inside").select("a", "b")
        if level >= top:
            if top:
                roots = [_ancestor(f"{side}.cell", level - top).alias(f"_{side}") for side in "ab"]
                linked = whole[-1].select(*roots).distinct()
                doubt = doubt.select("*", *roots).join(linked.hint("merge"), ["_a", "_b"], "left_anti").select("a", "b")
            few = F.col("a.places") * F.col("b.places") <= FEW
            own = found.select(_cell(edge, level).alias("cell"), F.struct("latitude", "longitude", "homes").alias("place"))
            tested = (doubt.where(few).join(own.select(F.col("cell").alias("_a"), F.col("place").alias("one")).hint("merge"), F.col("a.cell") == F.col("_a"))
                      .join(own.select(F.col("cell").alias("_b"), F.col("place").alias("other")).hint("merge"), F.col("b.cell") == F.col("_b")))
            way = haversine_km(F.col("one.latitude"), F.col("one.longitude"), F.col("other.latitude"), F.col("other.longitude"))
            single.append(tested.where(way <= radius_km).select(F.lit(level).alias("level"), "a", "b", "one", "other"))
            doubt = doubt.where(~few)
        if doubt.isEmpty():
            break
        level += 1
        children = _cells(found, edge, level).select(F.struct("cell", "places", "homes", "box").alias("child")).withColumn("parent", _ancestor("child.cell", 1))
        pairs = (doubt.join(children.select(F.col("parent").alias("_a"), F.col("child").alias("one")).hint("merge"), F.col("a.cell") == F.col("_a"))
                 .join(children.select(F.col("parent").alias("_b"), F.col("child").alias("other")).hint("merge"), F.col("b.cell") == F.col("_b"))
                 .select(F.col("one").alias("a"), F.col("other").alias("b")))
    for parts in (whole, single):
        while len(parts) > 1:
            parts.append(parts.pop(0).unionByName(parts.pop(0)))
    return Close(whole[0], single[0])


def neighbour_counts(homes: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Per located home: the number of other homes within the radius, and the distance of the nearest one."""
    shared_dir(homes.sparkSession)
    found = places(homes).checkpoint()
    close = close_cells(found, radius_km)
    sums = close.cells.groupBy("level", "a.cell").agg(F.sum("b.homes").alias("n")).checkpoint()
    counts = close.places.groupBy("one.latitude", "one.longitude").agg(F.sum("other.homes").alias("n"))
    for (level,) in sums.select("level").distinct().collect():
        placed = found.select("latitude", "longitude", _cell(_edge(radius_km), level).alias("cell"))
        counts = counts.unionByName(placed.join(sums.where(F.col("level") == level).hint("merge"), "cell").select("latitude", "longitude", "n"))
    counts = counts.groupBy("latitude", "longitude").agg(F.sum("n").alias("n"))
    own = located(homes).select("device_id", "latitude", "longitude")
    next_home = nearest(own, own, 1, most_km=radius_km).select("device_id", F.col("distance_km").alias("nearest_km"))
    # a home is among those counted around its place
    return (own.join(counts.hint("merge"), ["latitude", "longitude"]).join(next_home.hint("merge"), "device_id", "left")
            .select("device_id", (F.col("n") - 1).alias("neighbors"), "nearest_km"))


def home_clusters(homes: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """(device_id, cluster_id, cluster_size): homes joined by chains of neighbours; the smallest device_id names a cluster.

    Cells of half the radius are the nodes, since all homes in one are neighbours.
    """
    shared_dir(homes.sparkSession)
    found = places(homes).checkpoint()
    close = close_cells(found, radius_km, top=1)
    node = lambda side: F.struct(*[F.floor(F.col(f"{side}.cell.c{axis}") / F.pow(F.lit(2.0), F.col("level") - 1)).alias(f"c{axis}") for axis in AXES])
    links = close.cells.unionByName(close.places.select("level", "a", "b")).select(node("a").alias("a"), node("b").alias("b")).distinct()
    placed = located(homes).select("device_id", *[value.alias(axis) for axis, value in zip(AXES, cartesian_km(F.col("latitude"), F.col("longitude")))])
    placed = placed.select("device_id", _cell(_edge(radius_km), 1).alias("cell")).checkpoint()
    cells = placed.groupBy("cell").agg(F.min("device_id").alias("node"), F.count(F.lit(1)).alias("homes")).checkpoint()
    edges = (links.join(cells.select(F.col("cell").alias("a"), F.col("node").alias("device_id")), "a")
             .join(cells.select(F.col("cell").alias("b"), F.col("node").alias("neighbor_id")), "b"))
    # a cell is named by its smallest device_id, and so is a cluster of cells
    joined = connected_components(cells.select(F.col("node").alias("device_id")), edges).select(F.col("device_id").alias("node"), "cluster_id")
    named = cells.join(joined, "node").select("cell", "cluster_id", "homes")
    sizes = named.groupBy("cluster_id").agg(F.sum("homes").alias("cluster_size"))
    return placed.join(named.drop("homes"), "cell").join(sizes, "cluster_id").select("device_id", "cluster_id", "cluster_size")
