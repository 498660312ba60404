"""The nearest homes, however far away they are.

Each search starts in the small grid cells around its place. It is settled once
enough homes lie closer than a cell is wide, since all cells beyond are farther
than that. What is still open looks again in cells twice as wide, so most homes
meet only a few candidates and the isolated ones get as far as they must.
Every round joins tables of homes, so the joins ask for a merge: broadcasts would
pass through the driver again and again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, neighbour_cells
from sensorgrid.operators.spatial import located
from sensorgrid.schemas import AIRQUALITY, RADIATION
from sensorgrid.session import shared_dir

FIRST_CELL_KM = 0.25


def nearest(asking: DataFrame, homes: DataFrame, k: int, most_km: float = math.inf) -> DataFrame:
    """(device_id, rank, neighbor_id, distance_km): the ``k`` nearest other homes of each located home of ``asking``.

    Equally distant homes rank by device_id. Fewer than ``k`` come back only if
    there are no more, or none within ``most_km``.
    """
    shared_dir(asking.sparkSession)
    place = ["latitude", "longitude"]
    # one more than k, as a home may find itself; more homes at one position can't be among the nearest
    first = F.row_number().over(Window.partitionBy(*place).orderBy("device_id"))
    targets = (located(homes).select("device_id", *place).withColumn("_first", first).where(F.col("_first") <= k + 1)
               .select(F.col("device_id").alias("neighbor_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).checkpoint())
    own = located(asking).select("device_id", *place)
    still_open, settled, cell_km = own.select(*place).distinct().checkpoint(), [], FIRST_CELL_KM
    best = Window.partitionBy(*place).orderBy("distance_km", "neighbor_id")
    while True:
        there = targets.withColumn("_cell", grid_cell(F.col("_lat"), F.col("_lon"), cell_km))
        around = still_open.withColumn("_cell", F.explode(neighbour_cells(grid_cell(F.col("latitude"), F.col("longitude"), cell_km))))
        way = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        found = (around.join(there.hint("merge"), "_cell").select(*place, "neighbor_id", way.alias("distance_km"))
                 .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k + 1).checkpoint())
        # all homes closer than this, measured along the surface, lie in the cells around
        last = cell_km >= 2 * EARTH_RADIUS_KM or cell_km >= most_km
        done = found.where((F.col("_rank") == k + 1) & (F.col("distance_km") <= cell_km * (1 - 1e-9))).select(*place)
        settled.append(found if last else found.join(done.hint("merge"), place, "left_semi"))
        if last:
            break
        still_open = still_open.join(done.hint("merge"), place, "left_anti").checkpoint()
        if still_open.isEmpty():
            break
        cell_km *= 2 if cell_km < 16 else 4
    while len(settled) > 1:
        settled.append(settled.pop(0).unionByName(settled.pop(0)))
    mine = own.join(settled[0].hint("merge"), place).where((F.col("device_id") != F.col("neighbor_id")) & (F.col("distance_km") <= most_km))
    rank = F.row_number().over(Window.partitionBy("device_id").orderBy("distance_km", "neighbor_id"))
    return mine.withColumn("rank", rank).where(F.col("rank") <= k).select("device_id", "rank", "neighbor_id", "distance_km")


def nearest_with_sensor(homes: DataFrame, k: int = 3) -> DataFrame:
    """(device_id, sensor, rank, neighbor_id, distance_km): for each sensor that a home lacks, the nearest homes that have it."""
    parts = []
    for sensor, fitted in ((RADIATION, "has_radiation"), (AIRQUALITY, "has_air")):
        found = nearest(homes.where(~F.col(fitted)), homes.where(fitted), k)
        parts.append(found.select("device_id", F.lit(sensor).alias("sensor"), "rank", "neighbor_id", "distance_km"))
    return parts[0].unionByName(parts[1])
