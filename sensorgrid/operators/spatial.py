"""The spatial stage: neighbour pairs, coverage gaps, faulty flags and gap filling.

Neighbour search is an equi-join on 3-D grid cells followed by an exact
haversine filter; the planner never sees a bare distance predicate (which
would plan as a nested loop). Gap filling measures the homes of an area against
those around them (``surroundings``), without a table of neighbour pairs.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.geo import grid_cell, haversine_km, neighbour_cells
from sensorgrid.functions.timeparse import window_end
from sensorgrid.operators.calibration import Calibration
from sensorgrid.operators.surroundings import around_homes, weighted_means
from sensorgrid.schemas import AIRQUALITY, DEFAULT_RADIUS_KM, RADIATION, WINDOW_SECONDS
from sensorgrid.session import shared_dir

# Result column of each sensor in the wide (sink) layout.
SENSOR_COLUMNS = {RADIATION: "radiation", AIRQUALITY: "air"}

# Shortest distance used in inverse-distance weights, so co-located homes get a finite weight.
MIN_DISTANCE_KM = 0.001

# Cells with more points are shared by several tasks when neighbours are paired.
CELL_POINTS = 1024

# Tasks that share the pairing of homes with windows.
HOME_BUCKETS = 64

# Default faulty-value bounds per sensor: (lower, upper); None means unbounded.
DEFAULT_BOUNDS: Mapping[str, tuple[float | None, float | None]] = {RADIATION: (0.0, None), AIRQUALITY: (0.0, None)}


def located(homes: DataFrame) -> DataFrame:
    return homes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def neighbour_pairs(points: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, id_col: str = "device_id",
                    include_self: bool = False) -> DataFrame:
    """Ordered pairs (id, neighbor_id, distance_km) of located points within ``radius_km``.

    Both directions appear. One side is expanded to its 27 surrounding grid
    cells of edge ``radius_km`` and equi-joined on the cell of the other side;
    the exact haversine filter follows. A chord never exceeds its arc, so no
    pair within the radius is missed, at the date line and poles included. The
    points of a crowded cell are dealt into shares, so a town is no single task.
    """
    # A hair above the radius keeps pairs at exactly the radius inside adjacent cells.
    cell_km = float(radius_km) * (1.0 + 1e-9) if radius_km > 0 else 1e-6
    pts = located(points).select(F.col(id_col).alias("_id"), "latitude", "longitude",
                                 grid_cell(F.col("latitude"), F.col("longitude"), cell_km).alias("_cell"))
    left = pts.select(F.col("_id").alias("a_id"), F.col("latitude").alias("a_lat"),
                      F.col("longitude").alias("a_lon"), F.explode(neighbour_cells(F.col("_cell"))).alias("_cell"))
    right = pts.select(F.col("_id").alias("b_id"), F.col("latitude").alias("b_lat"),
                       F.col("longitude").alias("b_lon"), "_cell")
    cells = right.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / CELL_POINTS).cast("int").alias("_shares"))
    left = left.join(cells, "_cell").withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    right = right.join(cells, "_cell").withColumn("_share", F.pmod(F.xxhash64("b_id"), F.col("_shares")).cast("int"))
    joined = left.join(right, ["_cell", "_share"])
    if not include_self:
        joined = joined.where(F.col("a_id") != F.col("b_id"))
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return (joined.select(F.col("a_id").alias(id_col), F.col("b_id").alias("neighbor_id"), dist.alias("distance_km"))
            .where(F.col("distance_km") <= F.lit(float(radius_km))))


def home_windows(homes: DataFrame, windows: DataFrame) -> DataFrame:
    """Every home paired with every observed window, however far apart the windows lie.

    Homes fall into buckets by their id and each bucket gets a copy of the
    windows, so the pairing is an equi-join that many tasks share.
    """
    copies = windows.select("ctime", F.explode(F.sequence(F.lit(0), F.lit(HOME_BUCKETS - 1))).alias("_bucket"))
    placed = homes.withColumn("_bucket", F.pmod(F.xxhash64("device_id"), F.lit(HOME_BUCKETS)).cast("int"))
    return placed.join(copies, "_bucket").drop("_bucket")


def home_coverage(readings: DataFrame, homes: DataFrame, calibration: Calibration,
                  seconds: int = WINDOW_SECONDS) -> DataFrame:
    """One row per registered home and observed window with calibrated radiation and air.

    Values are means of all the home's valid readings in the window whatever
    position they report; NULL where the sensor has none. Readings of devices
    missing from the registry are ignored.
    """
    shared_dir(readings.sparkSession)
    means = (readings.groupBy("device_id", window_end(F.col("ctime"), seconds).alias("ctime"))
             .agg(*[F.avg(F.when(F.col("sensor") == s, F.col("value"))).alias(f"_m_{c}")
                    for s, c in SENSOR_COLUMNS.items()],
                  *[F.count(F.when(F.col("sensor") == s, 1)).alias(f"_n_{c}") for s, c in SENSOR_COLUMNS.items()])
             .checkpoint())  # small, and both the windows and the values come from it
    grid = home_windows(homes.select("device_id", "latitude", "longitude"), means.select("ctime").distinct())
    joined = grid.join(means, ["device_id", "ctime"], "left")
    return joined.select(
        "device_id", "latitude", "longitude", "ctime",
        *[F.when(F.col(f"_n_{c}") > 0, calibration.apply(s, F.col(f"_m_{c}"))).alias(c)
          for s, c in SENSOR_COLUMNS.items()])


def is_faulty(value: Column, lower: float | None, upper: float | None) -> Column:
    """TRUE for a present value that is NaN, infinite or outside the bounds; FALSE for NULL."""
    bad = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    if lower is not None:
        bad = bad | (value < F.lit(float(lower)))
    if upper is not None:
        bad = bad | (value > F.lit(float(upper)))
    return F.when(value.isNull(), F.lit(False)).otherwise(bad)


def flag_faulty(coverage: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]] = DEFAULT_BOUNDS
                ) -> DataFrame:
    """Add ``<col>_faulty`` flags per sensor; values are unchanged."""
    out = coverage
    for sensor, col in SENSOR_COLUMNS.items():
        lower, upper = bounds.get(sensor, (None, None))
        out = out.withColumn(f"{col}_faulty", is_faulty(F.col(col), lower, upper))
    return out


def town_summary(flagged: DataFrame, homes: DataFrame) -> DataFrame:
    """Per town and window: homes, located homes and the mean of their sound doses.

    Town names are typed by hand: outer white space and case do not count. Homes
    without a town are left out; a town whose homes are all silent has a NULL dose.
    """
    name = F.lower(F.regexp_replace("town", r"(?U)^\s+|\s+$", ""))
    towns = homes.select("device_id", name.alias("town")).where("town <> ''")
    located_home = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (flagged.join(towns, "device_id").groupBy("town", "ctime")
            .agg(F.count(F.lit(1)).alias("homes"), F.count(F.when(located_home, 1)).alias("located_homes"),
                 F.avg(F.when(~F.col("radiation_faulty"), F.col("radiation"))).alias("mean_dose")))


def distance_weight(distance_km: Column, power: float = 2.0) -> Column:
    """1 / max(d, MIN_DISTANCE_KM) ^ power; power 0 weighs all alike."""
    return F.lit(1.0) if power == 0 else F.lit(1.0) / F.pow(F.greatest(distance_km, F.lit(MIN_DISTANCE_KM)), F.lit(float(power)))


def idw(km: np.ndarray, power: float = 2.0) -> np.ndarray:
    """Twin of ``distance_weight`` for arrays."""
    return np.maximum(km, MIN_DISTANCE_KM) ** -float(power)


def idw_predict(targets: DataFrame, pairs: DataFrame, donors: DataFrame, power: float = 2.0) -> DataFrame:
    """Inverse-distance-weighted value per target (device_id, ctime, sensor).

    ``pairs`` gives each target's neighbours within the radius, ``donors`` the
    measured values (device_id, ctime, sensor, value); they count by ``distance_weight``.
    Targets without a donor are absent from the output.
    """
    donor = donors.select(F.col("device_id").alias("neighbor_id"), "ctime", "sensor", F.col("value").alias("_v"))
    return (targets.select("device_id", "ctime", "sensor")
            .join(pairs.select("device_id", "neighbor_id", "distance_km"), "device_id")
            .join(donor, ["neighbor_id", "ctime", "sensor"])
            .withColumn("_w", distance_weight(F.col("distance_km"), power))
            .groupBy("device_id", "ctime", "sensor")
            .agg(F.try_divide(F.sum(F.col("_w") * F.col("_v")), F.sum("_w")).alias("predicted"),
                 F.count(F.lit(1)).alias("donors")))


def with_surroundings(flagged: DataFrame, near: DataFrame | float, power: float = 2.0) -> DataFrame:
    """The sound values of ``flagged``, and beside each as ``<col>_near`` what other homes' sound values make of it.

    ``near`` is the radius in km or, where other rules say who is a neighbour, a table of
    pairs as from ``neighbour_pairs``. NULL where no neighbour has a sound value in that window.
    """
    columns = tuple(SENSOR_COLUMNS.values())
    sound = flagged.select("device_id", "latitude", "longitude", "ctime", *[F.when(~F.col(f"{col}_faulty"), F.col(col)).alias(col) for col in columns])
    if not isinstance(near, DataFrame):
        return around_homes(sound, columns, near, weighted_means(near, lambda km: idw(km, power)))
    parts = [F.struct(F.lit(sensor).alias("sensor"), F.col(col).alias("value")) for sensor, col in SENSOR_COLUMNS.items()]
    long = sound.select("device_id", "ctime", F.inline(F.array(*parts)))
    predicted = (idw_predict(long, near, long.where("value is not null"), power).groupBy("device_id", "ctime")
                 .agg(*[F.max(F.when(F.col("sensor") == sensor, F.col("predicted"))).alias(f"{col}_near") for sensor, col in SENSOR_COLUMNS.items()]))
    return sound.join(predicted, ["device_id", "ctime"], "left")


def spatial_fill(flagged: DataFrame, near: DataFrame | float = DEFAULT_RADIUS_KM, power: float = 2.0) -> DataFrame:
    """Fill missing or faulty values by IDW from measured, non-faulty homes nearby (``near`` as in ``with_surroundings``).

    Per sensor the origin is 'measured', 'interpolated' or 'missing' (no
    donor, value NULL). Filled values never donate; unlocated homes have no
    neighbours and so no donors.
    """
    filled = []
    for col in SENSOR_COLUMNS.values():
        own, around = F.col(col), F.col(f"{col}_near")
        filled += [F.coalesce(own, around).alias(col),
                   F.when(own.isNotNull(), F.lit("measured")).when(around.isNotNull(), F.lit("interpolated")).otherwise(F.lit("missing")).alias(f"{col}_origin")]
    return with_surroundings(flagged, near, power).select("device_id", "latitude", "longitude", "ctime", *filled)


def gap_donor_counts(filled: DataFrame) -> DataFrame:
    """Per sensor: home-windows, measured, gaps, filled (interpolated) and unfilled (missing)."""
    parts = [F.struct(F.lit(s).alias("sensor"), F.col(f"{c}_origin").alias("origin"))
             for s, c in SENSOR_COLUMNS.items()]
    long = filled.select(F.inline(F.array(*parts)))
    return (long.groupBy("sensor")
            .agg(F.count(F.lit(1)).alias("home_windows"),
                 F.count(F.when(F.col("origin") == "measured", 1)).alias("measured"),
                 F.count(F.when(F.col("origin") != "measured", 1)).alias("gaps"),
                 F.count(F.when(F.col("origin") == "interpolated", 1)).alias("filled"),
                 F.count(F.when(F.col("origin") == "missing", 1)).alias("unfilled")))


def holdout_error(flagged: DataFrame, near: DataFrame | float = DEFAULT_RADIUS_KM, power: float = 2.0) -> DataFrame:
    """Leave-one-out accuracy of IDW per sensor: held_out, predicted, mae, rmse."""
    parts = [F.struct(F.lit(sensor).alias("sensor"), F.col(col).alias("value"), F.col(f"{col}_near").alias("predicted")) for sensor, col in SENSOR_COLUMNS.items()]
    scored = with_surroundings(flagged, near, power).select(F.inline(F.array(*parts))).where("value is not null")
    err = F.col("predicted") - F.col("value")
    return (scored.groupBy("sensor")
            .agg(F.count(F.lit(1)).alias("held_out"), F.count("predicted").alias("predicted"),
                 F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")))
