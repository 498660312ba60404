"""What field surveys measured around homes, and how it changes over the years.

A survey log has many lines for one position, along roads above all. They are
added up there before any distance is computed, so each home meets each surveyed
position once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.geo import degree_cell, latitude_ok, longitude_ok
from sensorgrid.operators.seeds import dedupe_lines
from sensorgrid.operators.sketches import finite
from sensorgrid.operators.spatial import idw, located
from sensorgrid.operators.surroundings import Judge, Near, around_homes
from sensorgrid.schemas import CELL_DEGREES, DEFAULT_RADIUS_KM, RADIATION

YEAR_DAYS = 365.25
NO_HOME = -(2**63)
# Layouts of captured_at, all in UTC: with a space, ISO 8601 with milliseconds, and month first without seconds.
TIME_LAYOUTS = {
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z": "yyyy-MM-dd HH:mm:ss",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z": "MM/dd/yyyy HH:mm",
}


def survey_points(survey: DataFrame) -> DataFrame:
    """Survey lines with a position on the globe and a finite count per minute, each distinct content once."""
    unit = F.lower(F.regexp_replace("unit", r"(?U)^\s+|\s+$", ""))
    return dedupe_lines(survey).where(latitude_ok(F.col("latitude")) & longitude_ok(F.col("longitude")) & finite("cpm") & (unit == "cpm"))


def _survey_sums(radius_km: float, power: float) -> Judge:
    """Per home: the number of points around it, and the sums of their weights and of their weighted counts."""
    def judge(asked: np.ndarray, values: np.ndarray, near: Callable[[np.ndarray], Near]) -> np.ndarray:
        sums = np.zeros_like(values)
        for some, others, km in near(asked):
            close = km <= radius_km
            given = np.nan_to_num(values[others, :, 0])
            sums[some, :1, 0] += close @ given[:, :1]
            sums[some, 1:, 0] += np.where(close, idw(km, power), 0.0) @ given[:, 1:]
        return sums
    return judge


def survey_check(homes: DataFrame, readings: DataFrame, points: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, power: float = 2.0) -> DataFrame:
    """(device_id, home_cpm, survey_points, survey_cpm, ratio) of each located home.

    ``home_cpm`` is the median of its finite radiation readings, ``survey_cpm`` the
    survey's value at its position, interpolated from all points within the radius.
    A home without readings or without points nearby keeps its row, with NULLs.
    """
    usual = (readings.where((F.col("sensor") == RADIATION) & finite("value")).groupBy("device_id").agg(F.median("value").alias("home_cpm")))
    surveyed = points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("points"), F.sum("cpm").alias("cpm"))
    own = located(homes).select("device_id", "latitude", "longitude")
    # surveyed positions lie among the homes, as neighbours that ask for nothing
    nothing = F.lit(None).cast("double")
    both = (own.select("device_id", "latitude", "longitude", nothing.alias("points"), nothing.alias("weights"), nothing.alias("cpm"), F.lit(True).alias("home"))
            .unionByName(surveyed.select(F.lit(NO_HOME).alias("device_id"), "latitude", "longitude", "points", F.col("points").alias("weights"), "cpm", F.lit(False).alias("home")))
            .withColumn("ctime", F.timestamp_seconds(F.lit(0))))
    around = (around_homes(both, ("points", "weights", "cpm"), radius_km, _survey_sums(radius_km, power), F.col("home")).where("points_near > 0")
              .select("device_id", F.col("points_near").cast("long").alias("survey_points"), (F.col("cpm_near") / F.col("weights_near")).alias("survey_cpm")))
    return (own.join(around, "device_id", "left").join(usual, "device_id", "left")
            .select("device_id", "home_cpm", F.coalesce("survey_points", F.lit(0)).alias("survey_points"), "survey_cpm",
                    F.try_divide("home_cpm", "survey_cpm").alias("ratio")))


def capture_time(text: Column) -> Column:
    """A survey line's time in UTC; NULL for any other layout, or for no real time."""
    found = F.lit(None).cast("timestamp")
    for pattern, layout in TIME_LAYOUTS.items():
        # the zone is part of the text, so the session's own plays no role
        found = F.when(text.rlike(pattern), F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{layout} XXX"))).otherwise(found)
    return found


def yearly_change(points: DataFrame, cell_degrees: float = CELL_DEGREES, least_days: float = 365.0) -> DataFrame:
    """(cell_lat, cell_lon, points, first_at, last_at, yearly_change) of each map cell with timed points above 0.

    The change is the slope of the logarithm of the counts over the years: -0.1 is a
    fall of about a tenth a year. NULL where the points span less than ``least_days``.
    """
    timed = points.where("cpm > 0").withColumn("at", capture_time(F.col("captured_at"))).where("at is not null")
    # years since 2000 keep the sums of squares small enough to be exact
    years = (F.unix_micros("at") / 86_400e6 - 10_957.0) / YEAR_DAYS
    span = (F.unix_micros("last_at") - F.unix_micros("first_at")) / 86_400e6
    return (timed.groupBy(degree_cell(F.col("latitude"), cell_degrees).alias("cell_lat"), degree_cell(F.col("longitude"), cell_degrees).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("points"), F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.regr_slope(F.log("cpm"), years).alias("_slope"))
            .select("cell_lat", "cell_lon", "points", "first_at", "last_at", F.when(span >= least_days, F.col("_slope")).alias("yearly_change")))
