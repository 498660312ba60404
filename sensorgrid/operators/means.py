"""Per-device window means and the merge of the two sensors.

The processing job averages each device per sensor over 60-second windows,
calibrates the means and merges the sensors on (device, position, window).
Averaging and merging share one grouping key, so both sensors are grouped in
one aggregation: ``avg(value) FILTER (sensor = s)`` per sensor. That is one
shuffle (with map-side partial aggregation, so a chatty device costs one
partial row per task) instead of two aggregations and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.timeparse import window_end
from sensorgrid.operators.calibration import Calibration
from sensorgrid.schemas import AIRQUALITY, RADIATION, WINDOW_SECONDS

MEANS_KEY = ("sensor", "device_id", "latitude", "longitude", "window_end")


def with_window(readings: DataFrame, seconds: int = WINDOW_SECONDS, time_col: str = "ctime",
                out: str = "window_end") -> DataFrame:
    """Attach the end of the tumbling window holding each reading's time."""
    return readings.withColumn(out, window_end(F.col(time_col), seconds))


def device_window_means(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """(sensor, device_id, latitude, longitude, window_end, n, mean) over valid readings.

    Positions are compared exactly, so a device reporting two positions forms
    two groups; repeated payloads count again; a NaN value makes the mean NaN.
    """
    return (with_window(readings, seconds)
            .groupBy(*MEANS_KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")))


def calibrate_means(means: DataFrame, calibration: Calibration) -> DataFrame:
    """Add ``calibrated``; a sensor without coefficients gets NULL."""
    return means.withColumn("calibrated", calibration.apply_by(F.col("sensor"), F.col("mean")))


def merged_means(readings: DataFrame, calibration: Calibration, seconds: int = WINDOW_SECONDS,
                 time_col: str = "ctime", how: str = "outer", counted: Sequence[str] = ()) -> DataFrame:
    """Calibrated radiation and air means per (device, position, window), in sink layout.

    For each boolean column named in ``counted`` there is one more column, with
    the number of readings of both sensors for which it is true.

    ``how='outer'`` keeps homes that report one sensor (the other is NULL);
    ``how='inner'`` keeps rows where both sensors reported, the results table.
    """
    grouped = (with_window(readings, seconds, time_col=time_col, out="ctime_end")
               .groupBy("device_id", "latitude", "longitude", "ctime_end")
               .agg(F.avg(F.when(F.col("sensor") == RADIATION, F.col("value"))).alias("_rad"),
                    F.avg(F.when(F.col("sensor") == AIRQUALITY, F.col("value"))).alias("_air"),
                    F.count(F.when(F.col("sensor") == RADIATION, F.lit(1))).alias("_nrad"),
                    F.count(F.when(F.col("sensor") == AIRQUALITY, F.lit(1))).alias("_nair"),
                    *[F.count(F.when(F.col(c), F.lit(1))).alias(c) for c in counted]))
    if how == "inner":
        grouped = grouped.where((F.col("_nrad") > 0) & (F.col("_nair") > 0))
    elif how != "outer":
        raise ValueError(f"unknown merge mode {how!r}")
    return results_layout(grouped, calibration, counted)


def results_layout(grouped: DataFrame, calibration: Calibration, keep: Sequence[str] = ()) -> DataFrame:
    """Project grouped sensor means to deviceid, latitude, longitude, ctime, radiation, air, and the columns to keep."""
    return grouped.select(
        F.col("device_id").alias("deviceid"), "latitude", "longitude", F.col("ctime_end").alias("ctime"),
        F.when(F.col("_nrad") > 0, calibration.apply(RADIATION, F.col("_rad"))).alias("radiation"),
        F.when(F.col("_nair") > 0, calibration.apply(AIRQUALITY, F.col("_air"))).alias("air"), *keep)
