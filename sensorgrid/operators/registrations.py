"""Readings credited to the home that their unit was registered to at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.operators.calibration import Calibration
from sensorgrid.schemas import AIRQUALITY, RADIATION


def registration_periods(registrations: DataFrame) -> DataFrame:
    """(device_id, registration_id, latitude, longitude, since, until): one row for each registration, and one for the time before the first.

    Of registrations at the same time, the one with the largest id counts.
    """
    kept = (registrations.groupBy("device_id", F.col("registered_at").alias("since"))
            .agg(F.max(F.struct("registration_id", "latitude", "longitude")).alias("_r")))
    periods = kept.select("device_id", "_r.*", "since", F.lead("since").over(Window.partitionBy("device_id").orderBy("since")).alias("until"))
    before = kept.groupBy("device_id").agg(F.min("since").alias("until"))
    return periods.unionByName(before, allowMissingColumns=True)


def readings_by_registration(readings: DataFrame, registrations: DataFrame, calibration: Calibration) -> DataFrame:
    """Per device and registration: its readings, their first and last time, and the calibrated means of both sensors.

    Readings from before a device's first registration have a row without one;
    devices that were never registered are left out.
    """
    # one row for each second and unit, so a chatty unit has no more than others to join
    seconds = readings.groupBy("device_id", "sensor", "ctime").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum"))
    during = (F.col("since").isNull() | (F.col("ctime") >= F.col("since"))) & (F.col("until").isNull() | (F.col("ctime") < F.col("until")))
    placed = seconds.join(registration_periods(registrations), "device_id").where(during)

    def mean(sensor: str) -> F.Column:
        own = F.col("sensor") == sensor
        return calibration.apply(sensor, F.sum(F.when(own, F.col("sum"))) / F.sum(F.when(own, F.col("n"))))

    return (placed.groupBy("device_id", "registration_id", "latitude", "longitude")
            .agg(F.sum("n").alias("readings"), F.min("ctime").alias("first_ctime"), F.max("ctime").alias("last_ctime"),
                 mean(RADIATION).alias("radiation"), mean(AIRQUALITY).alias("air")))
