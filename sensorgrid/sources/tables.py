"""Batch access to the stored input tables (one Parquet folder or file per table).

Every reader selects its columns by name, so the Parquet scan reads only those
columns and Catalyst can push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.schemas import MESSAGE_COLUMNS

HOME_COLUMNS = ("device_id", "latitude", "longitude", "has_radiation", "has_air", "registered_at", "town")
SURVEY_COLUMNS = ("line_no", "captured_at", "latitude", "longitude", "cpm", "unit")
SEARCH_COLUMNS = ("search_id", "asked_at", "latitude", "longitude", "radius_km", "k")
CALIBRATION_COLUMNS = ("sensor", "slope", "intercept", "unit")
RESULT_TABLE_COLUMNS = ("deviceid", "latitude", "longitude", "ctime", "radiation", "air")


class TableSet:
    """The input tables found in one folder, ``<base>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def messages(self) -> DataFrame:
        """The broker message log: topic, partition, offset, arrived_at, msg_key, value."""
        return self.read("sensor_messages", MESSAGE_COLUMNS)

    def homes(self) -> DataFrame:
        return self.read("home_registry", HOME_COLUMNS)

    def survey(self) -> DataFrame:
        return self.read("survey_log", SURVEY_COLUMNS)

    def searches(self) -> DataFrame:
        return self.read("map_searches", SEARCH_COLUMNS)

    def calibration(self) -> DataFrame:
        return self.read("sensor_calibration", CALIBRATION_COLUMNS)

    def air_calibration(self) -> DataFrame:
        """Slope and intercept of each air unit, from millivolts to µg/m³."""
        return self.read("air_calibration", ("device_id", "slope", "intercept"))

    def window_history(self) -> DataFrame:
        """Uncalibrated window means from before the message log."""
        return self.read("window_history", ("device_id", "sensor", "window_end", "mean"))

    def registrations(self) -> DataFrame:
        """Which home each unit was registered to, and from when."""
        return self.read("registrations", ("registration_id", "device_id", "registered_at", "latitude", "longitude"))

    def stored_results(self) -> DataFrame:
        return self.read("stored_results", RESULT_TABLE_COLUMNS)
