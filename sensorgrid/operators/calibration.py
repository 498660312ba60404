"""Linear calibration of window means: calibrated = slope * mean + intercept.

Coefficients come from a calibration table keyed by sensor (or are passed in
directly). Only the rows of the two sensors are read, and their coefficients
become literals in the plan, so calibration needs no join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.schemas import AIRQUALITY, RADIATION, SENSORS

# Coefficients of the processing job: radiation CPM to uSv/h; air passes through.
DEFAULT_COEFFICIENTS = {RADIATION: (0.002956, -0.010132), AIRQUALITY: (1.0, 0.0)}


def calibrate_units(means: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``air``: each mean by its own unit's (device_id, slope, intercept); NULL for a unit without any."""
    return (means.join(units.select("device_id", "slope", "intercept"), "device_id", "left")
            .select(*means.columns, (F.col("slope") * F.col("mean") + F.col("intercept")).alias("air")))


@dataclass(frozen=True)
class Calibration:
    coefficients: Mapping[str, tuple[float, float]] = field(default_factory=lambda: dict(DEFAULT_COEFFICIENTS))

    @classmethod
    def from_table(cls, table: DataFrame) -> Calibration:
        """Read the sensors' (sensor, slope, intercept) rows; each sensor may have one."""
        rows = (table.where(F.col("sensor").isin(*SENSORS)).groupBy("sensor")
                .agg(F.count(F.lit(1)).alias("n"), F.first("slope").alias("slope"), F.first("intercept").alias("intercept"))
                .collect())
        repeated = [r["sensor"] for r in rows if r["n"] > 1]
        if repeated:
            raise ValueError(f"calibration table repeats sensors {repeated}")
        return cls({r["sensor"]: (float(r["slope"]), float(r["intercept"])) for r in rows})

    def has(self, sensor: str) -> bool:
        return sensor in self.coefficients

    def apply(self, sensor: str, mean: Column) -> Column:
        """Calibrated value of one sensor's mean; NULL when the sensor has no row."""
        if sensor not in self.coefficients:
            return F.lit(None).cast("double")
        slope, intercept = self.coefficients[sensor]
        return mean * F.lit(slope) + F.lit(intercept)

    def apply_by(self, sensor_col: Column, mean: Column) -> Column:
        """Calibrated value when the sensor is a column (long layout)."""
        expr = None
        for sensor, (slope, intercept) in self.coefficients.items():
            value = mean * F.lit(slope) + F.lit(intercept)
            expr = F.when(sensor_col == F.lit(sensor), value) if expr is None else expr.when(
                sensor_col == F.lit(sensor), value)
        return expr if expr is not None else F.lit(None).cast("double")
