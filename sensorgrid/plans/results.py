"""Batch results jobs: window means, calibration, the sensor merge and the backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.operators import readings as R
from sensorgrid.operators import repair
from sensorgrid.operators.calibration import Calibration, calibrate_units
from sensorgrid.operators.means import calibrate_means as _calibrate
from sensorgrid.operators.means import device_window_means as _means
from sensorgrid.operators.means import merged_means
from sensorgrid.schemas import AIRQUALITY
from sensorgrid.session import scratch_path
from sensorgrid.sinks.results_files import land_by_window
from sensorgrid.sources.tables import TableSet


def load_calibration(tables: TableSet) -> Calibration:
    return Calibration.from_table(tables.calibration())


def device_window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count of valid readings per sensor, device, position and minute."""
    return _means(R.valid_readings(TableSet(spark, tables_dir).messages()))


def calibrate_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window means plus the calibrated value from the calibration table."""
    tables = TableSet(spark, tables_dir)
    return _calibrate(_means(R.valid_readings(tables.messages())), load_calibration(tables))


def calibrated_air_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air window means in µg/m³, each by its own unit's calibration; NULL for a unit without any."""
    tables = TableSet(spark, tables_dir)
    air = _means(R.valid_readings(tables.messages(), keep=())).where(F.col("sensor") == AIRQUALITY).drop("sensor")
    return calibrate_units(air, tables.air_calibration())


def merge_sensors_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer merge of calibrated radiation and air per device, position and minute."""
    tables = TableSet(spark, tables_dir)
    return merged_means(R.valid_readings(tables.messages()), load_calibration(tables), how="outer")


def backfill_results(messages: DataFrame, calibration: Calibration) -> DataFrame:
    """Replay a message feed (topic, value) into result rows: the inner merge."""
    return merged_means(R.valid_readings(messages, keep=()), calibration, how="inner")


def inner_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results rows of the whole message log, computed without writing."""
    tables = TableSet(spark, tables_dir)
    return backfill_results(tables.messages(), load_calibration(tables))


def repaired_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results rows that change, or appear, once readings with firmware slips are repaired."""
    tables = TableSet(spark, tables_dir)
    readings = repair.with_repaired_readings(tables.messages())
    return merged_means(readings, load_calibration(tables), how="inner", counted=["repaired"]).where("repaired > 0")


def sensor_results_backfill(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Batch replay of the whole message log into the results table.

    The stored message log is the archived feed. Rows are written partitioned
    by window, replacing the windows they cover, so a rerun never duplicates
    them; the table is read back as the answer.
    """
    tables = TableSet(spark, tables_dir)
    out = output or scratch_path(spark, "results_backfill")
    return land_by_window(backfill_results(tables.messages(), load_calibration(tables)), out, "ctime")
