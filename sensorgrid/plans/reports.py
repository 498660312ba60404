"""Report jobs: log health, lateness, skew, registry coverage and result summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.operators import readings as R
from sensorgrid.operators import reports as Rep
from sensorgrid.operators.means import calibrate_means, device_window_means
from sensorgrid.operators.registrations import readings_by_registration as credited
from sensorgrid.plans.results import inner_results, load_calibration
from sensorgrid.sources.tables import TableSet


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once per topic: copies, first copy and time spread."""
    return Rep.duplicate_payloads(TableSet(spark, tables_dir).messages())


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and window: valid readings, late ones and the largest delivery lag."""
    return Rep.late_arrivals(R.valid_readings(TableSet(spark, tables_dir).messages()))


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, payload bytes and peak per-second rate per topic and arrival minute."""
    return Rep.topic_throughput(TableSet(spark, tables_dir).messages())


def partition_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, key concentration and offset range."""
    return Rep.partition_load(TableSet(spark, tables_dir).messages())


def device_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact valid-reading counts per topic and device, with shares and arrival span."""
    return Rep.device_message_counts(R.valid_readings(TableSet(spark, tables_dir).messages()))


def unregistered_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending valid readings that the home registry does not know."""
    tables = TableSet(spark, tables_dir)
    return Rep.unregistered_devices(R.valid_readings(tables.messages()), tables.homes())


def readings_by_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's readings by the home it was registered to at the time, and those from before its first registration."""
    tables = TableSet(spark, tables_dir)
    return credited(R.valid_readings(tables.messages(), keep=()), tables.registrations(), load_calibration(tables))


def moving_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices reporting several positions and how far apart those positions are."""
    return Rep.moving_devices(R.valid_readings(TableSet(spark, tables_dir).messages()))


def negative_dose_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radiation device windows whose calibrated dose is below zero."""
    tables = TableSet(spark, tables_dir)
    means = calibrate_means(device_window_means(R.valid_readings(tables.messages())), load_calibration(tables))
    return Rep.negative_doses(means)


def home_sensor_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered home: windows heard per sensor and first/last reading time."""
    tables = TableSet(spark, tables_dir)
    return Rep.home_sensor_availability(R.valid_readings(tables.messages()), tables.homes())


def window_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: how many registered homes reported each sensor, both, or nothing."""
    tables = TableSet(spark, tables_dir)
    return Rep.window_coverage(R.valid_readings(tables.messages()), tables.homes())


def device_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current map state: every device's most recent result row."""
    return Rep.latest_per_device(inner_results(spark, tables_dir))


def device_dose_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device over the whole span: merged windows and dose/air statistics."""
    return Rep.dose_summary(inner_results(spark, tables_dir))
