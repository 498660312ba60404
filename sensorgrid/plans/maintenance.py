"""Results-table maintenance, lateness and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.operators import lateness as L
from sensorgrid.operators import readings as R
from sensorgrid.operators import results_table as RT
from sensorgrid.operators import sketches as SK
from sensorgrid.plans.results import inner_results
from sensorgrid.schemas import RESULT_COLUMNS
from sensorgrid.session import scratch_path, shared_dir
from sensorgrid.sinks.results_files import land_by_window
from sensorgrid.sinks.tables import read_table, replace_table
from sensorgrid.sources.tables import TableSet


def compact_results_table(spark: SparkSession, path: str) -> DataFrame:
    """Replace the results table at ``path`` with one row per key, atomically; returns its rows and how many copies each had."""
    shared_dir(spark)
    compacted = RT.dedupe_results(read_table(spark, path)).checkpoint()
    replace_table(compacted.select(*RESULT_COLUMNS), path)
    return compacted


def upsert_results_table(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Merge new rows into the results table at ``path`` in place, atomically; returns the new table."""
    replace_table(RT.upsert_results(read_table(spark, path), new_rows), path)
    return read_table(spark, path)


def reconcile_stored_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys only stored, only recomputed, or in both (with differences) over the shared windows."""
    return RT.reconcile(TableSet(spark, tables_dir).stored_results(), inner_results(spark, tables_dir))


def stream_late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and window: readings that reach the event-time stream behind their topic's watermark."""
    readings = R.valid_readings(TableSet(spark, tables_dir).messages(), keep=("arrived_at", "partition", "offset"))
    return L.late_drops(readings)


def approx_cell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of raw readings per sensor and 0.1-degree cell."""
    return SK.cell_quantiles(R.valid_readings(TableSet(spark, tables_dir).messages(), keep=()))


def approx_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting devices per sensor, window and 0.1-degree cell."""
    return SK.distinct_devices(R.valid_readings(TableSet(spark, tables_dir).messages(), keep=()))


def active_devices_by_period(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Readings and devices of each cell over the last 5, 15 and 30 minutes, at every minute.

    One summary per sensor, cell and window is stored; all periods are answered from those.
    """
    summaries = SK.device_sketches(R.valid_readings(TableSet(spark, tables_dir).messages(), keep=()))
    return SK.active_devices(land_by_window(summaries, output or scratch_path(spark, "device_sketches"), "ctime"))


def heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending at least one percent of all valid readings."""
    return SK.heavy_hitters(R.valid_readings(TableSet(spark, tables_dir).messages(), keep=()))


def arrival_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of delivery lag per topic, for choosing the watermark delay."""
    return SK.arrival_lag_percentiles(R.valid_readings(TableSet(spark, tables_dir).messages()))
