"""Simulated devices from a field-survey export: the feed for load runs.

Survey lines become homes (numbered in file order so both sensors of a home
share one id), each home is expanded into a one-second time series, readings
get repeatable noise, and the readings are rendered as device payloads.
Nothing depends on how the input is partitioned: ids come from a distributed
global numbering and noise from a hash of (seed, sensor, device, tick).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.payload import encode_envelope
from sensorgrid.functions.timeparse import format_event_time
from sensorgrid.operators.ranking import global_row_number
from sensorgrid.schemas import SENSORS

# First tick of the simulated series (UTC).
SERIES_START = _dt.datetime(2018, 1, 1, 0, 0, 0)
# Noise amplitude: later ticks add a uniform integer in [-15, 15].
NOISE_AMPLITUDE = 15


def assign_device_ids(survey: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Add ``device_id``: 1-based rank of ``order_col`` over the whole table (file order)."""
    return global_row_number(survey, [order_col], out="device_id")


def _leading(survey: DataFrame, n: int, order_col: str) -> DataFrame:
    """The rows up to the n-th smallest ``order_col``, which is found from that column alone."""
    last = survey.select(order_col).orderBy(order_col).limit(n).agg(F.max(order_col)).scalar()
    return survey.where(F.col(order_col) <= last)


def first_n(survey: DataFrame, n: int, order_col: str = "line_no") -> DataFrame:
    """The n rows earliest in file order, repeats included (all rows if fewer)."""
    if n <= 0:
        return survey.limit(0)
    return assign_device_ids(_leading(survey, n, order_col), order_col).where(F.col("device_id") <= n).drop("device_id")


def seeds(survey: DataFrame, n: int, order_col: str = "line_no") -> DataFrame:
    """First n survey lines as seed devices: device_id, latitude, longitude, base_value (cpm)."""
    numbered = assign_device_ids(_leading(survey, max(n, 0), order_col), order_col)
    return (numbered.where(F.col("device_id") <= max(n, 0))
            .select("device_id", "latitude", "longitude", F.col("cpm").alias("base_value")))


def expand_time_grid(seed_devices: DataFrame, ticks: int, start: _dt.datetime = SERIES_START) -> DataFrame:
    """Every seed crossed with ticks 0..T-1, one second apart from ``start`` (UTC).

    Each seed row generates its own ticks (a bounded sequence), so the
    expansion needs no join.
    """
    if ticks <= 0:
        return seed_devices.limit(0).select(
            "device_id", F.lit(0).cast("bigint").alias("tick"), F.lit(None).cast("timestamp").alias("ctime"),
            "latitude", "longitude", "base_value")
    start_micros = int((start - _dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    grid = seed_devices.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                         F.lit(int(ticks) - 1).cast("bigint"))).alias("tick"))
    ctime = F.timestamp_micros(F.lit(start_micros) + F.col("tick") * F.lit(1_000_000))
    return grid.select("device_id", "tick", ctime.alias("ctime"), "latitude", "longitude", "base_value")


def noise(seed: int, sensor: F.Column, device_id: F.Column, tick: F.Column,
          amplitude: int = NOISE_AMPLITUDE) -> F.Column:
    """Uniform integer in [-amplitude, amplitude] drawn from a hash of (seed, sensor, device, tick)."""
    span = 2 * amplitude + 1
    return F.pmod(F.xxhash64(F.lit(int(seed)), sensor, device_id, tick), F.lit(span)) - F.lit(amplitude)


def jitter_values(grid: DataFrame, seed: int, sensors=SENSORS) -> DataFrame:
    """Readings for every sensor: tick 0 keeps the base value, later ticks |base + noise|."""
    per_sensor = grid.select("*", F.explode(F.array(*[F.lit(s) for s in sensors])).alias("sensor"))
    u = noise(seed, F.col("sensor"), F.col("device_id"), F.col("tick"))
    value = F.when(F.col("tick") == 0, F.col("base_value")).otherwise(F.abs(F.col("base_value") + u))
    return per_sensor.withColumn("value", value)


def simulated_payloads(survey: DataFrame, n: int, ticks: int, seed: int, order_col: str = "line_no") -> DataFrame:
    """sensor, device_id, tick, latitude, longitude, value, ctime and the payload JSON."""
    readings = jitter_values(expand_time_grid(seeds(survey, n, order_col), ticks), seed)
    payload = encode_envelope(F.col("sensor"), F.col("device_id"), F.col("latitude"), F.col("longitude"),
                              F.col("value"), format_event_time(F.col("ctime")))
    return readings.select("sensor", "device_id", "tick", "latitude", "longitude", "value", "ctime",
                           payload.alias("payload"))


def encode_readings(valid: DataFrame) -> DataFrame:
    """Render valid readings (topic, partition, offset, sensor fields) back into payloads."""
    payload = encode_envelope(F.col("sensor"), F.col("device_id"), F.col("latitude"), F.col("longitude"),
                              F.col("value"), format_event_time(F.col("ctime")))
    return valid.select("topic", "partition", "offset", payload.alias("payload"))


def dedupe_lines(survey: DataFrame, content=("captured_at", "latitude", "longitude", "cpm", "unit"),
                 order_col: str = "line_no") -> DataFrame:
    """One row per distinct content (NULL equal to NULL): the earliest line and its copy count."""
    return (survey.groupBy(*content)
            .agg(F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("copies"))
            .select(order_col, *content, "copies"))
