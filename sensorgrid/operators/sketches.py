"""Approximate statistics for map density, skew and delivery lag at scale.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
whose rank error is at most n / accuracy, so they combine map-side like any
other aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.geo import degree_cell
from sensorgrid.functions.timeparse import seconds_between, window_end
from sensorgrid.schemas import CELL_DEGREES, WINDOW_SECONDS

# Quantile summary accuracy: rank error at most n / 10,000, well inside 0.5 % of n.
QUANTILE_ACCURACY = 10_000

# Sketches of 2^14 registers are off by 0.7 % as a rule, and exact but for rounding in small cells.
SKETCH_BITS = 14


def finite(col: str) -> F.Column:
    return ~F.isnan(col) & (F.abs(F.col(col)) != F.lit(float("inf")))


def cell_quantiles(readings: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Exact count and approximate median and 95th percentile of raw values per sensor and cell."""
    q = F.percentile_approx("value", [0.5, 0.95], QUANTILE_ACCURACY)
    return (readings.where(finite("value"))
            .groupBy("sensor", degree_cell(F.col("latitude"), cell_degrees).alias("cell_lat"),
                     degree_cell(F.col("longitude"), cell_degrees).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sensor", "cell_lat", "cell_lon", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def distinct_devices(readings: DataFrame, cell_degrees: float = CELL_DEGREES, seconds: int = WINDOW_SECONDS
                     ) -> DataFrame:
    """Readings and distinct devices per sensor, window and cell.

    Most cells hold few devices in a window, so one row per device is far smaller
    than a sketch per cell, and the count is exact.
    """
    cell = ("sensor", "ctime", "cell_lat", "cell_lon")
    per_device = (readings.groupBy("sensor", window_end(F.col("ctime"), seconds).alias("ctime"),
                                   degree_cell(F.col("latitude"), cell_degrees).alias("cell_lat"),
                                   degree_cell(F.col("longitude"), cell_degrees).alias("cell_lon"), "device_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    return per_device.groupBy(*cell).agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("devices"))


def device_sketches(readings: DataFrame, cell_degrees: float = CELL_DEGREES, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """(sensor, cell_lat, cell_lon, ctime, readings, devices): a window's readings, and a mergeable sketch of who sent them."""
    return (readings.groupBy("sensor", degree_cell(F.col("latitude"), cell_degrees).alias("cell_lat"),
                             degree_cell(F.col("longitude"), cell_degrees).alias("cell_lon"), window_end(F.col("ctime"), seconds).alias("ctime"))
            .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices")))


def active_devices(sketches: DataFrame, periods: Sequence[int] = (5, 15, 30), seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Readings and devices of each cell in the last so many minutes, at every window end that any cell has.

    All comes from what ``device_sketches`` stored. A device counts once in a period,
    however many windows it was heard in.
    """
    ends = sketches.select("ctime").distinct()
    step = F.expr(f"interval {seconds} seconds")
    counted = None
    for minutes in periods:
        # a window counts at its own end and at the ends that follow within the period
        until = F.col("ctime") + F.expr(f"interval {minutes * 60 - seconds} seconds")
        part = sketches.select("*", F.lit(minutes).alias("minutes"), F.explode(F.sequence("ctime", until, step)).alias("at"))
        counted = part if counted is None else counted.unionByName(part)
    return (counted.drop("ctime").join(ends.withColumnRenamed("ctime", "at"), "at", "left_semi")
            .groupBy("sensor", F.col("at").alias("ctime"), "minutes", "cell_lat", "cell_lon")
            .agg(F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices")))


def heavy_hitters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all valid readings, with their counts and shares.

    Per-device counts combine map-side, so even a device holding a third of
    all readings costs one partial row per task; the total is a scalar
    subquery over the same counts.
    """
    per_device = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = per_device.select(F.sum("est_count")).scalar()
    return (per_device.where(F.col("est_count") >= F.lit(share) * total)
            .select("device_id", "est_count", (F.col("est_count") / total).alias("est_share")))


def arrival_lag_percentiles(readings: DataFrame) -> DataFrame:
    """Per topic: exact count and maximum lag, approximate 50th, 90th and 99th percentiles."""
    lag = seconds_between(F.col("arrived_at"), F.col("ctime"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (readings.select(F.col("sensor").alias("topic"), lag.alias("lag"))
            .groupBy("topic").agg(F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag"), q.alias("_q"))
            .select("topic", "n", "max_lag", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
