"""Operational reports over the message log and the results.

Every report is a grouped aggregation whose functions combine map-side
(count, sum, min, max, min over structs), so a chatty device or a payload
delivered many times adds one partial row per task to the shuffle, not one
row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.geo import cartesian_km, haversine_km
from sensorgrid.functions.timeparse import seconds_between, window_end, window_start
from sensorgrid.schemas import AIRQUALITY, RADIATION, WINDOW_SECONDS


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload texts delivered more than once per topic, with the first copy and the spread."""
    first = F.min(F.struct("arrived_at", "partition", "offset"))
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                 F.max("arrived_at").alias("_last"))
            .where(F.col("copies") >= 2)
            .select("topic", "value", "copies",
                    F.col("_first.partition").alias("first_offset_partition"),
                    F.col("_first.offset").alias("first_offset"),
                    seconds_between(F.col("_last"), F.col("_first.arrived_at")).alias("spread_seconds")))


def late_arrivals(readings: DataFrame, allowance_seconds: int = 60, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per topic and event-time window: readings, those arriving after end + allowance, worst lag."""
    end = window_end(F.col("ctime"), seconds)
    late = F.col("arrived_at") > end + F.expr(f"INTERVAL {allowance_seconds} SECONDS")
    return (readings.select(F.col("sensor").alias("topic"), end.alias("window_end"), late.alias("_late"),
                            seconds_between(F.col("arrived_at"), F.col("ctime")).alias("_lag"))
            .groupBy("topic", "window_end")
            .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("_late"), 1)).alias("late"),
                 F.max("_lag").alias("max_lag_seconds")))


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and the busiest second per topic and arrival minute."""
    per_second = (messages
                  .select("topic", window_start(F.col("arrived_at"), 1).alias("_second"),
                          F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("_bytes"))
                  .groupBy("topic", "_second")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_bytes")))
    return (per_second.groupBy("topic", window_start(F.col("_second"), 60).alias("minute"))
            .agg(F.sum("_n").alias("messages"), F.sum("_bytes").alias("payload_bytes"),
                 F.max("_n").alias("peak_per_second")))


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: volume, key spread, offsets and the most frequent key."""
    per_key = (messages.groupBy("topic", "partition", "msg_key")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_lo"), F.max("offset").alias("_hi")))
    keyed = F.col("msg_key").isNotNull()
    # Most rows first, ties to the smallest key: the minimum of (-count, key).
    top = F.min(F.when(keyed, F.struct((-F.col("_n")).alias("neg"), F.col("msg_key").alias("key"))))
    return (per_key.groupBy("topic", "partition")
            .agg(F.sum("_n").alias("messages"), F.count(F.when(keyed, 1)).alias("keys"),
                 F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), F.lit(0)).alias("null_keys"),
                 F.min("_lo").alias("min_offset"), F.max("_hi").alias("max_offset"), top.alias("_top"))
            .select("topic", "partition", F.col("messages").cast("bigint").alias("messages"), "keys",
                    F.col("null_keys").cast("bigint").alias("null_keys"), "min_offset", "max_offset",
                    F.col("_top.key").alias("top_key"),
                    (-F.col("_top.neg") / F.col("messages")).alias("top_share")))


def device_message_counts(readings: DataFrame) -> DataFrame:
    """Valid readings per topic and device with the device's share of its topic."""
    per_device = (readings.groupBy(F.col("sensor").alias("topic"), "device_id")
                  .agg(F.count(F.lit(1)).alias("readings"), F.min("arrived_at").alias("first_arrival"),
                       F.max("arrived_at").alias("last_arrival")))
    # One row per topic: joined back by topic key, the planner broadcasts it at run time.
    totals = per_device.groupBy("topic").agg(F.sum("readings").alias("_total"))
    return (per_device.join(totals, "topic")
            .select("topic", "device_id", "readings", (F.col("readings") / F.col("_total")).alias("share"),
                    "first_arrival", "last_arrival"))


def unregistered_devices(readings: DataFrame, homes: DataFrame) -> DataFrame:
    """Devices with valid readings and no registry row: volume, sensors and event-time span."""
    per_device = (readings.groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("sensor").alias("sensors"),
                       F.min("ctime").alias("first_ctime"), F.max("ctime").alias("last_ctime")))
    return per_device.join(homes.select("device_id"), "device_id", "left_anti")


def _chord_km(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> Column:
    return F.sqrt(F.pow(a[0] - b[0], 2) + F.pow(a[1] - b[1], 2) + F.pow(a[2] - b[2], 2))


def moving_devices(readings: DataFrame) -> DataFrame:
    """Devices reporting more than one exact position and the largest distance between them.

    The farthest pair is found without pairing every position: with the
    positions' 3-D centroid m, r_max the largest distance to m and D_low the
    distance from the point farthest from m to its own farthest point (a lower
    bound of the diameter), both ends of the farthest pair satisfy
    r >= D_low - r_max (triangle inequality). Only those candidates are
    paired, which is exact and, for a compact cloud, a handful of points.
    """
    positions = (readings.groupBy("device_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_n")))
    x, y, z = cartesian_km(F.col("latitude"), F.col("longitude"))
    pos = positions.select("device_id", "latitude", "longitude", "_n", x.alias("x"), y.alias("y"), z.alias("z"))
    per_device = (pos.groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("positions"), F.sum("_n").alias("readings"),
                       F.avg("x").alias("mx"), F.avg("y").alias("my"), F.avg("z").alias("mz"))
                  .where(F.col("positions") >= 2))
    moving = pos.join(per_device, "device_id")
    r = _chord_km((F.col("x"), F.col("y"), F.col("z")), (F.col("mx"), F.col("my"), F.col("mz")))
    with_r = moving.withColumn("r", r)
    far = (with_r.groupBy("device_id")
           .agg(F.max(F.struct("r", "x", "y", "z")).alias("_f"), F.max("r").alias("r_max")))
    d_from_far = _chord_km((F.col("x"), F.col("y"), F.col("z")), (F.col("_f.x"), F.col("_f.y"), F.col("_f.z")))
    bound = (with_r.join(far, "device_id").groupBy("device_id", "r_max")
             .agg(F.max(d_from_far).alias("d_low")))
    candidates = (with_r.join(bound, "device_id").where(F.col("r") >= F.col("d_low") - F.col("r_max") - F.lit(1e-9))
                  .select("device_id", "latitude", "longitude", "x", "y", "z"))
    a = candidates.alias("a")
    b = candidates.alias("b")
    pairs = (a.join(b, (F.col("a.device_id") == F.col("b.device_id"))
                    & ((F.col("a.latitude") < F.col("b.latitude"))
                       | ((F.col("a.latitude") == F.col("b.latitude")) & (F.col("a.longitude") < F.col("b.longitude")))))
             .select(F.col("a.device_id").alias("device_id"),
                     haversine_km(F.col("a.latitude"), F.col("a.longitude"),
                                  F.col("b.latitude"), F.col("b.longitude")).alias("_d")))
    spread = pairs.groupBy("device_id").agg(F.max("_d").alias("max_spread_km"))
    return (per_device.join(spread, "device_id", "left")
            .select("device_id", "positions", F.col("readings").cast("bigint").alias("readings"),
                    F.coalesce(F.col("max_spread_km"), F.lit(0.0)).alias("max_spread_km")))


def negative_doses(calibrated_means: DataFrame) -> DataFrame:
    """Radiation device windows calibrated below zero (NaN is not below zero)."""
    return (calibrated_means.where((F.col("sensor") == RADIATION) & (F.col("calibrated") < 0)
                                   & ~F.isnan("calibrated"))
            .select("device_id", "latitude", "longitude", "window_end", "n", "mean", "calibrated"))


def sensor_windows_per_device(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per device and window: whether each sensor reported, and the event-time range."""
    return (readings.groupBy("device_id", window_end(F.col("ctime"), seconds).alias("ctime_end"))
            .agg(F.max(F.col("sensor") == RADIATION).alias("has_rad"),
                 F.max(F.col("sensor") == AIRQUALITY).alias("has_air"),
                 F.min("ctime").alias("_first"), F.max("ctime").alias("_last")))


def home_sensor_availability(readings: DataFrame, homes: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per registered home: windows each sensor reported in, windows with both, first and last reading."""
    per_window = sensor_windows_per_device(readings, seconds)
    per_device = (per_window.groupBy("device_id")
                  .agg(F.count(F.when(F.col("has_rad"), 1)).alias("radiation_windows"),
                       F.count(F.when(F.col("has_air"), 1)).alias("air_windows"),
                       F.count(F.when(F.col("has_rad") & F.col("has_air"), 1)).alias("both_windows"),
                       F.min("_first").alias("first_ctime"), F.max("_last").alias("last_ctime")))
    zero = F.lit(0).cast("bigint")
    return (homes.select("device_id", "has_radiation", "has_air").join(per_device, "device_id", "left")
            .select("device_id", "has_radiation", "has_air",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in ("radiation_windows", "air_windows", "both_windows")],
                    "first_ctime", "last_ctime"))


def window_coverage(readings: DataFrame, homes: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window: registered homes reporting radiation, air, both or nothing, and unregistered senders."""
    per_window = sensor_windows_per_device(readings, seconds)
    registry = homes.select("device_id").withColumn("_registered", F.lit(True))
    # The registry size as a scalar subquery, evaluated once and inlined.
    registered = homes.select(F.count(F.lit(1))).scalar()
    tagged = per_window.join(registry, "device_id", "left")
    reg = F.col("_registered").isNotNull()
    counts = (tagged.groupBy("ctime_end")
              .agg(F.count(F.when(reg & F.col("has_rad"), 1)).alias("radiation_homes"),
                   F.count(F.when(reg & F.col("has_air"), 1)).alias("air_homes"),
                   F.count(F.when(reg & F.col("has_rad") & F.col("has_air"), 1)).alias("both_homes"),
                   F.count(F.when(reg, 1)).alias("_heard"),
                   F.count(F.when(~reg, 1)).alias("other_devices")))
    return counts.select(F.col("ctime_end").alias("ctime"), registered.alias("registered"), "radiation_homes",
                         "air_homes", "both_homes", (registered - F.col("_heard")).alias("silent_homes"),
                         "other_devices")


def latest_per_device(results: DataFrame) -> DataFrame:
    """Each device's most recent result row; ties on time go to the smallest latitude, then longitude."""
    pick = F.min(F.struct((-F.unix_micros("ctime")).alias("_t"), "latitude", "longitude", "ctime",
                          "radiation", "air"))
    return (results.groupBy("deviceid").agg(pick.alias("_r"))
            .select("deviceid", "_r.latitude", "_r.longitude", "_r.ctime", "_r.radiation", "_r.air"))


def dose_summary(results: DataFrame) -> DataFrame:
    """Per device: merged windows and min/mean/max dose and mean air, NaN ignored."""
    rad = F.when(~F.isnan("radiation"), F.col("radiation"))
    air = F.when(~F.isnan("air"), F.col("air"))
    return (results.groupBy("deviceid")
            .agg(F.count(F.lit(1)).alias("windows"), F.min(rad).alias("min_radiation"),
                 F.avg(rad).alias("avg_radiation"), F.max(rad).alias("max_radiation"),
                 F.avg(air).alias("avg_air")))
