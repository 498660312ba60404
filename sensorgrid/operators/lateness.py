"""Which readings an event-time stream drops as late.

A reading arrives behind its topic's watermark when, at its arrival, the
topic had already delivered a valid reading whose event time is at least the
watermark delay past this reading's window end. The running maximum of event
time in arrival order is computed in two levels so no task holds a whole
topic: per arrival minute (a small table, scanned in order per topic) and,
inside each minute, over that minute's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.timeparse import window_end, window_start
from sensorgrid.schemas import WATERMARK_SECONDS, WINDOW_SECONDS

ARRIVAL_ORDER = ("arrived_at", "partition", "offset")


def flag_behind_watermark(readings: DataFrame, delay_seconds: int = WATERMARK_SECONDS,
                          seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_end`` and ``behind_watermark`` to valid readings (needs arrival order columns)."""
    r = readings.withColumn("_bucket", window_start(F.col("arrived_at"), 1)).withColumn(
        "window_end", window_end(F.col("ctime"), seconds))
    per_bucket = r.groupBy("sensor", "_bucket").agg(F.max("ctime").alias("_bmax"))
    # One row per topic and arrival second: ordered scan over that small table.
    before = per_bucket.withColumn("_prev_max", F.max("_bmax").over(
        Window.partitionBy("sensor").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("sensor", "_bucket").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in_max", F.max("ctime").over(within))
    r = r.join(before.select("sensor", "_bucket", "_prev_max"), ["sensor", "_bucket"])
    seen = F.greatest(F.col("_prev_max"), F.col("_in_max"))
    limit = F.col("window_end") + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return (r.withColumn("behind_watermark", F.coalesce(seen >= limit, F.lit(False)))
            .drop("_bucket", "_prev_max", "_in_max"))


def late_drops(readings: DataFrame, delay_seconds: int = WATERMARK_SECONDS, seconds: int = WINDOW_SECONDS
               ) -> DataFrame:
    """Per topic and window: valid readings and those arriving behind the topic's watermark."""
    flagged = flag_behind_watermark(readings, delay_seconds, seconds)
    return (flagged.groupBy(F.col("sensor").alias("topic"), "window_end")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("behind_watermark"), 1)).alias("dropped"),
                 F.max(F.when(F.col("behind_watermark"), F.col("arrived_at"))).alias("last_dropped_arrival")))
