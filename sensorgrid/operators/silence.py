"""Units that fell silent: since when, and until when.

A unit's readings are kept as spans: stretches of time in which none of its
readings lie farther apart than the limit. Spans of old and new readings merge
in any order, and merging the same ones again changes nothing. So a late reading
shortens, splits or removes a silence just as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENT_SECONDS = 300
UNIT = ("sensor", "device_id")


def heard_spans(readings: DataFrame, seconds: int = SILENT_SECONDS) -> DataFrame:
    """(sensor, device_id, first, last) of readings (sensor, device_id, ctime, arrived_at), several for each stretch.

    Readings from the future, whose clock ran ahead, don't count. A slice of time
    as long as the limit holds no silence, so a chatty unit gives one row for each.
    """
    part = F.floor(F.unix_seconds("ctime") / seconds)
    return (readings.where("ctime <= arrived_at").groupBy(*UNIT, part.alias("_part"))
            .agg(F.min("ctime").alias("first"), F.max("ctime").alias("last")).drop("_part"))


def merged_spans(spans: DataFrame, seconds: int = SILENT_SECONDS) -> DataFrame:
    """The fewest spans that say the same: two of one unit are more than ``seconds`` apart."""
    in_order = Window.partitionBy(*UNIT).orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first") - F.unix_micros(before) > seconds * 1_000_000
    numbered = spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_span", F.sum("_new").over(in_order))
    return numbered.groupBy(*UNIT, "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def silences(spans: DataFrame, seconds: int = SILENT_SECONDS) -> DataFrame:
    """(sensor, device_id, last_heard, back_at, silent_seconds) from merged spans.

    ``back_at`` is NULL while a unit is silent still: while other units of its
    sensor were heard more than ``seconds`` after it.
    """
    latest = spans.groupBy("sensor").agg(F.max("last").alias("_latest"))
    back = F.lead("first").over(Window.partitionBy(*UNIT).orderBy("first"))
    silent = F.unix_seconds(F.coalesce("back_at", "_latest")) - F.unix_seconds("last")
    return (spans.withColumn("back_at", back).join(latest, "sensor").withColumn("silent_seconds", silent).where(F.col("silent_seconds") > seconds)
            .select(*UNIT, F.col("last").alias("last_heard"), "back_at", "silent_seconds"))
