"""Readings from rejected messages whose meaning is still plain.

Some firmware spells field names in another case, puts numbers in quotes or
writes a T between date and time. Such a message is read again by its object's
own keys. It counts only if it is a whole reading then; any doubt, such as two
spellings of one field, leaves it rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions import payload as P
from sensorgrid.functions.timeparse import parse_event_time
from sensorgrid.operators.readings import judge
from sensorgrid.schemas import SENSORS

# A number as JSON writes it, and the whole numbers among them; for numbers found inside quotes.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
JSON_INTEGER = r"^-?(0|[1-9][0-9]*)\z"


def _integer(field: Column) -> Column:
    text = P.string_value(field)
    return F.coalesce(P.integer_value(field), F.when(text.rlike(JSON_INTEGER), text.try_cast("bigint")))


def _number(field: Column) -> Column:
    text = P.string_value(field)
    quoted = F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))
    return F.coalesce(P.number_value(field), F.when(F.abs(quoted) < float("inf"), quoted))


def _time(field: Column) -> Column:
    return parse_event_time(F.regexp_replace(P.string_value(field), "^([-0-9]+)T", "$1 "))


def with_repaired_readings(messages: DataFrame, topics: Sequence[str] = SENSORS) -> DataFrame:
    """(sensor, device_id, latitude, longitude, value, ctime, repaired): all valid readings, and the repaired ones.

    Every message is parsed once; only rejected ones are parsed again.
    """
    judged = judge(messages, topics).select("topic", "payload", "parsed", "valid", "device_id", "latitude", "longitude", "value", "ctime")
    again = F.when(~F.col("valid") & F.col("parsed"), P.parse_variant(F.col("payload"), topics))
    fields = (judged.select("*", again.alias("_again"))
              .select("*", P.variant_fields(P.by_topic(F.col("_again"), F.col("topic"), topics)).alias("_fields")))
    read = {"device_id": ("deviceID", _integer), "latitude": ("latitude", _number), "longitude": ("longitude", _number),
            "value": ("value", _number), "ctime": ("ctime", _time)}
    found = fields.select("topic", "valid", *read, *[P.field_in_any_case(F.col("_fields"), name).alias(f"_{column}") for column, (name, _) in read.items()])
    whole = found.select(F.col("topic").alias("sensor"), *[F.when(F.col("valid"), F.col(column)).otherwise(convert(F.col(f"_{column}"))).alias(column)
                                                           for column, (_, convert) in read.items()], (~F.col("valid")).alias("repaired"))
    return whole.dropna(subset=["device_id", "latitude", "longitude", "ctime"]).where("value is not null")
