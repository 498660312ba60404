"""Decode, validate and quarantine broker messages.

``judge`` defines a valid reading for every other job: a parsed payload whose
topic envelope holds an integer device id, numeric latitude, longitude and
value, and a real ``yyyy-M-d H:m:s`` event time read as UTC. NaN and infinite
values are valid here; the spatial stage flags them later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions import payload as P
from sensorgrid.functions.timeparse import parse_event_time, real_event_time
from sensorgrid.schemas import SENSORS

DECODED_COLUMNS = ("parsed", "device_id", "latitude", "longitude", "value", "ctime_text")

# Rejection codes, checked in this order; the first defect names the reason.
REASON_NOT_JSON = "not_json"
REASON_NO_ENVELOPE = "no_envelope"
REASON_DEVICE_ID = "bad_device_id"
REASON_LATITUDE = "bad_latitude"
REASON_LONGITUDE = "bad_longitude"
REASON_VALUE = "bad_value"
REASON_CTIME = "bad_ctime"


def judge(messages: DataFrame, topics: Sequence[str] = SENSORS) -> DataFrame:
    """All message columns (payload text renamed ``payload``), the decoded fields,
    ``ctime``, ``reason`` (NULL when valid) and ``valid``.

    Ordinary payloads are parsed once by the typed reader; later projections
    prune what they do not use. Of a key that an object repeats, the last value
    counts; the session is set to read it so.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    msgs = messages.withColumnRenamed("value", "payload")
    payload, topic = F.col("payload"), F.col("topic")
    step1 = msgs.select("*", P.parse_typed(payload, topics).alias("_typed"))
    typed_env = P.by_topic(F.col("_typed"), topic, topics)
    step2 = step1.select("*", typed_env.alias("_tenv"))
    marked = step2.select("*", P.needs_exact_read(payload, F.col("_typed"), F.col("_tenv")).alias("_exact"))
    # The exact (VARIANT) read runs only for the rare rows that need it.
    step3 = marked.select("*", F.when(F.col("_exact"), P.parse_variant(payload, topics)).alias("_vjson"))
    ok = F.when(F.col("_exact"), P.parse_ok(F.col("_vjson"))).otherwise(P.parse_ok(F.col("_typed")))
    step4 = step3.select("*", F.coalesce(ok & P.one_object(payload), F.lit(False)).alias("parsed"))
    # without a parsed message there is no envelope, and so no field
    step5 = step4.select("*", F.when(F.col("parsed") & F.col("_exact"), P.by_topic(F.col("_vjson"), topic, topics)).alias("_venv"))
    fast, slow, tenv = F.col("parsed") & ~F.col("_exact"), F.col("_venv"), F.col("_tenv")

    def pick(fast_value: Column, slow_value: Column) -> Column:
        return F.when(fast, fast_value).when(F.col("_exact"), slow_value)

    fields = step5.select(
        *msgs.columns, "parsed", "_exact",
        pick(tenv.isNotNull(), P.variant_is_object(slow)).alias("_envelope_ok"),
        pick(tenv.getField("deviceID"), P.variant_integer(slow, "deviceID")).alias("device_id"),
        pick(tenv.getField("latitude"), P.variant_number(slow, "latitude")).alias("latitude"),
        pick(tenv.getField("longitude"), P.variant_number(slow, "longitude")).alias("longitude"),
        pick(tenv.getField("value"), P.variant_number(slow, "value")).alias("value"),
        pick(tenv.getField("ctime"), P.variant_string(slow, "ctime")).alias("ctime_text"),
    )
    # times that needed no exact read are known to have the right layout
    text = F.col("ctime_text")
    timed = fields.withColumn("ctime", F.when(F.col("_exact"), parse_event_time(text)).otherwise(real_event_time(text))).drop("_exact")
    reason = (F.when(~F.col("parsed"), F.lit(REASON_NOT_JSON))
              .when(~F.col("_envelope_ok"), F.lit(REASON_NO_ENVELOPE))
              .when(F.col("device_id").isNull(), F.lit(REASON_DEVICE_ID))
              .when(F.col("latitude").isNull(), F.lit(REASON_LATITUDE))
              .when(F.col("longitude").isNull(), F.lit(REASON_LONGITUDE))
              .when(F.col("value").isNull(), F.lit(REASON_VALUE))
              .when(F.col("ctime").isNull(), F.lit(REASON_CTIME)))
    judged = timed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    # Filters on the verdict must not be pushed below the parse: Catalyst would
    # substitute the parse into every reference and decode each payload dozens
    # of times. A one-element inline (a Generate node) stops the pushdown.
    verdict = ("parsed", "device_id", "latitude", "longitude", "value", "ctime_text", "ctime", "reason", "valid")
    passthrough = [c for c in judged.columns if c not in verdict and c != "_envelope_ok"]
    return judged.select(*passthrough, F.inline(F.array(F.struct(*verdict))))


def decode(messages: DataFrame, topics: Sequence[str] = SENSORS) -> DataFrame:
    """One row per message with the parsed flag and the five typed envelope fields.

    Nothing is judged here: a field is NULL when absent, JSON null or of
    another JSON type; text is kept exactly.
    """
    return judge(messages, topics).select("topic", "partition", "offset", *DECODED_COLUMNS)


def validate(messages: DataFrame, topics: Sequence[str] = SENSORS) -> DataFrame:
    """Verdict per message: a valid typed reading, or a rejection reason."""
    valid = F.col("valid")
    return judge(messages, topics).select(
        "topic", "partition", "offset", "valid", "reason",
        F.when(valid, F.col("topic")).alias("sensor"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("device_id", "latitude", "longitude", "value", "ctime")])


def valid_readings(messages: DataFrame, topics: Sequence[str] = SENSORS,
                   keep: Sequence[str] = ("arrived_at",)) -> DataFrame:
    """Only the valid readings, in the long layout shared by all sensors.

    Columns: sensor, device_id, latitude, longitude, value, ctime, then the
    message columns named in ``keep``. The check sits inside the filter, so
    column pruning cannot drop it.
    """
    return judge(messages, topics).where(F.col("valid")).select(
        F.col("topic").alias("sensor"), "device_id", "latitude", "longitude", "value", "ctime", *keep)


def readings_or_fail(messages: DataFrame, topics: Sequence[str] = SENSORS,
                     keep: Sequence[str] = ("arrived_at",)) -> DataFrame:
    """Valid readings, failing the job on the first malformed message (strict mode)."""
    judged = judge(messages, topics)
    failure = F.raise_error(F.concat(
        F.lit("malformed message "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
        F.lit("@"), F.col("offset").cast("string"), F.lit(": "), F.col("reason")))
    checked = judged.withColumn("_ok", F.when(F.col("valid"), F.lit(True)).otherwise(failure))
    return checked.where(F.col("_ok")).select(
        F.col("topic").alias("sensor"), "device_id", "latitude", "longitude", "value", "ctime", *keep)


def rejected_messages(messages: DataFrame, topics: Sequence[str] = SENSORS) -> DataFrame:
    """Rejected messages exactly as read (payload text untouched), with the reason code."""
    return judge(messages, topics).where(~F.col("valid")).select(
        "topic", "partition", "offset", "arrived_at", "msg_key", F.col("payload").alias("value"), "reason")
