import datetime as dt
import json
import math

from pyspark.sql import functions as F

from sensorgrid.functions.timeparse import parse_event_time
from sensorgrid.operators import readings as R
from sensorgrid.operators.seeds import encode_readings
from tests.conftest import messages_df, payload

# Made-up payloads covering each malformed and unusual case the decoder must handle.
CASES = [
    (payload("radiation", 7, 37.5, 140.5, 30.0, "2018-01-01 00:00:00"), None),
    ('', R.REASON_NOT_JSON),
    ('{"radiation": {"deviceID" : 1, "latitude" : 37.5, "longitude" : 140.5, "val', R.REASON_NOT_JSON),
    (payload("airquality", 7, 37.5, 140.5, 30.0, "2018-01-01 00:00:00"), R.REASON_NO_ENVELOPE),
    ('{"radiation": {"deviceID" : 7, "latitude" : 37.5, "longitude" : 140.5, "ctime" : "2018-01-01 00:00:00"}}',
     R.REASON_VALUE),
    (payload("radiation", 7, 37.5, 140.5, '"30"', "2018-01-01 00:00:00"), R.REASON_VALUE),
    (payload("radiation", 7, 37.5, 140.5, '"NaN"', "2018-01-01 00:00:00"), R.REASON_VALUE),
    ('{"radiation": {"deviceid" : 7, "latitude" : 37.5, "longitude" : 140.5, "value" : 1, "ctime" : "2018-01-01 00:00:00"}}',
     R.REASON_DEVICE_ID),
    (payload("radiation", 7, 37.5, 140.5, 1, "2018-01-01T00:00:00"), R.REASON_CTIME),
    (payload("radiation", 7, 37.5, 140.5, 1, "2018-1-1 0:5:3"), None),
    (payload("radiation", 7, 37.5, 140.5, "NaN", "2018-01-01 00:00:00"), None),
    (payload("radiation", 7, 37.5, 140.5, "-Infinity", "2018-01-01 00:00:00"), None),
    (payload("radiation", "null", 37.5, 140.5, 1, "2018-01-01 00:00:00"), R.REASON_DEVICE_ID),
    (payload("radiation", 7, "null", 140.5, 1, "2018-01-01 00:00:00"), R.REASON_LATITUDE),
    (payload("radiation", 7.5, 37.5, 140.5, 1, "2018-01-01 00:00:00"), R.REASON_DEVICE_ID),
    (payload("radiation", 7, 37.5, 140.5, 1, "2018-02-30 00:00:00"), R.REASON_CTIME),
    (payload("radiation", 7, 37.5, 140.5, 1, "2018-01-01 00:00:60"), R.REASON_CTIME),
    ('{"radiation": 5}', R.REASON_NO_ENVELOPE),
    ('[1, 2]', R.REASON_NOT_JSON),
    ('{"radiation": {"deviceID" : 7, "latitude" : 37.5, "longitude" : 140.5, "value" : 2, "ctime" : 5}}',
     R.REASON_CTIME),
    ('{"radiation": {"deviceID" : 7, "latitude" : 37.5, "longitude" : 140.5, "value" : 2, '
     '"ctime" : "2018-01-01 00:00:01", "firmware" : "v1.2-bêta"}}', None),
]


def test_verdicts(spark):
    msgs = messages_df(spark, [c[0] for c in CASES] + [None])
    got = {r["offset"]: r for r in R.validate(msgs).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i]["reason"] == reason, (i, CASES[i][0], got[i]["reason"])
        assert got[i]["valid"] == (reason is None)
    assert got[len(CASES)]["reason"] == R.REASON_NOT_JSON


def test_decode_keeps_json_types(spark):
    msgs = messages_df(spark, [c[0] for c in CASES])
    got = {r["offset"]: r for r in R.decode(msgs).collect()}
    assert got[0]["device_id"] == 7 and got[0]["value"] == 30.0 and got[0]["parsed"]
    assert got[1]["parsed"] is False and got[2]["parsed"] is False
    assert got[3]["parsed"] is True and got[3]["device_id"] is None
    assert got[5]["value"] is None and got[5]["device_id"] == 7      # quoted number is not a number
    assert got[6]["value"] is None                                   # quoted NaN is a string
    assert math.isnan(got[10]["value"]) and got[11]["value"] == float("-inf")
    assert got[9]["ctime_text"] == "2018-1-1 0:5:3"
    assert got[17]["parsed"] is True and got[17]["latitude"] is None
    assert got[18]["parsed"] is False
    assert got[19]["ctime_text"] is None                             # a number is not text


def test_event_time_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2018-1-1 0:5:3",), ("2018-01-01 23:59:59",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(F.unix_seconds(parse_event_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = int(dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base + 5 * 60 + 3, base + 86399]


def test_encode_round_trip(spark):
    msgs = messages_df(spark, [c[0] for c in CASES])
    verdicts = R.validate(msgs)
    valid = verdicts.where("valid")
    encoded = encode_readings(valid)
    back = R.validate(encoded.select("topic", "partition", "offset", F.lit(None).cast("timestamp").alias("arrived_at"),
                                     F.lit(None).cast("string").alias("msg_key"), F.col("payload").alias("value")))
    a = {r["offset"]: r for r in valid.collect()}
    b = {r["offset"]: r for r in back.collect()}
    assert set(a) == set(b)
    for k in a:
        assert b[k]["valid"], b[k]
        for f in ("device_id", "latitude", "longitude", "ctime"):
            assert a[k][f] == b[k][f]
        va, vb = a[k]["value"], b[k]["value"]
        assert (math.isnan(va) and math.isnan(vb)) or va == vb
    text = encoded.where("offset = 9").collect()[0]["payload"]
    assert text.index("deviceID") < text.index("latitude") < text.index("longitude") < text.index("value") < text.index("ctime")
    assert '"2018-01-01 00:05:03"' in text


def plain_decode(topic, text):
    try:
        whole = json.loads(text)
    except (ValueError, TypeError):
        whole = None
    if not isinstance(whole, dict):
        return (False, None, None, None, None, None)
    found = whole.get(topic) if isinstance(whole.get(topic), dict) else {}
    number = lambda x: float(x) if type(x) in (int, float) else None
    device, time = found.get("deviceID"), found.get("ctime")
    return (True, device if type(device) is int else None, *(number(found.get(n)) for n in ("latitude", "longitude", "value")), time if type(time) is str else None)


def test_decoding_equals_a_plain_decoder(spark, sf001, odd):
    whole = payload("radiation", 7, 37.5, 140.5, 30.0, "2018-01-01 00:00:00")
    # Made-up damage: text behind the object, repeated keys, braces inside strings, numbers that JSON does not know.
    behind = [whole + more for more in ("x", "{}", ",", " ", "}", " }}", '"}}', "]", "\x00", " x}}", ' {"a": {}}', "\n ")]
    inside = [whole.replace('"value" : 30.0', field) for field in (
        '"value": "x", "value": 30', '"value": 30, "value": "x"', '"value": 1, "value": 2', '"value": 3, "value": null', '"value": 3, "x": {"a": 1, "a": 2}',
        '"value": 3, "x": "}"', '"value": 3, "x": "{"', '"value": 3, "x": "}}"', '"value": INF', '"value": 3, "x": INF', '"value": 3, "x": +Infinity',
        '"value": 030', '"value": .5', '"value": 5.', '"value": 1e5', '"value": [3]', '"value": 3,, "x": 1', '"value": 3, "x": NaN', "'value': 3", '"value": 3, "x": "a\\"b}"')]
    other = ['{"radiation": "{" }}', '{"radiation": {"x": "}}', '{"radiation": {"value": 2}, ' + whole[1:], whole[:-1] + ', "radiation": 5}', "null", "[]", "  ", "3"]
    made = messages_df(spark, behind + inside + other).select("topic", "partition", "offset", "value")
    for messages in (made, *(spark.read.parquet(f"{tables}/sensor_messages.parquet").select("topic", "partition", "offset", "value") for tables in (sf001, odd))):
        texts = {tuple(r[:3]): r for r in messages.collect()}
        for row in R.decode(messages).collect():
            message = texts[tuple(row[:3])]
            assert repr(tuple(row[3:])) == repr(plain_decode(message.topic, message.value)), message.value
