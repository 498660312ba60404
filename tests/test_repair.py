"""Repaired readings against a plain decoder, on made-up slips and on the stored message log."""

import json
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorgrid.functions.timeparse import parse_event_time
from sensorgrid.operators import readings as R
from sensorgrid.operators.repair import with_repaired_readings
from sensorgrid.plans import results
from tests.conftest import messages_df, payload

TIME = "2018-01-01 00:00:00"
NAMES = ("deviceID", "latitude", "longitude", "value", "ctime")


def fields(**changed):
    own = {"deviceID": "7", "latitude": "37.5", "longitude": "140.5", "value": "30", "ctime": f'"{TIME}"'} | changed
    return '{"radiation": {%s}}' % ", ".join(f'"{k}": {v}' for k, v in own.items() if v is not None)


# Made-up slips, and whether they can be repaired.
SLIPS = [
    (fields(deviceID=None, deviceid="7"), True), (fields(deviceID=None, DEVICEID='"7"'), True), (fields(value='"30.5e0"'), True),
    (fields(ctime='"2018-01-01T00:00:00"'), True), (fields(latitude=None, Latitude='"37.5"', ctime='"2018-1-1T0:0:0"'), True),
    (fields(deviceID="null", deviceid="7"), False), (fields(deviceID=None, deviceid="7", DeviceID="7"), False), (fields(value='" 30"'), False),
    (fields(value='"NaN"'), False), (fields(value='"1e999"'), False), (fields(value='"030"'), False), (fields(deviceID='"7.0"'), False),
    (fields(value=None), False), (fields(value="true"), False), (fields(ctime='"2018-01-01t00:00:00"'), False), (fields(ctime='"2018-02-30T00:00:00"'), False),
    (fields(deviceID=None, deviceid="7") + "x", False), (payload("airquality", '"7"', 1, 1, 1, TIME), False), ("", False), ('{"radiation": [1]}', False),
    (fields(value='"30\\n"'), False),
]


def plain(topic, text, lenient):
    """(device, latitude, longitude, value, time text) of a message, or None."""
    try:
        found = json.loads(text)[topic]
        found.items()
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    out = []
    for name in NAMES:
        value = found.get(name)
        if lenient and name not in found:
            others = [v for k, v in found.items() if k.lower() == name.lower()]
            value = others[0] if len(others) == 1 else None
        if name == "ctime":
            value = re.sub("^([-0-9]+)T", r"\1 ", value) if lenient and isinstance(value, str) else value
            out.append(value if isinstance(value, str) else None)
            continue
        if lenient and isinstance(value, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", value, re.ASCII) and math.isfinite(float(value)):
            value = json.loads(value)
        out.append(value if type(value) is int or type(value) is float and name != "deviceID" else None)
    return None if None in out else tuple(out)


def test_only_plain_slips_are_repaired(spark):
    for text, repaired in SLIPS:
        assert plain("radiation", text, False) is None or R.validate(messages_df(spark, [text])).where("valid").isEmpty()
    rows = with_repaired_readings(messages_df(spark, [fields()] + [text for text, _ in SLIPS])).collect()
    assert sorted(r.repaired for r in rows) == [False] + [True] * sum(ok for _, ok in SLIPS)
    assert {(r.sensor, r.device_id, r.latitude, r.longitude) for r in rows} == {("radiation", 7, 37.5, 140.5)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repaired_results_equal_a_plain_repair(spark, data_root, name):
    tables = f"{data_root}/{name}"
    messages = spark.read.parquet(f"{tables}/sensor_messages.parquet").select("topic", "value").collect()
    times = {text for m in messages for text in re.findall(r'"([^"]*\d:[^"]*)"', m.value or "")}
    parsed = spark.createDataFrame([(t, t.replace("T", " ")) for t in times], "raw string, text string")
    stamp = dict(parsed.select("text", F.unix_seconds(parse_event_time(F.col("text")))).collect())
    groups = defaultdict(lambda: {"radiation": [], "airquality": [], "repaired": 0})
    for m in messages:
        for lenient in (False, True):
            got = plain(m.topic, m.value, lenient)
            if got and stamp.get(got[4]) is not None:
                group = groups[(*got[:3], stamp[got[4]] // 60 * 60 + 60)]
                group[m.topic].append(got[3])
                group["repaired"] += lenient
                break
    want = {k: (0.002956 * sum(g["radiation"]) / len(g["radiation"]) - 0.010132, sum(g["airquality"]) / len(g["airquality"]), g["repaired"])
            for k, g in groups.items() if g["repaired"] and g["radiation"] and g["airquality"]}
    got = results.repaired_results(spark, tables).select("deviceid", "latitude", "longitude", F.unix_seconds("ctime"), "radiation", "air", "repaired").collect()
    assert len(got) == len(want) > 0
    for row in got:
        assert tuple(row[4:]) == pytest.approx(want[tuple(row[:4])], rel=1e-9, nan_ok=True)
