"""Readings that arrive out of order, malformed payloads, and tables that jobs write."""

import datetime as dt

import pytest

from tests.conftest import MESSAGE_SCHEMA, payload
from sensorgrid.operators import readings as R
from sensorgrid.operators.calibration import Calibration
from sensorgrid.operators.spatial import home_coverage
from sensorgrid.sinks.results_files import land_by_window

START = dt.datetime(2018, 1, 1)


def message(topic, partition, offset, minute, value):
    when = START + dt.timedelta(minutes=minute, seconds=5)
    return (topic, partition, offset, when, None, payload(topic, 7, 37.5, 140.5, value, "2018-01-01 00:00:00"))


def feed(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_only_one_well_formed_object_is_valid(spark):
    good = payload("radiation", 7, 37.5, 140.5, 30.0, "2018-01-01 00:00:00")
    bad = [good + " xyz", good + good, good + "}", good.replace('"', "'"), good + ',"x":1', good + "," + good,
           good.replace("30.0", "+INF"), good.replace("00:00:00", "00:00:00\\n"), good[:-1], ""]
    fine = [good, f" {good}\n", good.replace("30.0", "NaN"), good.replace("30.0", "-Infinity"), good[:-1] + ', "note": "} { INF \\" \\\\"}',
            good[:-1] + ', "more": [{"a": 1}, {"b": 2}]}']
    rows = [("radiation", 0, k, START, None, v) for k, v in enumerate(fine + bad)]
    got = [r.valid for r in R.judge(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").select("valid").collect()]
    assert got == [True] * len(fine) + [False] * len(bad)


def test_a_wrong_clock_adds_one_window(spark):
    schema = "sensor string, device_id long, latitude double, longitude double, value double, ctime timestamp"
    rows = [("radiation", 1, 0.0, 0.0, 5.0, t) for t in (START, dt.datetime(1970, 1, 2), dt.datetime(100, 1, 1))]
    homes = spark.createDataFrame([(k, 0.0, 0.0) for k in range(5)], "device_id long, latitude double, longitude double")
    got = home_coverage(spark.createDataFrame(rows, schema), homes, Calibration())
    assert got.count() == 15 and got.where("radiation is not null").count() == 3


def test_a_written_table_without_rows_reads_back_empty(spark, scratch):
    rows = spark.createDataFrame([(1, START)], "deviceid long, ctime timestamp")
    assert land_by_window(rows.limit(0), f"{scratch}/none", "ctime").count() == 0
    assert land_by_window(rows, f"{scratch}/some", "ctime").collect() == rows.collect()
