import datetime as dt

from pyspark.sql import functions as F

from sensorgrid.operators import seeds as SD
from sensorgrid.operators import readings as R
from sensorgrid.sources.tables import TableSet


def test_ids_follow_file_order_whatever_the_partitioning(spark, sf001):
    survey = TableSet(spark, sf001).survey()
    a = {r.line_no: r.device_id for r in SD.assign_device_ids(survey.repartition(7)).collect()}
    b = {r.line_no: r.device_id for r in SD.assign_device_ids(survey.repartition(3, "cpm")).collect()}
    assert a == b
    order = sorted(a)
    assert [a[k] for k in order] == list(range(1, len(order) + 1))


def test_first_n_keeps_repeats(spark, sf001):
    survey = TableSet(spark, sf001).survey()
    got = sorted(r.line_no for r in SD.first_n(survey, 25).collect())
    assert got == sorted(r.line_no for r in survey.orderBy("line_no").limit(25).collect())
    assert SD.first_n(survey, 0).count() == 0


def test_grid_and_jitter(spark):
    # Made-up seed rows: three devices with base values 5, 30 and 100.
    seeds = spark.createDataFrame([(1, 37.5, 140.5, 5.0), (2, 37.6, 140.6, 30.0), (3, 37.7, 140.7, 100.0)],
                                  "device_id long, latitude double, longitude double, base_value double")
    grid = SD.expand_time_grid(seeds, 4)
    assert grid.count() == 12
    assert SD.expand_time_grid(seeds, 0).count() == 0
    assert grid.agg(F.max("ctime")).collect()[0][0].replace(tzinfo=None) == dt.datetime(2018, 1, 1, 0, 0, 3)
    j1 = {(r.sensor, r.device_id, r.tick): r.value for r in SD.jitter_values(grid, 7).collect()}
    j2 = {(r.sensor, r.device_id, r.tick): r.value for r in SD.jitter_values(grid.repartition(5), 7).collect()}
    assert j1 == j2 and len(j1) == 24
    bounds = {1: (0, 20), 2: (15, 45), 3: (85, 115)}
    for (sensor, dev, tick), v in j1.items():
        if tick == 0:
            assert v == {1: 5.0, 2: 30.0, 3: 100.0}[dev]
        else:
            assert bounds[dev][0] <= v <= bounds[dev][1] and v == int(v)
    assert any(j1[("radiation", d, t)] != j1[("airquality", d, t)] for d in (1, 2, 3) for t in (1, 2, 3))


def test_simulated_payloads_decode_back(spark, sf001):
    survey = TableSet(spark, sf001).survey()
    rows = SD.simulated_payloads(survey, 20, 3, 11)
    msgs = rows.select(F.col("sensor").alias("topic"), F.lit(0).alias("partition"),
                       (F.col("device_id") * 10 + F.col("tick")).alias("offset"),
                       F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("string").alias("msg_key"),
                       F.col("payload").alias("value"))
    decoded = {(r.topic, r.offset): r for r in R.decode(msgs).collect()}
    for r in rows.collect():
        d = decoded[(r.sensor, r.device_id * 10 + r.tick)]
        assert d.parsed and d.device_id == r.device_id and d.latitude == r.latitude and d.value == r.value


def test_dedupe_lines(spark):
    # Made-up survey lines: line 3 repeats line 1 exactly, NULLs compare equal.
    survey = spark.createDataFrame(
        [(1, "a", 1.0, None, 5.0, "cpm"), (2, "a", 1.0, None, 5.0, "CPM"), (3, "a", 1.0, None, 5.0, "cpm")],
        "line_no long, captured_at string, latitude double, longitude double, cpm double, unit string")
    got = {r.line_no: r.copies for r in SD.dedupe_lines(survey).collect()}
    assert got == {1: 2, 2: 1}
