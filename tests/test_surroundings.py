import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorgrid.operators import spatial as SP
from sensorgrid.operators import unit_health as UH
from sensorgrid.operators.survey import survey_check

START = dt.datetime(2018, 1, 1, 0, 30)


@pytest.fixture(scope="module")
def flagged(spark):
    """A made-up dense town over the date line, in windows of two hours; each home lacks some values."""
    home = spark.range(1, 701).select(F.col("id").alias("device_id"), (F.col("id") * 37 % 100 * F.lit(0.0017)).alias("latitude"),
                                      (F.when(F.col("id") % 2 == 0, 179.95).otherwise(-180.0) + F.col("id") * 13 % 70 * F.lit(0.0007)).alias("longitude"))
    home = home.withColumn("latitude", F.when(F.col("device_id") != 700, F.col("latitude")))
    value = lambda k: F.when(F.pmod(F.xxhash64("device_id", "ctime", F.lit(k)), F.lit(3)) > 0, F.pmod(F.xxhash64("device_id", F.lit(k), "ctime"), F.lit(50)) - 5.0)
    windows = spark.createDataFrame([(START + dt.timedelta(minutes=30 * i),) for i in range(3)], "ctime timestamp")
    return SP.flag_faulty(SP.home_windows(home, windows).withColumn("radiation", value(1)).withColumn("air", value(2))).checkpoint()


def test_fill_by_radius_equals_fill_by_pairs_without_making_any(spark, flagged, monkeypatch):
    pairs = SP.neighbour_pairs(flagged.select("device_id", "latitude", "longitude").distinct())
    key = lambda r: (r.device_id, r.ctime)
    expected = sorted(SP.spatial_fill(flagged, pairs).collect(), key=key)
    errors = SP.holdout_error(flagged, pairs).orderBy("sensor").collect()
    monkeypatch.setattr(SP, "neighbour_pairs", None)
    monkeypatch.setattr(SP, "idw_predict", None)
    got = sorted(SP.spatial_fill(flagged).collect(), key=key)
    assert len(got) == 2100 and [(*key(r), r.radiation_origin, r.air_origin) for r in got] == [(*key(r), r.radiation_origin, r.air_origin) for r in expected]
    assert [r.radiation or 0.0 for r in got] == pytest.approx([r.radiation or 0.0 for r in expected], rel=1e-9)
    assert [r.air or 0.0 for r in got] == pytest.approx([r.air or 0.0 for r in expected], rel=1e-9)
    for one, other in zip(SP.holdout_error(flagged).orderBy("sensor").collect(), errors, strict=True):
        assert one[:3] == other[:3] and one[3:] == pytest.approx(other[3:], rel=1e-9)


def test_filled_rows_are_not_joined_with_the_coverage_again(flagged):
    filled = SP.spatial_fill(flagged)
    assert "LeftOuter" not in filled._jdf.queryExecution().optimizedPlan().toString()
    assert [r[2:] for r in filled.where("device_id = 700").select("device_id", "ctime", "latitude").collect()] == [(None,)] * 3


def test_spikes_equal_those_found_pair_by_pair(spark, flagged):
    homes = flagged.select("device_id", "latitude", "longitude").distinct()
    values = flagged.where("radiation is not null").select(F.lit("radiation").alias("sensor"), "device_id", "ctime", "radiation")
    # made up: most of the third window's values fall far below the others
    values = values.select("sensor", "device_id", "ctime", F.when((F.minute("ctime") == 30) & (F.hour("ctime") == 1) & (F.col("device_id") % 5 < 3), 0.1).otherwise(F.col("radiation")).alias("value"))
    near = values.select("ctime", F.col("device_id").alias("neighbor_id"), F.col("value").alias("other"))
    counted = (values.join(SP.neighbour_pairs(homes), "device_id").join(near, ["neighbor_id", "ctime"]).groupBy("device_id", "ctime", "value")
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("other") < F.col("value") * 0.1, 1)).alias("low")))
    expected = {(r.device_id, r.ctime) for r in counted.where("value > 0 and n >= 3 and 2 * low > n").collect()}
    got = UH.health_flags(values, homes)
    assert {(r.device_id, r.ctime) for r in got.where("spike").collect()} == expected and expected
    assert got.count() == values.count()


def test_survey_check_adds_up_points_without_a_row_for_each_pair(spark):
    homes = spark.createDataFrame([(1, 37.5, 140.5), (2, 37.5, 140.5), (3, 10.0, 10.0)], "device_id long, latitude double, longitude double")
    points = spark.range(3000).select((F.lit(37.5) + F.col("id") % 300 * F.lit(0.0001)).alias("latitude"), F.lit(140.5).alias("longitude"), F.lit(30.0).alias("cpm"))
    readings = spark.createDataFrame([("radiation", 1, 60.0)], "sensor string, device_id long, value double")
    checked = survey_check(homes, readings, points)
    got = {r.device_id: (r.home_cpm, r.survey_points, r.survey_cpm and round(r.survey_cpm, 9), r.ratio and round(r.ratio, 9)) for r in checked.collect()}
    assert got == {1: (60.0, 3000, 30.0, 2.0), 2: (None, 3000, 30.0, None), 3: (None, 0, None, None)}
    # distances are no column of any join
    assert "ASIN" not in checked._jdf.queryExecution().optimizedPlan().toString().upper()
