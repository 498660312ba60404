import datetime as dt
import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorgrid.functions.geo import haversine_km_py
from sensorgrid.operators import spatial as SP
from sensorgrid.operators.clusters import connected_components
from sensorgrid.sources.tables import TableSet


def test_haversine_reference_distances():
    assert abs(haversine_km_py(37.5, 140.5, 37.52, 140.5) - 2.223902) < 1e-6
    assert abs(haversine_km_py(37.5, 140.5, 37.46, 140.5) - 4.447803) < 1e-6
    assert abs(haversine_km_py(37.5, 140.5, 37.59, 140.5) - 10.007557) < 1e-6
    assert abs(haversine_km_py(37.5, 140.5, 37.5899, 140.5) - 9.996438) < 1e-6
    assert abs(haversine_km_py(0, 179.99, 0, -179.99) - 2.223902) < 1e-6


def test_grid_join_finds_date_line_and_pole_pairs(spark):
    homes = spark.createDataFrame(
        [(1, 0.0, 179.99), (2, 0.0, -179.99), (3, 89.99, 0.0), (4, 89.99, 180.0), (5, 10.0, 10.0),
         (6, 10.0, 10.0), (7, None, None)], "device_id long, latitude double, longitude double")
    got = {(r.device_id, r.neighbor_id) for r in SP.neighbour_pairs(homes).collect()}
    assert got == {(1, 2), (2, 1), (3, 4), (4, 3), (5, 6), (6, 5)}


def test_grid_join_equals_brute_force(spark, sf001):
    homes = TableSet(spark, sf001).homes().select("device_id", "latitude", "longitude")
    got = {(r.device_id, r.neighbor_id): r.distance_km for r in SP.neighbour_pairs(homes).collect()}
    pdf = homes.toPandas().dropna()
    expect = {}
    for a, b in itertools.permutations(pdf.itertuples(index=False), 2):
        d = haversine_km_py(a.latitude, a.longitude, b.latitude, b.longitude)
        if d <= 10.0:
            expect[(a.device_id, b.device_id)] = d
    assert set(got) == set(expect)
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in got)


def _coverage(spark, air_values):
    t = dt.datetime(2018, 1, 1, 0, 1)
    rows = [(1, 37.5, 140.5, t, 1.0, None)]
    rows += [(i + 2, lat, 140.5, t, 1.0, v) for i, (lat, v) in enumerate(air_values)]
    return spark.createDataFrame(rows, "device_id long, latitude double, longitude double, ctime timestamp, "
                                       "radiation double, air double")


@pytest.mark.parametrize("power,expected", [(2.0, 16.0), (0.0, 25.0)])
def test_inverse_distance_weighting(spark, power, expected):
    cov = _coverage(spark, [(37.52, 10.0), (37.46, 40.0), (37.59, 1000.0)])
    pairs = SP.neighbour_pairs(cov.select("device_id", "latitude", "longitude"))
    filled = SP.spatial_fill(SP.flag_faulty(cov), pairs, power)
    row = filled.where("device_id = 1").collect()[0]
    assert row.air_origin == "interpolated" and abs(row.air - expected) < 1e-9
    assert row.radiation_origin == "measured"


def test_no_donor_is_missing_and_faulty_is_filled(spark):
    cov = _coverage(spark, [(37.59, 1000.0)])
    pairs = SP.neighbour_pairs(cov.select("device_id", "latitude", "longitude"))
    row = SP.spatial_fill(SP.flag_faulty(cov), pairs).where("device_id = 1").collect()[0]
    assert row.air is None and row.air_origin == "missing"
    cov2 = _coverage(spark, [(37.52, -5.0), (37.46, 40.0)])
    flagged = SP.flag_faulty(cov2)
    assert flagged.where("device_id = 2").collect()[0].air_faulty is True
    filled = SP.spatial_fill(flagged, SP.neighbour_pairs(cov2.select("device_id", "latitude", "longitude")))
    r2 = filled.where("device_id = 2").collect()[0]
    assert r2.air_origin == "interpolated" and r2.air == 40.0


def test_connected_components_match_union_find(spark, sf001):
    homes = TableSet(spark, sf001).homes()
    nodes = SP.located(homes).select("device_id")
    pairs = SP.neighbour_pairs(homes)
    got = {r.device_id: (r.cluster_id, r.cluster_size) for r in connected_components(nodes, pairs).collect()}
    parent = {r.device_id: r.device_id for r in nodes.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in pairs.collect():
        a, b = find(r.device_id), find(r.neighbor_id)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = pd.Series({n: find(n) for n in parent})
    mins = groups.groupby(groups).apply(lambda s: min(s.index))
    sizes = groups.value_counts()
    for n, root in groups.items():
        assert got[n] == (mins[root], sizes[root])


def test_chain_component_converges(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "device_id long, neighbor_id long")
    nodes = spark.createDataFrame([(i,) for i in range(1, 41)] + [(100,), (101,), (200,)], "device_id long")
    got = {r.device_id: (r.cluster_id, r.cluster_size) for r in connected_components(nodes, edges).collect()}
    assert got[40] == (1, 40) and got[101] == (100, 2) and got[200] == (200, 1)


def test_home_windows_has_every_pair(spark):
    homes = spark.createDataFrame([(1,), (2,)], "device_id long")
    w = spark.createDataFrame([(dt.datetime(2018, 1, 1, 0, 1),), (dt.datetime(2018, 1, 1, 0, 5),)], "ctime timestamp")
    assert SP.home_windows(homes, w).count() == 4
    assert SP.home_windows(homes, w).select(F.countDistinct("ctime")).collect()[0][0] == 2


def test_pairs_of_a_crowded_cell_are_found_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(SP, "CELL_POINTS", 10, raising=False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        homes = spark.range(200).select(F.col("id").alias("device_id"), (F.col("id") * 1e-6 + 37.5).alias("latitude"), F.lit(140.5).alias("longitude"))
        found = SP.neighbour_pairs(homes).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len({(r.device_id, r.neighbor_id) for r in found}) == 200 * 199
    assert len({r.task for r in found}) > 1
