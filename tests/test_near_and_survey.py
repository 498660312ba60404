"""Neighbour counts, clusters, nearest homes and survey comparisons against brute force over all pairs."""

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorgrid.functions.geo import haversine_km_py
from sensorgrid.operators import near_cells
from sensorgrid.operators.nearest import nearest_with_sensor
from sensorgrid.plans import spatial

HOMES = "device_id long, latitude double, longitude double, has_radiation boolean, has_air boolean"


@pytest.fixture(scope="module")
def made_homes():
    """Made-up towns at the pole and across the date line, flats, far-off and unlocated homes."""
    rng = np.random.default_rng(0)
    spots = [(90 - abs(rng.normal(0, 0.1)), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(rng.normal(0, 0.1), (rng.normal(360, 0.1)) % 360 - 180) for _ in range(60)]
    spots += [spots[0]] * 5 + [(37.0, 140.0), (-37.0, -40.0), (0.0, 180.0), (0.0, -180.0), (None, None)]
    return [(1000 - k, *map(lambda x: x if x is None else float(x), spot), k % 4 != 0, k % 9 != 0) for k, spot in enumerate(spots)]


def distances(homes):
    known = [h for h in homes if h[1] is not None]
    return {a[0]: sorted((haversine_km_py(*a[1:3], *b[1:3]), b[0]) for b in known if b[0] != a[0]) for a in known}


@pytest.mark.parametrize("few", [1, 512])
def test_counts_and_clusters_equal_all_pairs(spark, monkeypatch, made_homes, few):
    monkeypatch.setattr(near_cells, "FEW", few)
    homes, way = spark.createDataFrame(made_homes, HOMES), distances(made_homes)
    near = {k: [(d, o) for d, o in v if d <= 10] for k, v in way.items()}
    got = {r.device_id: (r.neighbors, r.nearest_km) for r in near_cells.neighbour_counts(homes).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: len(v) for k, v in near.items()}
    assert all(got[k][1] == (pytest.approx(v[0][0], abs=1e-6) if v else None) for k, v in near.items())
    root = {k: k for k in near}
    for _ in near:
        for k, v in near.items():
            root[k] = min([root[k], *(root[o] for _, o in v)])
    sizes = Counter(root.values())
    assert {tuple(r) for r in near_cells.home_clusters(homes).collect()} == {(k, r, sizes[r]) for k, r in root.items()}


def test_nearest_homes_with_a_sensor_equal_all_pairs(spark, made_homes):
    way, fitted = distances(made_homes), {"radiation": {h[0] for h in made_homes if h[3]}, "airquality": {h[0] for h in made_homes if h[4]}}
    got = defaultdict(list)
    for r in nearest_with_sensor(spark.createDataFrame(made_homes, HOMES)).orderBy("rank").collect():
        got[r.device_id, r.sensor].append((r["rank"], r.neighbor_id, r.distance_km))
    want = {(k, s): [(d, o) for d, o in v if o in has][:3] for k, v in way.items() for s, has in fitted.items() if k not in has}
    assert set(got) == set(want)
    for key, rows in want.items():
        assert [r[0] for r in got[key]] == [1, 2, 3]
        for (_, other, km), (d, o) in zip(got[key], rows):
            assert km == pytest.approx(d, abs=1e-6) and (other == o or any(abs(d - e) < 1e-6 and other == p for e, p in way[key[0]]))


def plain_points(spark, tables):
    rows = {tuple(r)[1:] for r in spark.read.parquet(f"{tables}/survey_log.parquet").select("line_no", "captured_at", "latitude", "longitude", "cpm", "unit").collect()}
    return [r for r in rows if None not in r[1:] and abs(r[1]) <= 90 and abs(r[2]) <= 180 and math.isfinite(r[3]) and r[4].strip().lower() == "cpm"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_homes_beside_the_survey(spark, data_root, name):
    tables, values = f"{data_root}/{name}", defaultdict(list)
    for r in spark.read.parquet(f"{tables}/sensor_messages.parquet").transform(spatial.R.valid_readings).where("sensor = 'radiation'").collect():
        if math.isfinite(r.value):
            values[r.device_id].append(r.value)
    points = plain_points(spark, tables)
    homes = {r.device_id: r for r in spark.read.parquet(f"{tables}/home_registry.parquet").collect() if r.latitude is not None and r.longitude is not None}
    got = spatial.home_survey_check(spark, tables).collect()
    assert sorted(r.device_id for r in got) == sorted(homes) and any(r.ratio for r in got)
    for r in got:
        home = homes[r.device_id]
        near = [(1 / max(d, 0.001) ** 2, p[3]) for p in points if (d := haversine_km_py(home.latitude, home.longitude, p[1], p[2])) <= 10]
        cpm = statistics.median(values[r.device_id]) if values[r.device_id] else None
        around = sum(w * v for w, v in near) / sum(w for w, _ in near) if near else None
        assert r.home_cpm == cpm and r.survey_points == len(near)
        assert r.survey_cpm == (None if around is None else pytest.approx(around, rel=1e-6))
        assert r.ratio == (pytest.approx(cpm / around, rel=1e-6) if cpm is not None and around else None)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_survey_trend_equals_a_plain_fit(spark, data_root, name):
    cells = defaultdict(list)
    for text, lat, lon, cpm, _ in plain_points(spark, f"{data_root}/{name}"):
        for layout, size in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%dT%H:%M:%S.%fZ", 24), ("%m/%d/%Y %H:%M", 16)):
            try:
                at = dt.datetime.strptime(text or "", layout) if len(text or "") == size else None
            except ValueError:
                at = None
            if at and cpm > 0:
                cells[math.floor(lat * 10), math.floor(lon * 10)].append((at, math.log(cpm)))
    got = {(r.cell_lat, r.cell_lon): r for r in spatial.survey_trend(spark, f"{data_root}/{name}").collect()}
    assert set(got) == set(cells) and any(r.yearly_change is not None for r in got.values())
    for key, rows in cells.items():
        first, last, row = min(rows)[0], max(rows)[0], got[key]
        assert (row.points, row.first_at, row.last_at) == (len(rows), first, last)
        if last - first >= dt.timedelta(days=365):
            slope = np.polyfit([(at - first).total_seconds() / 86400 / 365.25 for at, _ in rows], [v for _, v in rows], 1)[0]
            assert row.yearly_change == pytest.approx(slope, rel=1e-6, abs=1e-9)
        else:
            assert row.yearly_change is None


def test_neighbour_counts_broadcast_no_homes(spark):
    homes = spark.createDataFrame([(i, 37.0 + i % 20 / 500, 140.0 + i // 20 / 500) for i in range(400)], "device_id long, latitude double, longitude double")
    counted = near_cells.neighbour_counts(homes)
    assert counted.count() == 400
    assert "BroadcastHashJoin" not in counted._jdf.queryExecution().toString()
