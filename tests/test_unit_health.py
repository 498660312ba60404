import math

import pandas as pd
import pytest

from sensorgrid.functions.geo import haversine_km_py
from sensorgrid.operators import readings as R
from sensorgrid.operators import sketches as SK
from sensorgrid.plans import spatial
from sensorgrid.sources.tables import TableSet


def _close(a, b):
    return abs(a - b) <= 1e-9 * max(abs(a), abs(b))


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(spark, folder):
    found = R.valid_readings(TableSet(spark, folder).messages(), keep=()).toPandas()
    return found.assign(ctime=found["ctime"].dt.floor("min") + pd.Timedelta(minutes=1))


@pytest.fixture(scope="module")
def values(spark, folder, readings):
    """{(sensor, device): {window end: value}} from readings, then from stored means."""
    out = {}
    measured = readings.groupby(["sensor", "device_id", "ctime"])["value"].agg(lambda v: math.fsum(v) / len(v) if all(map(math.isfinite, v)) else math.nan)
    for r in TableSet(spark, folder).window_history().toPandas().itertuples():
        out.setdefault((r.sensor, r.device_id), {})[r.window_end] = r.mean
    for (sensor, device, when), value in measured.items():
        out.setdefault((sensor, device), {})[when] = value
    return {unit: {t: v for t, v in sorted(series.items()) if v is not None and math.isfinite(v)} for unit, series in out.items()}


@pytest.fixture(scope="module")
def homes(spark, folder):
    rows = TableSet(spark, folder).homes().where("latitude is not null and longitude is not null").collect()
    return {r.device_id: (r.latitude, r.longitude) for r in rows}


def test_health_flags_equal_brute_force(spark, folder, values, homes):
    expected = {}
    near = {a: [b for b, q in homes.items() if b != a and haversine_km_py(*p, *q) <= 10] for a, p in homes.items()}
    for (sensor, device), series in values.items():
        items = list(series.items())
        start = 0
        for i in range(1, len(items) + 1):
            if i == len(items) or not _close(items[i][1], items[i - 1][1]):
                for t, v in items[start:i]:
                    others = [values[sensor, b][t] for b in near.get(device, ()) if t in values.get((sensor, b), {})]
                    spike = v > 0 and len(others) >= 3 and 2 * sum(x < v * 0.1 for x in others) > len(others)
                    expected[sensor, device, t] = (i - start >= 10, spike)
                start = i
    rows = spatial.device_health_flags(spark, folder).toPandas()
    got = {(r.sensor, r.device_id, r.ctime): (r.stuck, r.spike) for r in rows.itertuples()}
    assert len(rows) == len(got) and got == expected
    assert any(stuck for stuck, _ in got.values())


def test_episodes_equal_brute_force(spark, folder, values, homes):
    cells = {}
    for device, (lat, lon) in homes.items():
        series = pd.Series(values.get(("radiation", device), {}), dtype=float)
        usual = series.median()
        if usual > 0:
            for t, v in series.items():
                cells.setdefault((math.floor(lat * 10), math.floor(lon * 10)), {}).setdefault(t, []).append((v, v >= 2 * usual * (1 - 1e-9)))
    expected = set()
    for cell, windows in cells.items():
        run = []
        for t in [*sorted(windows), None]:
            found = windows.get(t, [])
            raised = len(found) >= 3 and 2 * sum(high for _, high in found) > len(found)
            if run and not (raised and t - run[-1][0] == pd.Timedelta(minutes=1)):
                expected.add((*cell, run[0][0], run[-1][0], len(run), round(max(m for _, m in run), 6)))
                run = []
            if raised:
                run.append((t, pd.Series([v for v, _ in found]).median()))
    got = spatial.radiation_episodes(spark, folder).toPandas()
    assert {(r.cell_lat, r.cell_lon, r.first_ctime, r.last_ctime, r.windows, round(r.peak_cpm, 6)) for r in got.itertuples()} == expected


def test_distinct_devices(spark, folder, readings):
    cell = [readings["sensor"], readings["ctime"], (readings["latitude"] * 10).map(math.floor), (readings["longitude"] * 10).map(math.floor)]
    expected = readings.groupby(cell)["device_id"].agg(["size", "nunique"])
    got = SK.distinct_devices(R.valid_readings(TableSet(spark, folder).messages(), keep=())).toPandas()
    assert {tuple(r) for r in got.itertuples(index=False)} == {(*key, *row) for key, row in zip(expected.index, expected.itertuples(index=False))}
