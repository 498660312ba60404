"""Map tiles, active devices, credited readings and the trusted map against plain Python over the stored tables."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from sensorgrid.functions.geo import haversine_km_py
from sensorgrid.plans import maintenance, reports, results, spatial

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def readings(spark, tables):
    return spark.read.parquet(f"{tables}/sensor_messages.parquet").transform(spatial.R.valid_readings).collect()


def minute_end(time):
    return time.replace(second=0, microsecond=0) + MINUTE


def test_tiles_of_every_zoom_equal_direct_statistics(spark, tables):
    want = defaultdict(list)
    for r in results.calibrate_means(spark, tables).collect():
        if r.calibrated is None or not 0 <= r.calibrated < math.inf or abs(r.latitude) > 85.05 or not -180 <= r.longitude < 180:
            continue
        phi = math.radians(r.latitude)
        x, y = (r.longitude + 180) / 360, (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2
        for zoom in range(15):
            want[r.sensor, r.window_end, zoom, math.floor(2**zoom * x), math.floor(2**zoom * y)].append(r.calibrated)
    got = {tuple(r[c] for c in ("sensor", "ctime", "zoom", "tile_x", "tile_y")): (r.n, r.mean, r.max) for r in spatial.map_tiles(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(got[k] == (len(v), pytest.approx(sum(v) / len(v)), max(v)) for k, v in want.items())


def test_active_devices_are_close_to_exact(spark, tables, readings):
    windows, want = defaultdict(list), defaultdict(list)
    for r in readings:
        windows[r.sensor, math.floor(r.latitude * 10), math.floor(r.longitude * 10), minute_end(r.ctime)].append(r.device_id)
    ends = {key[3] for key in windows}
    for (sensor, lat, lon, end), devices in windows.items():
        for minutes in (5, 15, 30):
            for later in range(minutes):
                if end + later * MINUTE in ends:
                    want[sensor, end + later * MINUTE, minutes, lat, lon] += devices
    got = {tuple(r[:5]): (r.readings, r.devices) for r in maintenance.active_devices_by_period(spark, tables).collect()}
    assert set(got) == set(want)
    for key, devices in want.items():
        exact = len(set(devices))
        assert got[key][0] == len(devices) and got[key][1] >= 1 and abs(got[key][1] - exact) <= max(1, 0.05 * exact)


def test_readings_are_credited_to_the_registration_of_their_time(spark, tables, readings):
    periods = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/registrations.parquet").collect():
        periods[r.device_id].append((r.registered_at, r.registration_id, r.latitude, r.longitude))
    want = defaultdict(lambda: {"radiation": [], "airquality": [], "times": []})
    for r in readings:
        if r.device_id in periods:
            own = max((p for p in periods[r.device_id] if p[0] <= r.ctime), key=lambda p: p[:2], default=(None,) * 4)
            group = want[r.device_id, *own[1:]]
            group[r.sensor].append(r.value)
            group["times"].append(r.ctime)
    got = reports.readings_by_registration(spark, tables).collect()
    assert {tuple(r[:4]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        group = want[tuple(r[:4])]
        dose = 0.002956 * sum(group["radiation"]) / len(group["radiation"]) - 0.010132 if group["radiation"] else None
        air = sum(group["airquality"]) / len(group["airquality"]) if group["airquality"] else None
        assert (r.readings, r.first_ctime, r.last_ctime) == (len(group["times"]), min(group["times"]), max(group["times"]))
        for value, plain in ((r.radiation, dose), (r.air, air)):
            assert value is plain is None or value == pytest.approx(plain, rel=1e-9, nan_ok=True)


def test_trusted_map_equals_a_plain_interpolation(spark, tables):
    homes = {r.device_id: r for r in spark.read.parquet(f"{tables}/home_registry.parquet").collect()}
    units = {r.device_id: (r.slope, r.intercept) for r in spark.read.parquet(f"{tables}/air_calibration.parquet").collect()}
    trusted, ends = defaultdict(dict), set()
    for r in spatial.device_health_flags(spark, tables).collect():
        ends.add(r.ctime)
        slope, intercept = (0.002956, -0.010132) if r.sensor == "radiation" else units.get(r.device_id, (None, None))
        if r.device_id in homes and slope is not None and not r.stuck and not r.spike and slope * r.value + intercept >= 0:
            trusted[r.sensor, r.ctime][r.device_id] = slope * r.value + intercept
    placed = {k: (h.latitude, h.longitude) for k, h in homes.items() if h.latitude is not None and h.longitude is not None}
    near = {a: [(b, 1 / max(d, 0.001) ** 2) for b, q in placed.items() if a != b and (d := haversine_km_py(*p, *q)) <= 10] for a, p in placed.items()}
    got = spatial.trusted_map_results(spark, tables).collect()
    assert {(r.device_id, r.ctime) for r in got} == {(h, e) for h in homes for e in ends} and len(got) == len(homes) * len(ends)
    origins = set()
    for r in got:
        for sensor, value, origin in (("radiation", r.radiation, r.radiation_origin), ("airquality", r.air, r.air_origin)):
            known = trusted[sensor, r.ctime]
            donors = [(w, known[b]) for b, w in near.get(r.device_id, []) if b in known]
            origins.add(origin)
            if r.device_id in known:
                assert origin == "measured" and value == pytest.approx(known[r.device_id], rel=1e-9)
            elif donors:
                assert origin == "interpolated" and value == pytest.approx(sum(w * v for w, v in donors) / sum(w for w, _ in donors), rel=1e-6)
            else:
                assert origin == "missing" and value is None
    assert origins == {"measured", "interpolated", "missing"}
