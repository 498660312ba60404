import datetime as dt

from sensorgrid.operators import readings as R
from sensorgrid.operators.calibration import Calibration
from sensorgrid.operators.means import calibrate_means, device_window_means, merged_means
from tests.conftest import messages_df, payload

# Made-up readings: three radiation and three air devices around one town.
ROWS = [
    ("radiation", 1, 37.5, 140.5, 30, "2018-01-01 00:00:00"),
    ("radiation", 1, 37.5, 140.5, 50, "2018-01-01 00:00:59"),
    ("radiation", 1, 37.5, 140.5, 100, "2018-01-01 00:01:00"),
    ("radiation", 2, 37.52, 140.5, 2, "2018-01-01 00:00:10"),
    ("radiation", 3, 37.46, 140.5, 60, "2018-01-01 00:00:20"),
    ("airquality", 1, 37.5, 140.5, 10, "2018-01-01 00:00:05"),
    ("airquality", 1, 37.5, 140.5, 20, "2018-01-01 00:00:35"),
    ("airquality", 1, 37.5, 140.5, 7, "2018-01-01 00:01:30"),
    ("airquality", 2, 37.52, 140.5, 8, "2018-01-01 00:00:15"),
    ("airquality", 4, 37.59, 140.5, 99, "2018-01-01 00:00:25"),
]

EXPECTED_OUTER = {
    (1, dt.datetime(2018, 1, 1, 0, 1)): (0.108108, 15.0),
    (1, dt.datetime(2018, 1, 1, 0, 2)): (0.285468, 7.0),
    (2, dt.datetime(2018, 1, 1, 0, 1)): (-0.00422, 8.0),
    (3, dt.datetime(2018, 1, 1, 0, 1)): (0.167228, None),
    (4, dt.datetime(2018, 1, 1, 0, 1)): (None, 99.0),
}


def readings(spark):
    msgs = messages_df(spark, [(r[0], payload(*r)) for r in ROWS])
    return R.valid_readings(msgs)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 5e-7)


def test_outer_and_inner_merge(spark):
    out = merged_means(readings(spark), Calibration(), how="outer").collect()
    got = {(r.deviceid, r.ctime.replace(tzinfo=None)): (r.radiation, r.air) for r in out}
    assert set(got) == set(EXPECTED_OUTER)
    for k, (rad, air) in EXPECTED_OUTER.items():
        assert _close(got[k][0], rad) and _close(got[k][1], air), (k, got[k])
    inner = merged_means(readings(spark), Calibration(), how="inner").collect()
    assert {(r.deviceid, r.ctime.replace(tzinfo=None)) for r in inner} == set(list(EXPECTED_OUTER)[:3])


def test_window_means_and_calibration(spark):
    means = calibrate_means(device_window_means(readings(spark)), Calibration({"radiation": (2.0, 1.0)}))
    rows = {(r.sensor, r.device_id, r.window_end.replace(tzinfo=None)): r for r in means.collect()}
    r = rows[("radiation", 1, dt.datetime(2018, 1, 1, 0, 1))]
    assert r.n == 2 and r.mean == 40.0 and r.calibrated == 81.0
    assert rows[("airquality", 1, dt.datetime(2018, 1, 1, 0, 1))].calibrated is None   # no coefficients


def test_moving_device_forms_two_groups(spark):
    rows = ROWS + [("radiation", 1, 37.6, 140.5, 70, "2018-01-01 00:00:30")]
    msgs = messages_df(spark, [(r[0], payload(*r)) for r in rows])
    means = device_window_means(R.valid_readings(msgs)).where("sensor = 'radiation' and device_id = 1")
    assert means.count() == 3
