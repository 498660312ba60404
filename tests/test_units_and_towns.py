import math
from collections import defaultdict

import pytest

from sensorgrid.plans import results, spatial
from sensorgrid.sources.tables import TableSet


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_each_air_unit_has_its_own_calibration(spark, request, name):
    folder = request.getfixturevalue(name)
    units = {r.device_id: r for r in TableSet(spark, folder).air_calibration().collect()}
    means = [r for r in results.device_window_means(spark, folder).collect() if r.sensor == "airquality"]
    got = {(r.device_id, r.latitude, r.longitude, r.window_end): r for r in results.calibrated_air_units(spark, folder).collect()}
    assert len(got) == len(means) > 0
    for m in means:
        row, unit = got[m.device_id, m.latitude, m.longitude, m.window_end], units.get(m.device_id)
        assert row.n == m.n
        if unit is None:
            assert row.air is None
        elif math.isnan(m.mean):
            assert math.isnan(row.air)
        else:
            assert row.air == pytest.approx(unit.slope * m.mean + unit.intercept, rel=1e-9)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_towns_whatever_their_spelling(spark, request, name):
    folder = request.getfixturevalue(name)
    town = {r.device_id: (r.town or "").strip().lower() for r in TableSet(spark, folder).homes().collect()}
    expected = defaultdict(lambda: [0, 0, []])
    for r in spatial.flag_faulty_values(spark, folder).collect():
        if town[r.device_id]:
            entry = expected[town[r.device_id], r.ctime]
            entry[0] += 1
            entry[1] += r.latitude is not None and r.longitude is not None
            if r.radiation is not None and not r.radiation_faulty:
                entry[2].append(r.radiation)
    rows = spatial.town_summary(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        homes, located, doses = expected[r.town, r.ctime]
        assert (r.homes, r.located_homes) == (homes, located)
        assert r.mean_dose == (pytest.approx(sum(doses) / len(doses), rel=1e-9) if doses else None)
