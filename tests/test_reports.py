import math

import numpy as np
import pandas as pd
import pytest

from sensorgrid.functions.geo import haversine_km_py
from sensorgrid.operators import readings as R
from sensorgrid.operators import reports as Rep
from sensorgrid.operators import sketches as SK
from sensorgrid.operators.calibration import Calibration
from sensorgrid.operators.lateness import flag_behind_watermark
from sensorgrid.operators.means import calibrate_means, device_window_means, merged_means
from sensorgrid.sources.tables import TableSet


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request, spark):
    return TableSet(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def frames(tables):
    msgs = tables.messages().toPandas()
    valid = R.valid_readings(tables.messages(), keep=("arrived_at", "partition", "offset")).toPandas()
    return msgs, valid


def test_partition_load(tables, frames):
    msgs, _ = frames
    got = Rep.partition_load(tables.messages()).toPandas().set_index(["topic", "partition"])
    for (topic, part), g in msgs.groupby(["topic", "partition"]):
        row = got.loc[(topic, part)]
        keys = g["msg_key"].dropna()
        assert row.messages == len(g) and row["keys"] == keys.nunique() and row.null_keys == g["msg_key"].isna().sum()
        assert row.min_offset == g["offset"].min() and row.max_offset == g["offset"].max()
        if len(keys):
            counts = keys.value_counts()
            top = sorted(counts[counts == counts.max()].index)[0]
            assert row.top_key == top and abs(row.top_share - counts.max() / len(g)) < 1e-12


def test_topic_throughput(tables, frames):
    msgs, _ = frames
    got = Rep.topic_throughput(tables.messages()).toPandas()
    m = msgs.assign(minute=msgs["arrived_at"].dt.floor("min"), second=msgs["arrived_at"].dt.floor("s"),
                    nbytes=msgs["value"].map(lambda v: 0 if v is None else len(v.encode("utf-8"))))
    exp = m.groupby(["topic", "minute"]).agg(messages=("value", "size"), payload_bytes=("nbytes", "sum"))
    peak = m.groupby(["topic", "minute", "second"]).size().groupby(level=[0, 1]).max()
    got = got.set_index(["topic", "minute"]).sort_index()
    got.index = got.index.set_levels(got.index.levels[1].tz_localize(None) if got.index.levels[1].tz else got.index.levels[1], level=1)
    exp.index = exp.index.set_levels(exp.index.levels[1].tz_localize(None) if exp.index.levels[1].tz else exp.index.levels[1], level=1)
    peak.index = exp.index
    assert (got["messages"].values == exp.sort_index()["messages"].values).all()
    assert (got["payload_bytes"].values == exp.sort_index()["payload_bytes"].values).all()
    assert (got["peak_per_second"].values == peak.sort_index().values).all()


def test_duplicate_payloads(tables, frames):
    msgs, _ = frames
    got = Rep.duplicate_payloads(tables.messages()).toPandas().set_index(["topic", "value"])
    m = msgs.dropna(subset=["value"])
    dup = m.groupby(["topic", "value"]).filter(lambda g: len(g) >= 2)
    assert len(got) == dup.groupby(["topic", "value"]).ngroups
    for (topic, value), g in dup.groupby(["topic", "value"]):
        first = g.sort_values(["arrived_at", "partition", "offset"]).iloc[0]
        row = got.loc[(topic, value)]
        assert row.copies == len(g) and row.first_offset == first["offset"]
        assert row.first_offset_partition == first["partition"]
        spread = (g["arrived_at"].max() - g["arrived_at"].min()).total_seconds()
        assert abs(row.spread_seconds - spread) < 1e-6


def test_validation_summary(tables, frames, spark):
    from sensorgrid.plans.ingest import validation_summary_of

    msgs, valid = frames
    got = validation_summary_of(tables.messages()).toPandas().set_index("topic")
    for topic, g in msgs.groupby("topic"):
        v = valid[valid["sensor"] == topic]
        assert got.loc[topic, "messages"] == len(g) and got.loc[topic, "valid"] == len(v)
        assert got.loc[topic, "rejected"] == len(g) - len(v)
        assert got.loc[topic, "nan_values"] == v["value"].isna().sum()


def test_moving_devices(tables, frames):
    _, valid = frames
    got = Rep.moving_devices(R.valid_readings(tables.messages())).toPandas().set_index("device_id")
    pos = valid.groupby("device_id")
    expected = {}
    for dev, g in pos:
        p = g[["latitude", "longitude"]].drop_duplicates().values
        if len(p) >= 2:
            best = max(haversine_km_py(a[0], a[1], b[0], b[1]) for i, a in enumerate(p) for b in p[i + 1:])
            expected[dev] = (len(p), len(g), best)
    assert set(got.index) == set(expected)
    for dev, (n, readings, best) in expected.items():
        assert got.loc[dev, "positions"] == n and got.loc[dev, "readings"] == readings
        assert abs(got.loc[dev, "max_spread_km"] - best) < 1e-6


def test_device_counts_and_heavy_hitters(tables, frames):
    _, valid = frames
    got = Rep.device_message_counts(R.valid_readings(tables.messages())).toPandas()
    exp = valid.groupby(["sensor", "device_id"]).size()
    assert len(got) == len(exp)
    for r in got.itertuples():
        n = exp.loc[(r.topic, r.device_id)]
        assert r.readings == n and abs(r.share - n / (valid["sensor"] == r.topic).sum()) < 1e-12
    hh = SK.heavy_hitters(R.valid_readings(tables.messages(), keep=())).toPandas().set_index("device_id")
    per = valid.groupby("device_id").size()
    total = len(valid)
    must = set(per[per >= 0.01 * total].index)
    never = set(per[per < 0.009 * total].index)
    assert must <= set(hh.index) and not (never & set(hh.index))
    for d, r in hh.iterrows():
        assert abs(r.est_count - per[d]) <= 0.001 * total


def test_quantiles_within_rank_error(tables, frames):
    _, valid = frames
    got = SK.cell_quantiles(R.valid_readings(tables.messages(), keep=())).toPandas()
    v = valid[np.isfinite(valid["value"])].copy()
    v["cell_lat"] = np.floor(v["latitude"] * 10).astype("int64")
    v["cell_lon"] = np.floor(v["longitude"] * 10).astype("int64")
    groups = {k: np.sort(g["value"].values) for k, g in v.groupby(["sensor", "cell_lat", "cell_lon"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.sensor, r.cell_lat, r.cell_lon)]
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            lo = np.searchsorted(vals, est, "left")
            hi = np.searchsorted(vals, est, "right")
            assert hi > lo  # a value of the group
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_dose_summary_ignores_nan(spark):
    df = spark.createDataFrame([(1, 0.5, 1.0), (1, float("nan"), 3.0), (2, float("nan"), float("nan"))],
                               "deviceid long, radiation double, air double")
    got = {r.deviceid: r for r in Rep.dose_summary(df).collect()}
    assert got[1].windows == 2 and got[1].max_radiation == 0.5 and got[1].avg_air == 2.0
    assert got[2].min_radiation is None and got[2].avg_air is None and not math.isnan(got[1].avg_radiation)


def _windows(frame, keys):
    return frame.assign(end=frame["ctime"].dt.floor("min") + pd.Timedelta(minutes=1)).groupby(keys)


def test_late_arrivals(tables, frames):
    _, valid = frames
    expected = {}
    for (topic, end), g in _windows(valid, ["sensor", "end"]):
        late = int((g["arrived_at"] > end + pd.Timedelta(minutes=1)).sum())
        expected[topic, end] = (len(g), late, round((g["arrived_at"] - g["ctime"]).max().total_seconds(), 6))
    got = Rep.late_arrivals(R.valid_readings(tables.messages())).toPandas()
    assert {(r.topic, r.window_end): (r.readings, r.late, round(r.max_lag_seconds, 6)) for r in got.itertuples()} == expected


def test_readings_behind_the_watermark(tables, frames):
    _, valid = frames
    minute = pd.Timedelta(minutes=1)
    latest, expected = {}, set()
    for r in valid.sort_values(["arrived_at", "partition", "offset"]).itertuples():
        if r.sensor in latest and latest[r.sensor] >= r.ctime.floor("min") + 2 * minute:
            expected.add((r.sensor, r.partition, r.offset))
        latest[r.sensor] = max(r.ctime, latest.get(r.sensor, r.ctime))
    flagged = flag_behind_watermark(R.valid_readings(tables.messages(), keep=("arrived_at", "partition", "offset")))
    assert flagged.count() == len(valid)
    assert {(r.sensor, r.partition, r.offset) for r in flagged.where("behind_watermark").collect()} == expected


def test_unregistered_devices(tables, frames):
    _, valid = frames
    known = set(tables.homes().toPandas()["device_id"])
    got = Rep.unregistered_devices(R.valid_readings(tables.messages()), tables.homes()).toPandas()
    assert len(got) == got["device_id"].nunique() and set(got["device_id"]) == set(valid["device_id"]) - known


def test_registry_coverage(tables, frames):
    _, valid = frames
    homes = tables.homes().toPandas()
    heard = {}
    for (device, end), g in _windows(valid, ["device_id", "end"]):
        heard[device, end] = set(g["sensor"])
    got = Rep.home_sensor_availability(R.valid_readings(tables.messages()), tables.homes()).toPandas()
    assert sorted(got["device_id"]) == sorted(homes["device_id"])
    per_home = {}
    for (device, _), sensors in heard.items():
        per_home.setdefault(device, []).append(sensors)
    for r in got.itertuples():
        windows = per_home.get(r.device_id, [])
        assert r.radiation_windows == sum("radiation" in s for s in windows)
        assert r.air_windows == sum("airquality" in s for s in windows)
        assert r.both_windows == sum(len(s) == 2 for s in windows)
    known = set(homes["device_id"])
    got = Rep.window_coverage(R.valid_readings(tables.messages()), tables.homes()).toPandas()
    assert set(got["ctime"]) == {end for _, end in heard}
    for r in got.itertuples():
        inside = [s for (device, end), s in heard.items() if end == r.ctime and device in known]
        others = sum(end == r.ctime and device not in known for device, end in heard)
        assert (r.registered, r.silent_homes, r.other_devices) == (len(homes), len(homes) - len(inside), others)
        assert (r.radiation_homes, r.air_homes, r.both_homes) == (
            sum("radiation" in s for s in inside), sum("airquality" in s for s in inside), sum(len(s) == 2 for s in inside))


def test_negative_doses_and_latest_results(tables, frames):
    _, valid = frames
    coefficients = Calibration.from_table(tables.calibration())
    means = calibrate_means(device_window_means(R.valid_readings(tables.messages())), coefficients)
    slope, intercept = next((r.slope, r.intercept) for r in tables.calibration().collect() if r.sensor == "radiation")
    key = ["device_id", "latitude", "longitude", "end"]
    averages = {s: _windows(valid[valid["sensor"] == s], key)["value"].agg(lambda v: sum(v) / len(v)) for s in ("radiation", "airquality")}
    expected = {k for k, mean in averages["radiation"].items() if slope * mean + intercept < 0}
    got = Rep.negative_doses(means).toPandas()
    assert {(r.device_id, r.latitude, r.longitude, r.window_end) for r in got.itertuples()} == expected and len(got) == len(expected)
    latest = {}
    for device, lat, lon, end in set(averages["radiation"].index) & set(averages["airquality"].index):
        latest[device] = min(latest.get(device, (math.inf,)), (-end.value, lat, lon))
    rows = Rep.latest_per_device(merged_means(R.valid_readings(tables.messages()), coefficients, how="inner")).toPandas()
    assert {r.deviceid: (-r.ctime.value, r.latitude, r.longitude) for r in rows.itertuples()} == latest
