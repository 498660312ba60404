import datetime as dt

from sensorgrid.operators import results_table as RT

T0 = dt.datetime(2018, 1, 1, 0, 1)
T1 = dt.datetime(2018, 1, 1, 0, 2)
SCHEMA = "deviceid long, latitude double, longitude double, ctime timestamp, radiation double, air double"


def test_reconcile_statuses(spark):
    stored = spark.createDataFrame([(1, 1.0, 2.0, T0, 0.1, 5.0), (2, 1.0, 2.0, T1, 0.2, 6.0),
                                    (5, 1.0, 2.0, T0 + dt.timedelta(seconds=7), 0.2, 6.0)], SCHEMA)
    new = spark.createDataFrame([(1, 1.0, 2.0, T0, 0.1 + 1e-12, 5.0), (2, 1.0, 2.0, T1, 0.25, 6.0),
                                 (3, 1.0, 2.0, T1, 0.3, 7.0)], SCHEMA)
    got = {r.deviceid: (r.status, r.differs) for r in RT.reconcile(stored, new).collect()}
    assert got == {1: ("both", False), 2: ("both", True), 3: ("new_only", False)}
