import os
import tempfile

import pytest

from sensorgrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": scratch + "/ckpt",
                                        "spark.sql.warehouse.dir": scratch + "/wh"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


MESSAGE_SCHEMA = "topic string, partition int, offset bigint, arrived_at timestamp, msg_key string, value string"


def messages_df(spark, payloads, topic="radiation", start_offset=0):
    """Messages built from (topic, payload) or payload text; arrival times one second apart."""
    import datetime as dt

    rows = []
    for i, p in enumerate(payloads):
        t, v = (p if isinstance(p, tuple) else (topic, p))
        rows.append((t, 0, start_offset + i, dt.datetime(2018, 1, 1, 0, 0, 0) + dt.timedelta(seconds=i), None, v))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def payload(sensor, device, lat, lon, value, ctime):
    return ('{"%s": {"deviceID" : %s, "latitude" : %s, "longitude" : %s, "value" : %s, "ctime" : "%s"}}'
            % (sensor, device, lat, lon, value, ctime))
