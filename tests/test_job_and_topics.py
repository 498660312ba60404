"""The command that starts the job, and what is asked of the brokers, without a broker."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.readwriter import DataFrameWriter

from sensorgrid import job
from sensorgrid.operators import readings as R
from sensorgrid.schemas import SENSORS
from sensorgrid.sinks.kafka import publish_records, topic_records
from sensorgrid.sinks.results_files import read_results
from sensorgrid.sources.kafka import read_topic_stream
from sensorgrid.sources.seed_csv import read_seed_csv
from tests.conftest import MESSAGE_SCHEMA, messages_df, payload


def test_a_topic_is_read_with_its_options_as_messages(spark, monkeypatch):
    asked = {}
    records = spark.createDataFrame([(b"7", b"\xc3\xa9", "radiation", 3, 9, None, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    monkeypatch.setattr(DataStreamReader, "format", lambda self, kind: asked.update(format=kind) or self)
    monkeypatch.setattr(DataStreamReader, "option", lambda self, key, value: asked.update({key: value}) or self)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: records)
    found = read_topic_stream(spark, "a:1,b:2", "radiation", max_offsets_per_trigger=5, extra_options={"kafka.group.id": "g"})
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "radiation", "startingOffsets": "earliest",
                     "failOnDataLoss": "true", "maxOffsetsPerTrigger": 5, "kafka.group.id": "g"}
    assert found.schema.simpleString() == "struct<topic:string,partition:int,offset:bigint,arrived_at:timestamp,msg_key:string,value:string>"
    assert tuple(found.first()) == ("radiation", 3, 9, None, "7", "é")


def test_records_go_to_the_topic_that_they_name(spark, monkeypatch):
    asked = {}
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, kind: asked.update(format=kind) or self)
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: asked.update({key: value}) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: asked.update(columns=self._df.columns, rows=self._df.collect()))
    publish_records(topic_records(spark.createDataFrame([("airquality", "{}", 1)], "topic string, line string, n int")), "a:1", {"acks": "all"})
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "a:1", "acks": "all", "columns": ["topic", "value"], "rows": [("airquality", "{}")]}


def test_the_command_fills_the_results_table(spark, scratch, monkeypatch):
    base = f"{scratch}/job"
    times = ["2018-01-01 00:00:05", "2018-01-01 00:00:55", "2018-01-02 00:00:00"]
    for topic in SENSORS:  # made-up readings; the last one closes the first window
        texts = [(topic, payload(topic, 7, 37.5, 140.5, value, time)) for value, time in zip((30, 50, 1), times)] + [(topic, "broken")]
        messages_df(spark, texts).write.parquet(f"{base}/in/{topic}")
    monkeypatch.setattr(job, "read_topic_stream", lambda session, brokers, topic: session.readStream.schema(MESSAGE_SCHEMA).parquet(f"{base}/in/{topic}"))
    options = job.arguments(["--brokers", "a:1", "--results", f"{base}/results", "--checkpoint", f"{base}/checkpoint"])
    job.run(spark, options, {"availableNow": True}).awaitTermination()
    (row,) = read_results(spark, f"{base}/results").collect()
    assert (row.deviceid, row.radiation, row.air) == (7, pytest.approx(40 * 0.002956 - 0.010132), 40.0)
    for wrong in (["--brokers", "a:1", "--checkpoint", "c"], ["--brokers", "a:1", "--checkpoint", "c", "--database"]):
        with pytest.raises(SystemExit):
            job.arguments(wrong)


def test_strict_mode_stops_at_the_first_malformed_message(spark):
    good = payload("radiation", 7, 37.5, 140.5, 1, "2018-01-01 00:00:00")
    assert R.readings_or_fail(messages_df(spark, [good])).count() == 1
    with pytest.raises(Exception, match="malformed message radiation/0@1: not_json"):
        R.readings_or_fail(messages_df(spark, [good, "broken"])).count()


def test_survey_columns_are_found_by_name(spark, scratch):
    rows = [("x", "1.5", None, "30"), ("y", "abc", "2.5", ""), ("z", "-1", "1e1", "7")]
    spark.createDataFrame(rows, "Other string, Values string, Longitude string, Latitude string").write.option("header", True).csv(f"{scratch}/export")
    found = read_seed_csv(spark, f"{scratch}/export").orderBy(F.col("value").desc_nulls_last()).collect()
    assert [tuple(r) for r in found] == [(30.0, None, 1.5), (7.0, 10.0, -1.0), (None, 2.5, None)]
