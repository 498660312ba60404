"""Publish payload lines to broker topics (needs the Spark Kafka connector on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_records(lines: DataFrame, topic_col: str = "topic", line_col: str = "line") -> DataFrame:
    """One broker record per line: the line's topic, no key, the line as value."""
    return lines.select(F.col(topic_col).alias("topic"), F.col(line_col).alias("value"))


def publish_records(records: DataFrame, brokers: str, extra_options: dict[str, str] | None = None) -> None:
    """Write (topic, value) records to the brokers; each row goes to the topic it names."""
    writer = records.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", brokers)
    for key, value in (extra_options or {}).items():
        writer = writer.option(key, value)
    writer.save()
