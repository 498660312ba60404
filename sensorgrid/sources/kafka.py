"""Broker topics as streams of messages (needs the Spark Kafka connector on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None, extra_options: dict[str, str] | None = None
                      ) -> DataFrame:
    """One topic as a stream shaped like the message log.

    Offsets are tracked in the query's checkpoint, so a restarted query
    resumes where it stopped; ``starting_offsets`` applies to the first run
    only.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))
