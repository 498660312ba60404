"""Stored payload lines as a message feed: one folder per topic, one payload per line.

The folder layout is ``<root>/topic=<name>/part-*.txt``, so the topic comes
back from partition discovery and a reader can prune topics it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = "value string, topic string"


def read_payload_folders(spark: SparkSession, root: str) -> DataFrame:
    """(topic, line) for every stored payload line."""
    df = spark.read.schema(FEED_SCHEMA).text(root)
    return df.select("topic", F.col("value").alias("line"))


def stream_payload_folders(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored lines as a file stream of (topic, value), new files picked up as they land."""
    reader = spark.readStream.schema(FEED_SCHEMA).format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(root).select("topic", "value")
