"""Archive and replay jobs: payload text folders, broker records and the raw message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.session import scratch_path
from sensorgrid.sinks.kafka import publish_records, topic_records
from sensorgrid.sinks.payload_files import write_payload_folders
from sensorgrid.sources.payload_files import read_payload_folders
from sensorgrid.sources.tables import TableSet

# Session setting naming the brokers to publish to; nothing is published when unset.
BROKERS_CONF = "sensorgrid.kafka.brokers"


def archive_payload_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every topic's payloads as text folders, then read them back as a message feed."""
    out = output or scratch_path(spark, "payload_archive")
    write_payload_folders(TableSet(spark, tables_dir).messages(), out)
    return read_payload_folders(spark, out)


def publish_payloads_to_topics(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Broker records (topic, value) for every archived payload line.

    When the session names brokers (``sensorgrid.kafka.brokers``) the records
    are also written to those topics; the returned records are what is handed
    to the broker either way.
    """
    lines = archive_payload_files(spark, tables_dir, archive)
    records = topic_records(lines)
    brokers = spark.conf.get(BROKERS_CONF, None)
    if brokers:
        publish_records(records, brokers)
    return records
