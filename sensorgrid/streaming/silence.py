"""The list of silent units as a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorgrid.operators import readings as R
from sensorgrid.operators.silence import SILENT_SECONDS, heard_spans, merged_spans, silences
from sensorgrid.sinks.tables import delete_version, latest_version, read_table, replace_table
from sensorgrid.streaming.pipeline import start


def spans_sink(output: str, seconds: int = SILENT_SECONDS):
    """Merge each batch's readings into the table of spans at ``output``.

    A batch that runs again after a failure merges the same spans, which changes
    nothing. Of the versions that this sink wrote, the last two stay: readers may
    still use the one before.
    """
    written: list[int] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, spans = batch.sparkSession, heard_spans(batch, seconds)
        if latest_version(spark, output):
            spans = spans.unionByName(read_table(spark, output))
        replace_table(merged_spans(spans, seconds), output)
        written.append(latest_version(spark, output))
        if len(written) > 2:
            delete_version(spark, output, written.pop(0))

    return sink


def silent_units_stream(messages: DataFrame, output: str, checkpoint: str, seconds: int = SILENT_SECONDS, trigger=None) -> StreamingQuery:
    """Keep the spans in which each unit was heard, for ``read_silent_units``."""
    readings = R.valid_readings(messages, keep=("arrived_at",)).select("sensor", "device_id", "ctime", "arrived_at")
    return start(readings, spans_sink(output, seconds), checkpoint, trigger, "silent_units")


def read_silent_units(spark: SparkSession, path: str, seconds: int = SILENT_SECONDS) -> DataFrame:
    """Every silence so far, as of the stream's last batch."""
    return silences(read_table(spark, path), seconds)
