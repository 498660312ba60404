"""Archive payloads as text: one folder per topic, one payload per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_payload_folders(messages: DataFrame, root: str, topic_col: str = "topic", value_col: str = "value",
                          mode: str = "overwrite") -> None:
    """Write each topic's non-NULL payloads under ``<root>/topic=<name>``, replacing those folders.

    Dynamic partition overwrite replaces exactly the topic folders being
    written and leaves other topics in place. With mode ``append``, files are
    added to the folders instead, which a running replay then picks up.
    """
    lines = messages.where(F.col(value_col).isNotNull()).select(
        F.col(topic_col).alias("topic"), F.col(value_col).alias("value"))
    (lines.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").text(root))
