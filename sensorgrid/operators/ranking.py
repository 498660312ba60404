"""Dense 1-based positions over a whole table, without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the table is sorted with range partitioning, each partition's
row count is taken (one small row per partition), cumulative offsets are
computed over those counts, and every row adds its offset to its position
inside the partition. The sorted table is checkpointed first, so the counts
and the numbering see exactly the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (ties broken arbitrarily)."""
    spark = df.sparkSession
    shared_dir(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    # Reliable checkpoint: partition layout and ids are fixed from here on.
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: the running sum runs over a table of that size.
    offsets = counts.select("_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(1))
            .drop("_pid", "_mid", "_first", "_off"))
