"""Results as a file table partitioned by window.

Each window is a partition folder keyed by its minute number (minutes since
the epoch). With dynamic partition overwrite a rewrite replaces exactly the
windows present in the new rows and leaves the others alone, so replaying a
batch or a whole backfill never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.schemas import RESULT_COLUMNS

WINDOW_PARTITION = "window_minute"
FILES_PER_WINDOW = 4


def _minute_number(ts_col: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(60_000_000)).cast("bigint")


def write_by_window(df: DataFrame, path: str, time_col: str, fmt: str = "parquet") -> None:
    """Write rows partitioned by window minute, a few files for each, replacing only the windows present."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_WINDOW))
    (df.withColumn(WINDOW_PARTITION, _minute_number(time_col))
       .repartition(WINDOW_PARTITION, part).sortWithinPartitions(WINDOW_PARTITION)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(WINDOW_PARTITION).format(fmt).save(path))


def write_results_by_window(results: DataFrame, path: str) -> None:
    write_by_window(results.select(*RESULT_COLUMNS), path, "ctime")


def read_by_window(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    df = spark.read.parquet(path).drop(WINDOW_PARTITION)
    return df.select(*columns) if columns else df


def land_by_window(df: DataFrame, path: str, time_col: str) -> DataFrame:
    """Write rows by window and read the table back; without rows it is empty."""
    write_by_window(df, path, time_col)
    stored = df.schema.add(WINDOW_PARTITION, "long") if WINDOW_PARTITION not in df.columns else df.schema
    return df.sparkSession.read.schema(stored).parquet(path).drop(WINDOW_PARTITION)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return read_by_window(spark, path, RESULT_COLUMNS)
