"""Headed measurement CSV exports, columns picked by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_seed_csv(spark: SparkSession, path: str, latitude: str = "Latitude", longitude: str = "Longitude",
                  value: str = "Values") -> DataFrame:
    """(latitude, longitude, value) as doubles from a CSV with a header row.

    Columns are chosen by header name, wherever they stand; other columns are
    ignored. An empty cell or non-numeric text gives NULL. Everything is read
    as text first so a bad cell never fails the read.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE").csv(path)
    return raw.select(*[F.col(f"`{name}`").try_cast("double").alias(alias)
                        for name, alias in ((latitude, "latitude"), (longitude, "longitude"), (value, "value"))])
