"""Ingest jobs over the message log: decoding, verdicts, quarantine and health counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.operators import readings as R
from sensorgrid.session import scratch_path
from sensorgrid.sources.tables import TableSet


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the five typed envelope fields, unjudged."""
    return R.decode(TableSet(spark, tables_dir).messages())


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of every message: a valid typed reading or a rejection reason."""
    return R.validate(TableSet(spark, tables_dir).messages())


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rejected messages, unchanged and with the reason, written to a quarantine table and read back."""
    rejected = R.rejected_messages(TableSet(spark, tables_dir).messages())
    out = output or scratch_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)


def validation_summary_of(messages: DataFrame) -> DataFrame:
    judged = R.judge(messages)
    return (judged.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
                 F.count(F.when(~F.col("valid"), F.lit(1))).alias("rejected"),
                 F.count(F.when(F.col("valid") & F.isnan("value"), F.lit(1))).alias("nan_values")))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, valid readings, rejections and NaN values per topic."""
    return validation_summary_of(TableSet(spark, tables_dir).messages())
