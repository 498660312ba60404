"""The processing job as one command: two broker topics in, the results table out, until it is stopped.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 sensorgrid/job.py \\
        --brokers broker-1:9092,broker-2:9092 --results /shared/results --checkpoint /shared/checkpoints/results

With ``--database`` instead of ``--results``, rows go to the PostgreSQL database
that the environment names. Started again with the same checkpoint, the job goes
on where it stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorgrid.operators.calibration import Calibration
from sensorgrid.schemas import SENSORS, WATERMARK_SECONDS
from sensorgrid.session import build_session
from sensorgrid.sinks import jdbc
from sensorgrid.sources.kafka import read_topic_stream
from sensorgrid.streaming import jobs
from sensorgrid.streaming.pipeline import StreamSettings


def arguments(given: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="sensorgrid.job", description="Average, calibrate and merge both sensors' readings as they arrive.")
    parser.add_argument("--brokers", required=True, help="host:port of one broker or more, with commas between them")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--results", help="folder of the results table")
    target.add_argument("--database", action="store_true", help="write to the database named by psql, psqlDB, psqlUser and psqlPwd; needs --sums")
    parser.add_argument("--checkpoint", required=True, help="folder for the job's progress, on shared storage")
    parser.add_argument("--sums", help="folder for each batch's sums, from which a database's rows are corrected")
    parser.add_argument("--calibration", help="Parquet table with sensor, slope and intercept; the usual coefficients without it")
    parser.add_argument("--every", default="60 seconds", help="time between batches")
    parser.add_argument("--watermark", type=int, default=WATERMARK_SECONDS, help="seconds that a window waits for late readings")
    parser.add_argument("--strict", action="store_true", help="stop at the first malformed message instead of skipping it")
    found = parser.parse_args(given)
    if found.database and not found.sums:
        parser.error("--database needs --sums")
    return found


def run(spark: SparkSession, options: argparse.Namespace, trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Start the job that the options describe."""
    calibration = Calibration.from_table(spark.read.parquet(options.calibration)) if options.calibration else Calibration()
    settings = StreamSettings(watermark_seconds=options.watermark, on_error="fail" if options.strict else "quarantine",
                              calibration=calibration, time_mode="arrival" if options.database else "event")
    sources = {topic: read_topic_stream(spark, options.brokers, topic) for topic in SENSORS}
    trigger = trigger or {"processingTime": options.every}
    if options.database:
        target = jdbc.JdbcTarget.from_env()
        jdbc.ensure_tables(spark, target)
        return jobs.database_results_stream(sources, target, options.checkpoint, options.sums, options.checkpoint, settings, trigger)
    return jobs.results_stream(sources, options.results, options.checkpoint, settings, trigger)


if __name__ == "__main__":
    run(build_session("sensor results"), arguments()).awaitTermination()
