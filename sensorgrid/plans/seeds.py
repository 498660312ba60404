"""Seed jobs: survey lines to simulated home devices and their payload feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.operators import readings as R
from sensorgrid.operators import seeds as SD
from sensorgrid.session import scratch_path
from sensorgrid.sinks.payload_files import write_payload_folders
from sensorgrid.sources.tables import SURVEY_COLUMNS, TableSet

# Reference SQL over the stored tables (views named after them) for the survey jobs.
FIRST_N_SEEDS_SQL = """
SELECT line_no, captured_at, latitude, longitude, cpm, unit
FROM survey_log ORDER BY line_no LIMIT 20000
"""

DEDUPE_SURVEY_LINES_SQL = """
SELECT min(line_no) AS line_no, captured_at, latitude, longitude, cpm, unit, count(*) AS copies
FROM survey_log GROUP BY captured_at, latitude, longitude, cpm, unit
"""

# Load-run defaults: 20,000 homes, 30 one-second ticks, a fixed noise seed.
DEFAULT_SEEDS = 20_000
DEFAULT_TICKS = 30
DEFAULT_NOISE_SEED = 2018


def first_n_seeds(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SEEDS) -> DataFrame:
    """The first n survey lines in file order, repeated lines kept."""
    return SD.first_n(TableSet(spark, tables_dir).survey(), n).select(*SURVEY_COLUMNS)


def assign_device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey lines numbered 1..N in file order: the shared device id of both sensors."""
    return SD.assign_device_ids(TableSet(spark, tables_dir).survey().select("line_no")).select("line_no", "device_id")


def expand_time_grid(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SEEDS,
                     ticks: int = DEFAULT_TICKS) -> DataFrame:
    """Seed devices crossed with one-second ticks from 2018-01-01 00:00:00 UTC."""
    return SD.expand_time_grid(SD.seeds(TableSet(spark, tables_dir).survey(), n), ticks)


def jitter_values(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SEEDS, ticks: int = DEFAULT_TICKS,
                  seed: int = DEFAULT_NOISE_SEED) -> DataFrame:
    """Simulated values per sensor, device and tick with repeatable bounded noise."""
    grid = SD.expand_time_grid(SD.seeds(TableSet(spark, tables_dir).survey(), n), ticks)
    return SD.jitter_values(grid, seed).select("sensor", "device_id", "tick", "value")


def prepare_payload_files(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SEEDS, ticks: int = DEFAULT_TICKS,
                          seed: int = DEFAULT_NOISE_SEED, output: str | None = None) -> DataFrame:
    """Simulated payloads for a load run, written as one text folder per sensor.

    Returns the generated rows; the folders under ``output`` hold their
    payloads, one JSON object per line.
    """
    rows = SD.simulated_payloads(TableSet(spark, tables_dir).survey(), n, ticks, seed)
    out = output or scratch_path(spark, "payload_feed")
    write_payload_folders(rows, out, topic_col="sensor", value_col="payload")
    return rows


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings rendered back into the envelope JSON devices send."""
    verdicts = R.validate(TableSet(spark, tables_dir).messages())
    return SD.encode_readings(verdicts.where(F.col("valid")))


def dedupe_survey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey lines with repeated content removed, keeping the first, with copy counts."""
    return SD.dedupe_lines(TableSet(spark, tables_dir).survey())
