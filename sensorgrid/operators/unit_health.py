"""Faulty units and real events, told apart by each unit's past and by the homes around it.

All work starts from one value per sensor, unit and window, so a unit that sends
many readings weighs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.geo import degree_cell
from sensorgrid.functions.timeparse import window_end
from sensorgrid.operators.calibration import Calibration
from sensorgrid.operators.sketches import finite
from sensorgrid.operators.spatial import SENSOR_COLUMNS, home_windows, is_faulty, located
from sensorgrid.operators.surroundings import around_homes, far_above
from sensorgrid.schemas import CELL_DEGREES, DEFAULT_RADIUS_KM, RADIATION, WINDOW_SECONDS

# Values that differ by less than this share count as equal.
EQUAL_SHARE = 1e-9


def window_values(readings: DataFrame, history: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """(sensor, device_id, ctime, value): the mean of a window's readings or, where there are none, the stored mean.

    Means that are NULL, NaN or infinite are left out.
    """
    none = F.lit(None).cast("double")
    new = readings.select("sensor", "device_id", window_end(F.col("ctime"), seconds).alias("ctime"), "value", none.alias("stored"))
    old = history.select("sensor", "device_id", F.col("window_end").alias("ctime"), none.alias("value"), F.col("mean").alias("stored"))
    return (new.unionByName(old).groupBy("sensor", "device_id", "ctime")
            .agg(F.count("value").alias("_n"), F.avg("value").alias("_mean"), F.max("stored").alias("_stored"))
            .select("sensor", "device_id", "ctime", F.when(F.col("_n") > 0, F.col("_mean")).otherwise(F.col("_stored")).alias("value"))
            .where(finite("value")))


def health_flags(values: DataFrame, homes: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, run: int = 10, neighbours: int = 3,
                 share: float = 0.1) -> DataFrame:
    """``values`` with ``stuck`` and ``spike``.

    stuck: one of at least ``run`` equal values in a row. spike: above 0, with
    values of at least ``neighbours`` other homes within the radius in that window,
    more than half of them below ``share`` of it.
    """
    by_time = Window.partitionBy("sensor", "device_id").orderBy("ctime")
    before = F.lag("value").over(by_time)
    same = F.abs(F.col("value") - before) <= EQUAL_SHARE * F.greatest(F.abs("value"), F.abs(before))
    runs = (values.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_time))
            .withColumn("stuck", F.count(F.lit(1)).over(Window.partitionBy("sensor", "device_id", "_run")) >= run))
    columns = tuple(SENSOR_COLUMNS.values())
    wide = (values.join(located(homes).select("device_id", "latitude", "longitude"), "device_id").groupBy("device_id", "latitude", "longitude", "ctime")
            .agg(*[F.max(F.when(F.col("sensor") == sensor, F.col("value"))).alias(column) for sensor, column in SENSOR_COLUMNS.items()]))
    judged = around_homes(wide, columns, radius_km, far_above(radius_km, neighbours, share))
    parts = [F.struct(F.lit(sensor).alias("sensor"), (F.col(f"{column}_near") == 1).alias("spike")) for sensor, column in SENSOR_COLUMNS.items()]
    spikes = judged.select("device_id", "ctime", F.inline(F.array(*parts))).where("spike")
    return (runs.join(spikes, ["sensor", "device_id", "ctime"], "left")
            .select("sensor", "device_id", "ctime", "value", "stuck", F.coalesce("spike", F.lit(False)).alias("spike")))


def trusted_coverage(flags: DataFrame, homes: DataFrame, calibration: Calibration, air_units: DataFrame) -> DataFrame:
    """Every home in every window, with calibrated values and whether they are faulty, for ``spatial.spatial_fill``.

    ``flags`` is what ``health_flags`` returns. Values that stand still or lie far above
    the homes around them are faulty, as are those below 0 after calibration. Air of
    a unit without its own calibration is missing.
    """
    units = air_units.select("device_id", "slope", "intercept")
    value = F.when(F.col("sensor") == RADIATION, calibration.apply(RADIATION, F.col("value"))).otherwise(F.col("slope") * F.col("value") + F.col("intercept"))
    judged = flags.join(units, "device_id", "left").select("device_id", "ctime", "sensor", value.alias("value"), (F.col("stuck") | F.col("spike")).alias("off"))
    columns = [F.max(F.when(F.col("sensor") == sensor, F.col(part))).alias(name) for sensor, column in SENSOR_COLUMNS.items()
               for part, name in (("value", column), ("off", f"_{column}_off"))]
    wide = judged.groupBy("device_id", "ctime").agg(*columns)
    grid = home_windows(homes.select("device_id", "latitude", "longitude"), flags.select("ctime").distinct()).join(wide, ["device_id", "ctime"], "left")
    return grid.select("device_id", "latitude", "longitude", "ctime", *SENSOR_COLUMNS.values(),
                       *[(F.coalesce(f"_{column}_off", F.lit(False)) | is_faulty(F.col(column), 0.0, None)).alias(f"{column}_faulty") for column in SENSOR_COLUMNS.values()])


def radiation_episodes(values: DataFrame, homes: DataFrame, factor: float = 2.0, least_homes: int = 3,
                       seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Unbroken runs of windows in which most homes of a map cell read at least ``factor`` times their usual value.

    A home's usual value is the median of its own; homes where it is not above 0
    do not count. A cell needs values of at least ``least_homes`` homes in a window.
    """
    radiation = values.where(F.col("sensor") == RADIATION).select("device_id", "ctime", "value")
    usual = radiation.groupBy("device_id").agg(F.median("value").alias("_usual")).where("_usual > 0")
    cells = located(homes).select("device_id", degree_cell(F.col("latitude"), CELL_DEGREES).alias("cell_lat"),
                                  degree_cell(F.col("longitude"), CELL_DEGREES).alias("cell_lon"))
    high = F.col("value") >= F.col("_usual") * factor * (1 - EQUAL_SHARE)
    raised = (radiation.join(usual.join(cells, "device_id"), "device_id").groupBy("cell_lat", "cell_lon", "ctime")
              .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(high, 1)).alias("_high"), F.median("value").alias("_cpm"))
              .where((F.col("_n") >= least_homes) & (2 * F.col("_high") > F.col("_n"))))
    # in an unbroken run, the window's number less its rank stays the same
    rank = F.row_number().over(Window.partitionBy("cell_lat", "cell_lon").orderBy("ctime"))
    return (raised.withColumn("_run", F.unix_seconds("ctime") / seconds - rank).groupBy("cell_lat", "cell_lon", "_run")
            .agg(F.min("ctime").alias("first_ctime"), F.max("ctime").alias("last_ctime"), F.count(F.lit(1)).alias("windows"),
                 F.max("_cpm").alias("peak_cpm"))
            .drop("_run"))
