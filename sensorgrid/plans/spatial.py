"""Spatial jobs: neighbours, coverage gaps, interpolation, heatmaps, search and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.operators import heatmap as H
from sensorgrid.operators import near_cells as NC
from sensorgrid.operators import readings as R
from sensorgrid.operators import search as S
from sensorgrid.operators import spatial as SP
from sensorgrid.operators import unit_health as UH
from sensorgrid.operators.means import calibrate_means, device_window_means
from sensorgrid.operators.nearest import nearest_with_sensor
from sensorgrid.operators.survey import survey_check, survey_points, yearly_change
from sensorgrid.plans.results import inner_results, load_calibration
from sensorgrid.schemas import DEFAULT_RADIUS_KM, RADIATION
from sensorgrid.session import scratch_path, shared_dir
from sensorgrid.sinks.results_files import land_by_window
from sensorgrid.sources.tables import TableSet

# Reference SQL for the survey heatmap over the stored tables (views named after them).
SURVEY_HEATMAP_SQL = """
SELECT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10) AS BIGINT) AS cell_lon,
       count(*) AS n, avg(cpm) AS mean_cpm, max(cpm) AS max_cpm,
       0.002956 * avg(cpm) - 0.010132 AS mean_dose
FROM survey_log
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND cpm IS NOT NULL AND lower(trim(unit)) = 'cpm'
GROUP BY 1, 2
"""

FILL_COLUMNS = ("device_id", "latitude", "longitude", "ctime", "radiation", "radiation_origin", "air", "air_origin")
HEATMAP_COLUMNS = ("sensor", "ctime", "cell_lat", "cell_lon", "n", "mean", "max")


def home_pairs(tables: TableSet, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    return SP.neighbour_pairs(tables.homes(), radius_km)


def neighbors_within_10km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of distinct located homes at most 10 km apart, with the distance."""
    return home_pairs(TableSet(spark, tables_dir))


def neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located home: homes within 10 km and the nearest distance (isolated homes show 0)."""
    return NC.neighbour_counts(TableSet(spark, tables_dir).homes())


def coverage(tables: TableSet) -> DataFrame:
    return SP.home_coverage(R.valid_readings(tables.messages(), keep=()), tables.homes(), load_calibration(tables))


def home_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registered home and observed window, NULL where a sensor is missing."""
    return coverage(TableSet(spark, tables_dir))


def flag_faulty_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home coverage with flags on NaN, infinite or negative calibrated values."""
    return SP.flag_faulty(coverage(TableSet(spark, tables_dir)))


def town_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per town and window: homes, located homes and their mean dose, however the town's name is typed."""
    tables = TableSet(spark, tables_dir)
    return SP.town_summary(SP.flag_faulty(coverage(tables)), tables.homes())


def filled_results(tables: TableSet, power: float = 2.0) -> DataFrame:
    return SP.spatial_fill(SP.flag_faulty(coverage(tables)), power=power)


def spatial_fill_results(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Missing or faulty values filled by inverse-distance weighting within 10 km, with origins.

    The filled table is written partitioned by window, replacing the windows
    it covers, and read back.
    """
    tables = TableSet(spark, tables_dir)
    out = output or scratch_path(spark, "spatial_fill")
    return land_by_window(filled_results(tables).select(*FILL_COLUMNS), out, "ctime")


def gap_donor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: home-window gaps and how many of them have a donor within 10 km."""
    return SP.gap_donor_counts(filled_results(TableSet(spark, tables_dir)))


def interpolation_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out error of the interpolation per sensor."""
    return SP.holdout_error(SP.flag_faulty(coverage(TableSet(spark, tables_dir))))


def unit_values(tables: TableSet) -> DataFrame:
    """Every unit's window values, stored ones included; computed once, as several steps read them."""
    shared_dir(tables.spark)
    return UH.window_values(R.valid_readings(tables.messages(), keep=()), tables.window_history()).checkpoint()


def device_health_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and window: whether its value stands still or lies far above the homes around it."""
    tables = TableSet(spark, tables_dir)
    return UH.health_flags(unit_values(tables), tables.homes())


def trusted_map_results(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The map's table: both sensors of every home and window in meaningful units, faulty and missing values filled from homes nearby."""
    tables = TableSet(spark, tables_dir)
    flags = UH.health_flags(unit_values(tables), tables.homes()).checkpoint()
    trusted = UH.trusted_coverage(flags, tables.homes(), load_calibration(tables), tables.air_calibration())
    return land_by_window(SP.spatial_fill(trusted).select(*FILL_COLUMNS), output or scratch_path(spark, "trusted_map"), "ctime")


def radiation_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and times where the radiation of most homes rose at once: an event, not a faulty unit."""
    tables = TableSet(spark, tables_dir)
    return UH.radiation_episodes(unit_values(tables), tables.homes())


def calibrated(tables: TableSet) -> DataFrame:
    return calibrate_means(device_window_means(R.valid_readings(tables.messages(), keep=())), load_calibration(tables))


def heatmap_cells(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Heatmap table per sensor, window and 0.1-degree cell; written by window and read back."""
    tables = TableSet(spark, tables_dir)
    out = output or scratch_path(spark, "heatmap")
    return land_by_window(H.heatmap_cells(calibrated(tables)).select(*HEATMAP_COLUMNS), out, "ctime")


def map_tiles(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Heatmap statistics for every zoom level of the web map; written by window and read back."""
    return land_by_window(H.map_tiles(calibrated(TableSet(spark, tables_dir))), output or scratch_path(spark, "map_tiles"), "ctime")


def heatmap_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap statistics per window and cell, per cell, per window and overall."""
    return H.heatmap_rollup(calibrated(TableSet(spark, tables_dir))).select(*HEATMAP_COLUMNS)


def survey_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and max CPM and mean dose per 0.1-degree cell of the raw survey."""
    tables = TableSet(spark, tables_dir)
    slope, intercept = load_calibration(tables).coefficients[RADIATION]
    return H.survey_heatmap(tables.survey(), slope, intercept)


def most_searched_point(tables: TableSet) -> tuple[float | None, float | None]:
    """The location searched most often in the search log (ties to the smallest coordinates)."""
    row = (S.valid_searches(tables.searches())
           .groupBy("latitude", "longitude").count()
           .orderBy(F.desc("count"), "latitude", "longitude").limit(1).collect())
    return (row[0]["latitude"], row[0]["longitude"]) if row else (None, None)


def spatial_search(spark: SparkSession, tables_dir: str, latitude: float | None = None,
                   longitude: float | None = None, radius_km: float = DEFAULT_RADIUS_KM,
                   k: int | None = None) -> DataFrame:
    """Result rows near a point, nearest first; by default around the most searched spot."""
    tables = TableSet(spark, tables_dir)
    if latitude is None or longitude is None:
        latitude, longitude = most_searched_point(tables)
    return S.search_point(inner_results(spark, tables_dir), latitude, longitude, radius_km, k)


def search_nearby_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged search answered with the homes within its radius, nearest first, cut to k."""
    tables = TableSet(spark, tables_dir)
    return S.search_nearby_homes(tables.searches(), tables.homes())


def search_results_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged search answered from the filled results of the latest window closed before it."""
    tables = TableSet(spark, tables_dir)
    shared_dir(spark)
    # The filled table feeds three places (windows, scalar bounds, candidates): compute it once.
    filled = filled_results(tables).checkpoint(eager=True)
    searches = S.valid_searches(tables.searches())
    windows = filled.select("ctime").distinct()
    timed = S.as_of_windows(searches, "asked_at", windows)
    homes = filled.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # Candidate homes per search: those of the search's window.
    ranked = S.nearest_points(timed, homes, DEFAULT_RADIUS_KM, join_keys=("ctime",),
                              point_cols=("radiation", "radiation_origin", "air", "air_origin"))
    return ranked.select("search_id", "device_id", "ctime", "distance_km", "rank", "radiation",
                         "radiation_origin", "air", "air_origin")


def spatial_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of homes connected through chains of neighbours within 10 km."""
    return NC.home_clusters(TableSet(spark, tables_dir).homes())


def nearest_sensor_homes(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each sensor that a home lacks, the nearest homes that have it, however far away."""
    return nearest_with_sensor(TableSet(spark, tables_dir).homes(), k)


def home_survey_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each home's usual radiation beside what the field survey measured around it."""
    tables = TableSet(spark, tables_dir)
    return survey_check(tables.homes(), R.valid_readings(tables.messages(), keep=()), survey_points(tables.survey()))


def survey_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per map cell, by how much its surveyed radiation changes in a year."""
    return yearly_change(survey_points(TableSet(spark, tables_dir).survey()))
