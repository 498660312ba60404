"""Great-circle distance and spatial keys as plain column math.

Distances use the haversine formula on a sphere of radius 6371.0088 km (the
mean Earth radius), with the inner square root capped at 1. Grid keys for the
distance join come from 3-D Cartesian coordinates, so the date line and the
poles need no special case: a chord is never longer than its arc, so two
points within ``r`` km along the surface always lie in the same or adjacent
cells of size ``r``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Scalar twin of :func:`haversine_km`, for parameters and tests."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi = p2 - p1
    dlmb = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlmb / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(math.sqrt(a), 1.0))


def haversine_km_np(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Twin of :func:`haversine_km` for arrays, which may be of shapes that broadcast."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(a), 1.0))


def cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi = F.radians(lat)
    lmb = F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def cartesian_km_np(lat: np.ndarray | float, lon: np.ndarray | float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Twin of :func:`cartesian_km` for arrays."""
    phi, lmb = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS_KM * np.cos(phi) * np.cos(lmb), EARTH_RADIUS_KM * np.cos(phi) * np.sin(lmb), EARTH_RADIUS_KM * np.sin(phi)


def grid_cell(lat: Column, lon: Column, cell_km: float | Column) -> Column:
    """Integer 3-D cell of a position, as a struct (cx, cy, cz); the edge may be a column."""
    x, y, z = cartesian_km(lat, lon)
    size = cell_km if isinstance(cell_km, Column) else F.lit(float(cell_km))
    return F.struct(F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"),
                    F.floor(z / size).alias("cz"))


def neighbour_cells(cell: Column) -> Column:
    """The 27 cells around (and including) ``cell``, as an array of structs."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return F.flatten(F.transform(offsets, lambda dx: F.flatten(F.transform(offsets, lambda dy: F.transform(
        offsets, lambda dz: F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"),
                                     (cell["cz"] + dz).alias("cz")))))))


def degree_cell(coord: Column, cell_degrees: float = 0.1) -> Column:
    """Integer map-cell index of a coordinate: floor(coord / cell) in double arithmetic."""
    scale = round(1.0 / cell_degrees)
    if abs(scale * cell_degrees - 1.0) < 1e-12:
        return F.floor(coord * F.lit(float(scale))).cast("bigint")
    return F.floor(coord / F.lit(float(cell_degrees))).cast("bigint")


def latitude_ok(lat: Column) -> Column:
    return lat.isNotNull() & (lat >= -90.0) & (lat <= 90.0)


def longitude_ok(lon: Column) -> Column:
    return lon.isNotNull() & (lon >= -180.0) & (lon <= 180.0)
