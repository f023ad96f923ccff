"""Great-circle geometry as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean earth radius in nautical miles.
EARTH_RADIUS_NM = 3440.065


def haversine_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in nautical miles on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# Edge of the cubic cells that index places on the unit sphere, about 10
# nautical miles.  Unlike degrees, cubes are alike at the date line and the poles.
CELL = 10 / EARTH_RADIUS_NM
CELL_AXES = ["_cx", "_cy", "_cz"]


def _axes(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def with_cell(places: DataFrame, cell: float = CELL) -> DataFrame:
    """Adds the cell that holds each place's ``latitude, longitude``."""
    axes = _axes(F.col("latitude"), F.col("longitude"))
    return places.withColumns({name: F.floor(axis / cell).cast("long") for name, axis in zip(CELL_AXES, axes)})


def covering_cells(areas: DataFrame, radius_nm: Column, cell: float = CELL) -> DataFrame:
    """Each area once per cell that may hold a place within ``radius_nm`` of its
    ``latitude, longitude``."""
    half_turn = F.least(radius_nm / (2 * EARTH_RADIUS_NM), F.acos(F.lit(-1.0)) / 2)
    reach = 2 * F.sin(half_turn) * (1 + 1e-9) + 1e-12  # straight through the sphere
    out = areas.withColumn("_reach", reach)
    for name, axis in zip(CELL_AXES, _axes(F.col("latitude"), F.col("longitude"))):
        span = F.sequence(F.floor((axis - F.col("_reach")) / cell).cast("long"), F.floor((axis + F.col("_reach")) / cell).cast("long"))
        out = out.withColumn(name, F.explode(span))
    # Cells that the surface does not touch hold no place.
    centre = F.sqrt(sum(F.pow((F.col(name) + 0.5) * cell, F.lit(2)) for name in CELL_AXES))
    return out.filter(F.abs(centre - 1) <= cell).drop("_reach")
