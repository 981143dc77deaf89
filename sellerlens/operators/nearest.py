"""Nearest-neighbour search over points on the globe, without comparing all pairs.

The unit sphere lies in a cube that is cut into cells, at every level twice as
wide as at the one before. A point starts in the smallest cell that it shares
with any site, so its nearest site is at most that cell's diagonal away. The
cells around it, one level up, therefore hold the nearest site. Only the sites
in these cells are measured: few where sites are dense, and more only where
nothing is nearer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.geo import haversine_km

# Cells are 2**-13 of the Earth's radius wide (0.8 km) at level 0; one cell holds everything at the last level.
FINEST, LEVELS = 13, 16
# Moves the borders that all levels share away from the middle of the sphere.
SHIFT = 1.3


def _cells(df: DataFrame, lat: str, lng: str, level: Column) -> DataFrame:
    """``df`` with the cell (x, y, z) of each point at ``level``."""
    phi, lam = F.radians(lat), F.radians(lng)
    axes = {"_x": F.cos(phi) * F.cos(lam), "_y": F.cos(phi) * F.sin(lam), "_z": F.sin(phi)}
    return df.withColumn("_level", level).withColumns(
        {name: F.floor((place + SHIFT) * F.pow(F.lit(2.0), FINEST - F.col("_level"))) for name, place in axes.items()}
    )


def nearest_site(points: DataFrame, sites: DataFrame, by: list[str], key: list[str]) -> DataFrame:
    """``key``, ``by`` and ``km``: how far each point is from the nearest site with the same ``by``.

    ``points`` and ``sites`` have columns ``lat`` and ``lng`` in degrees; points
    or sites without them are passed over, as are points for which there is no
    site. ``key`` and ``by`` together identify a point.
    """
    cell = [*by, "_level", "_x", "_y", "_z"]
    every_level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    points = points.where("lat IS NOT NULL AND lng IS NOT NULL").select(*key, *by, "lat", "lng")
    placed = _cells(sites.where("lat IS NOT NULL AND lng IS NOT NULL").select(*by, "lat", "lng").distinct(), "lat", "lng", every_level)
    shared = _cells(points, "lat", "lng", every_level).join(placed.select(*cell).distinct(), cell, "left_semi")
    start = shared.groupBy(*key, *by, "lat", "lng").agg(F.min("_level").alias("_start"))
    around = _cells(start, "lat", "lng", F.least(F.col("_start") + 1, F.lit(LEVELS - 1)))
    for axis in ("_x", "_y", "_z"):
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    found = around.join(placed.withColumnsRenamed({"lat": "_lat", "lng": "_lng"}), cell)
    return found.groupBy(*key, *by).agg(F.min(haversine_km("lat", "lng", "_lat", "_lng")).alias("km"))
