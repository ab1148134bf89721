"""Exact geospatial nearest-neighbour search using equi-joins on grid cells."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import EARTH_RADIUS_KM, great_circle_km
from orderloom.operators.reshaping import union_all
from orderloom.runtime import materialize

_NEIGHBOUR_OFFSETS = [list(offset) for offset in product((-1, 0, 1), repeat=3)]
_RADIUS_GROWTH_FACTOR = 6


def _grid_cell(lat: str, lng: str, cell_size_km: float) -> Column:
    """Return a point's cell in a 3D Cartesian grid, which avoids edge cases at the poles and the antimeridian."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lng_rad),
        F.cos(lat_rad) * F.sin(lng_rad),
        F.sin(lat_rad),
    )
    return F.array(
        *[
            F.floor(component * EARTH_RADIUS_KM / cell_size_km)
            for component in unit_vector
        ]
    )


def find_nearest_sites(
    places_df: DataFrame, sites_df: DataFrame, radius_km: float
) -> DataFrame:
    """Find the nearest site ``(site, lat, lng)`` for each place ``(place, lat, lng)``.

    Returns ``place, site, km, sites_within``, or no rows if there are no sites. ``site`` is the nearest at any
    distance, with ties broken by the smallest ID; ``sites_within`` counts the sites within ``radius_km``.
    Each pass searches a place's own and adjacent grid cells, which cover every site within one cell width.
    Only places with no match in that distance are retried with larger cells.
    """
    if radius_km <= 0:
        raise ValueError("The radius must be positive")
    site_coords = sites_df.toDF("site", "site_lat", "site_lng").groupBy(
        "site_lat", "site_lng"
    )
    site_coords = materialize(
        site_coords.agg(F.min("site").alias("site"), F.count("*").alias("sites"))
    )
    distance_km = great_circle_km(*map(F.col, ("lat", "lng", "site_lat", "site_lng")))
    unmatched_df = places_df.toDF("place", "lat", "lng")
    search_km = radius_km
    results = []
    while True:
        cells_df = unmatched_df.withColumn("step", F.explode(F.lit(_NEIGHBOUR_OFFSETS)))
        cells_df = cells_df.withColumn(
            "cube",
            F.zip_with(
                _grid_cell("lat", "lng", search_km), "step", lambda x, dx: x + dx
            ),
        )
        pairs_df = cells_df.join(
            site_coords.withColumn(
                "cube", _grid_cell("site_lat", "site_lng", search_km)
            ),
            "cube",
        )
        nearest_df = pairs_df.groupBy("place").agg(
            F.min(F.struct(distance_km.alias("km"), "site")).alias("nearest"),
            F.sum(F.when(distance_km <= radius_km, F.col("sites")).otherwise(0)).alias(
                "sites_within"
            ),
        )
        matched_df = nearest_df.select(
            "place", "nearest.site", "nearest.km", "sites_within"
        ).filter(F.col("km") <= search_km)
        results.append(materialize(matched_df))
        unmatched_df = unmatched_df.join(results[-1], "place", "left_anti")
        if search_km > math.pi * EARTH_RADIUS_KM or unmatched_df.isEmpty():
            return union_all(results)
        search_km *= _RADIUS_GROWTH_FACTOR
