"""Geospatial expressions on points, represented as structs of ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

_EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(point: Column) -> Column:
    """Check whether latitude and longitude are both within their valid ranges."""
    return point["latitude"].between(-90, 90) & point["longitude"].between(-180, 180)


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance in km, using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return sin(radians(end[coordinate] - start[coordinate]) / 2) ** 2

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    hav_central_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    # For antipodal points, rounding error can push the haversine just above 1, making asin return NaN.
    return 2 * _EARTH_RADIUS_KM * nanvl(asin(sqrt(hav_central_angle)), pi() / 2)
