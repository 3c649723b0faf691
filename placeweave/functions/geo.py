"""Geographic column expressions: WKT points, great-circle distance and the
grid cells that turn range joins into equi-joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radii in metres: the mean radius used for neighbourhood features and
# the larger one used when pairing visits.
EARTH_RADIUS_M = 6_371_000.0
VISIT_EARTH_RADIUS_M = 6_372_800.0

_NUMBER = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)"
WKT_POINT_PATTERN = r"^\s*POINT ?\(\s*(" + _NUMBER + r")\s+(" + _NUMBER + r")\s*\)\s*$"


def wkt_point(wkt: Column) -> Column:
    """``struct(lon, lat)`` from ``POINT(lon lat)`` or ``POINT (lon lat)``;
    NULL for any other geometry."""
    ok = wkt.rlike(WKT_POINT_PATTERN)
    lon = F.regexp_extract(wkt, WKT_POINT_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(wkt, WKT_POINT_PATTERN, 2).try_cast("double")
    return F.when(ok & lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres:
    ``2R asin(min(1, sqrt(sin^2(dlat/2) + cos lat1 cos lat2 sin^2(dlon/2))))``."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def reach_degrees(radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> float:
    """Latitude span in degrees of a circle of ``radius_m`` (plus a small
    safety margin for rounding)."""
    return math.degrees(radius_m / earth_radius_m) * 1.0001 + 1e-9


def lon_reach_degrees(lat: Column, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> Column:
    """Largest longitude difference of any point within ``radius_m`` of a
    point at ``lat``: ``asin(sin(r/R) / cos(lat))``, or 180 near a pole."""
    theta = radius_m / earth_radius_m
    ratio = F.lit(math.sin(theta)) / F.cos(F.radians(lat))
    return F.when(
        (F.abs(lat) + F.lit(math.degrees(theta)) >= 90.0) | (ratio >= 1.0), F.lit(180.0)
    ).otherwise(F.degrees(F.asin(ratio)) * F.lit(1.0001) + F.lit(1e-9))


def cell(value: Column, size_deg: float) -> Column:
    """Grid index of a coordinate for cells of ``size_deg`` degrees."""
    return F.floor(value / F.lit(size_deg)).cast("long")


def lon_cell_width(min_width_deg: float) -> float:
    """The smallest width of at least ``min_width_deg`` that divides 360
    degrees, so that the antimeridian is a cell boundary."""
    return 360.0 / max(1, math.floor(360.0 / min_width_deg))


def lon_cell(lon: Column, width_deg: float) -> Column:
    """Longitude cell of ``lon`` for cells of ``width_deg`` (a divisor of
    360, see :func:`lon_cell_width`), counted from -180 and wrapping."""
    return F.floor(F.pmod(lon + F.lit(180.0), F.lit(360.0)) / F.lit(width_deg)).cast("long")
