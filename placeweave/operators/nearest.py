"""The nearest of many points, however far away.

A fixed search radius either misses remote sites or compares sites in a city with far too
many points.  Here the sphere is cut into cubes around points in space, where neither poles
nor the antimeridian need care, and each cube into smaller ones.  From the coarsest grid
to the finest, a site keeps only the cubes that may hold a point nearer than the nearest
one it knows of, so it meets single points in few small cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.geo import EARTH_RADIUS_M, haversine_m
from placeweave.session import cut_lineage

#: Each grid has 8 times as many cubes along an axis as the one before; the last has cubes of about 400 m.
LEVELS, BITS = 5, 3
_FINEST = 1 << (LEVELS * BITS)


def _in_space(lat: Column, lon: Column) -> dict[str, Column]:
    """Coordinates on the unit sphere."""
    p, q = F.radians(lat), F.radians(lon)
    return {"x": F.cos(p) * F.cos(q), "y": F.cos(p) * F.sin(q), "z": F.sin(p)}


def _cube(level: int) -> Column:
    """The number of a point's cube in a grid, from its finest places ``cx, cy, cz``."""
    drop, width = BITS * (LEVELS - level), BITS * level
    x, y, z = (F.shiftright(c, drop).cast("long") for c in ("cx", "cy", "cz"))
    return F.shiftleft(x, 2 * width) + F.shiftleft(y, width) + z


def nearest_distance(
    sites: DataFrame, points: DataFrame, site_key: str = "site_id", lat: str = "lat", lon: str = "lon", earth_radius_m: float = EARTH_RADIUS_M
) -> DataFrame:
    """``(site_key, distance_m)``: the great-circle distance from each site to the nearest point.

    Both tables have the coordinate columns ``lat`` and ``lon``; rows without a coordinate
    are left out.  A key with several sites gets the smallest distance.  Without any point
    there are no rows.
    """
    located = lambda t: t.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    place = lambda c: F.least(F.lit(_FINEST - 1), F.floor((F.col(c) + 1) * (_FINEST / 2))).cast("int")
    spots = located(points).select(F.col(lat).alias("p_lat"), F.col(lon).alias("p_lon")).distinct()
    spots = cut_lineage(spots.withColumns(_in_space(F.col("p_lat"), F.col("p_lon"))).withColumns({f"c{c}": place(c) for c in "xyz"}))
    near = located(sites).select(F.col(site_key).alias("site"), F.col(lat).alias("s_lat"), F.col(lon).alias("s_lon")).distinct()
    near = near.withColumns({f"s{c}": v for c, v in _in_space(F.col("s_lat"), F.col("s_lon")).items()}).withColumn("cube", F.lit(0).cast("long"))
    kept = near.columns

    for level in range(1, LEVELS + 1):
        size, width = 2 / (1 << BITS * level), BITS * level
        cubes = spots.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner")).agg(F.min(F.struct("x", "y", "z")).alias("known"))
        # The square distance to the cube, and to one of its points.
        corner = dict(zip("xyz", (F.shiftrightunsigned("inner", 2 * width), F.shiftrightunsigned("inner", width), F.col("inner"))))
        gaps = []
        for c, number in corner.items():
            start = number.bitwiseAND(F.lit((1 << width) - 1)) * size - 1
            gaps.append(F.greatest(F.lit(0.0), start - F.col(f"s{c}"), F.col(f"s{c}") - start - size))
        met = near.join(cubes, "cube").withColumn("least", sum(g * g for g in gaps))
        met = met.withColumn("most", sum((F.col(f"known.{c}") - F.col(f"s{c}")) ** 2 for c in "xyz"))
        met = met.withColumn("best", F.min("most").over(Window.partitionBy("site", "s_lat", "s_lon")))
        # The margin covers rounding: points on a cube's face and equal distances stay.
        near = met.where(F.col("least") <= F.col("best") * (1 + 1e-9) + 1e-15).withColumn("cube", F.col("inner")).select(*kept)

    distance = haversine_m(F.col("s_lat"), F.col("s_lon"), F.col("p_lat"), F.col("p_lon"), earth_radius_m)
    found = near.join(spots.select(_cube(LEVELS).alias("cube"), "p_lat", "p_lon"), "cube")
    return found.groupBy("site").agg(F.min(distance).alias("distance_m")).withColumnRenamed("site", site_key)
