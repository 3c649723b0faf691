"""Grid range join against brute force, and neighbourhood features."""

import math
import random

import pytest

from placeweave.functions.geo import EARTH_RADIUS_M
from placeweave.operators.nearest import nearest_distance


def haversine(lat1, lon1, lat2, lon2, r=EARTH_RADIUS_M):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def brute(sites, pois, radius):
    out = set()
    for sid, slat, slon in sites:
        for pid, plat, plon, _ in pois:
            if haversine(slat, slon, plat, plon) < radius:
                out.add((sid, pid))
    return out


def scatter(rng, centre_lat, centre_lon, n, spread):
    return [(centre_lat + rng.uniform(-spread, spread), centre_lon + rng.uniform(-spread, spread)) for _ in range(n)]


def test_nearest_distance_equals_brute_force(spark):
    rng = random.Random(11)
    points = scatter(rng, 48.2, 16.37, 400, 0.05) + scatter(rng, -0.01, 179.99, 30, 0.009) + [(89.9, 12.0), (48.2, 16.37), (48.2, 16.37)]
    sites = scatter(rng, 48.2, 16.37, 20, 0.06) + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    sites += [(48.2, 16.37), (90.0, 0.0), (-90.0, 0.0), (0.0, -179.999), (0.0, 0.0)]
    sdf = spark.createDataFrame([*((i, *s) for i, s in enumerate(sites)), (900, None, 1.0)], "site_id long, lat double, lon double")
    pdf = spark.createDataFrame([*points, (None, 3.0)], "lat double, lon double")
    got = {r.site_id: r.distance_m for r in nearest_distance(sdf, pdf).collect()}
    assert got == pytest.approx({i: min(haversine(*s, *p) for p in points) for i, s in enumerate(sites)}, abs=1e-3)
    assert nearest_distance(sdf, pdf.limit(0)).collect() == []
