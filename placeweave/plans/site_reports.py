"""Where to open a business: each candidate site's surroundings, footfall and nearest competitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.geo import EARTH_RADIUS_M
from placeweave.operators import spatial
from placeweave.operators.nearest import nearest_distance
from placeweave.plans import mobility, sites
from placeweave.session import cut_lineage, job_path


def site_report(places: DataFrame, pois: DataFrame, visits: DataFrame, radius_m: float, keyword: str) -> DataFrame:
    """One row per site: neighbourhood features, visits and visitors within the radius, and
    the distance to the nearest POI whose amenity contains ``keyword``.

    A visit counts once per site; visits are told apart by ``visit_id``.
    """
    near = spatial.radius_join(places, pois, radius_m)
    features = spatial.neighbourhood_features(places, near, keyword)
    seen = spatial.radius_join(places, visits.select("visit_id", "user_key", F.col("lat").alias("v_lat"), F.col("lon").alias("v_lon")), radius_m, poi_lat="v_lat", poi_lon="v_lon")
    # Counting per visitor first keeps a busy site's visits out of a single task.
    footfall = seen.groupBy("site_id", "user_key").agg(F.count("*").alias("n")).groupBy("site_id").agg(F.sum("n").alias("n_visits"), F.count("*").alias("n_users"))
    nearest = nearest_distance(places, pois.where(F.col("amenity").contains(keyword))).withColumnRenamed("distance_m", "nearest_competitor_m")
    return features.join(footfall, "site_id", "left").join(nearest, "site_id", "left").fillna(0, ["n_visits", "n_users"]).select(
        "site_id", "density", "diversity", "competitiveness", "n_visits", "n_users", "nearest_competitor_m"
    )


def candidate_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report on all candidate sites, written as a table (replacing earlier output) and read back."""
    places = sites.load_sites(spark, folder).select("site_id", "lat", "lon").distinct()
    pois = cut_lineage(sites.osm_pois(spark, folder))
    report = site_report(places, pois, mobility.dwell_filter(spark, folder), sites.RADIUS_M, sites.KEYWORD)
    path = job_path(spark, folder, "candidate_site_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference query (DuckDB SQL): every site against every visit and every competitor.

def _metres(table: str) -> str:
    return (
        f"2 * {EARTH_RADIUS_M} * asin(least(1, sqrt(pow(sin(radians({table}.lat - s.lat) / 2), 2)"
        f" + cos(radians(s.lat)) * cos(radians({table}.lat)) * pow(sin(radians({table}.lon - s.lon) / 2), 2))))"
    )


_SITES = "(SELECT DISTINCT site_id, lon, lat FROM candidate_sites WHERE lon IS NOT NULL AND lat IS NOT NULL)"
CANDIDATE_SITE_REPORT_SQL = f"""
WITH seen AS (
    SELECT s.site_id, count(*) AS n_visits, count(DISTINCT v.user_key) AS n_users
    FROM {_SITES} s JOIN ({mobility.DWELL_FILTER_SQL}) v ON {_metres('v')} < {sites.RADIUS_M} GROUP BY s.site_id),
nearest AS (
    SELECT s.site_id, min({_metres('p')}) AS nearest_competitor_m
    FROM {_SITES} s CROSS JOIN ({sites.OSM_POIS_SQL}) p WHERE contains(p.amenity, '{sites.KEYWORD}') GROUP BY s.site_id)
SELECT f.*, coalesce(n_visits, 0) AS n_visits, coalesce(n_users, 0) AS n_users, nearest_competitor_m
FROM ({sites.SITE_FEATURES_SQL}) f LEFT JOIN seen USING (site_id) LEFT JOIN nearest USING (site_id)
"""
