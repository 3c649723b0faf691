"""Reports on the POI table: venues that visitors pass, POIs that the table
leaves out, and what a new delivery of the graphs changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.geo import EARTH_RADIUS_M
from placeweave.operators import pois as ops
from placeweave.operators import spatial
from placeweave.plans import mobility, poi_tables
from placeweave.plans.graphs import POI_TRIPLES_SQL, REVIEW_TRIPLES_SQL
from placeweave.session import cut_lineage, job_path
from placeweave.sources import ntriples as nt
from placeweave.vocabulary import DEFAULT, Vocabulary

V = DEFAULT
VENUE_RATING = 3.0
VENUE_RADIUS_M = 200.0
RECORD = ("lon", "lat", "categories", "review")


def venues_near_stay_points(pois: DataFrame, points: DataFrame, min_rating: float, radius_m: float) -> DataFrame:
    """POIs rated above ``min_rating`` with at least one stay point's midpoint
    within ``radius_m``, with the number of those stay points and their pairs.

    Stay points with one midpoint, such as a pair and its reverse, are summed
    before distances are measured.
    """
    venues = pois.filter(F.col("review") > F.lit(float(min_rating)))
    midpoints = points.groupBy(F.col("lat").alias("m_lat"), F.col("lon").alias("m_lon")).agg(
        F.count(F.lit(1)).alias("n_stay_points"), F.sum("n_pairs").alias("n_pairs")
    )
    near = spatial.radius_join(
        venues.select("poi_id", "lat", "lon"), midpoints, radius_m, site_keys=["poi_id"], poi_lat="m_lat", poi_lon="m_lon"
    )
    totals = near.groupBy("poi_id").agg(F.sum("n_stay_points").alias("n_stay_points"), F.sum("n_pairs").alias("n_pairs"))
    return venues.join(totals, "poi_id").select("poi_id", *RECORD, "n_stay_points", "n_pairs")


def interesting_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Well-rated POIs close to the stay points of the region's visitors."""
    pois = poi_tables.build_pois_table(spark, folder, job_path(spark, folder, "interesting_venues", "pois"))
    return venues_near_stay_points(pois, mobility.stay_points(spark, folder), VENUE_RATING, VENUE_RADIUS_M)


def missing_pois(base: DataFrame, terms: DataFrame, reviews: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(id, bad_id, no_coordinate, no_category, no_review)`` for every POI that
    the graphs speak of and the POI table leaves out.

    ``id`` is the text after the POI prefix, up to the next slash.  An id that is
    not a bigint has only ``bad_id``.  Without any review profile no POI needs one.
    """
    prefix = vocabulary.poi_prefix
    subjects = base.select("subject").unionByName(reviews.select("subject")).filter(F.col("subject").startswith(prefix))
    ids = subjects.select(F.split_part(F.substring("subject", len(prefix) + 1, 1 << 30), F.lit("/"), F.lit(1)).alias("id")).distinct()
    known = ids.withColumn("poi_id", F.when(F.col("id").rlike("^[0-9]+$"), F.col("id").try_cast("long")))
    profiles = ops.review_profiles(reviews, vocabulary)
    edges = ops.poi_category_edges(base, vocabulary)
    found = {
        "no_coordinate": ops.poi_coordinates(base, vocabulary),
        "no_category": edges.join(ops.term_dictionary(terms, vocabulary), "term_id", "left_semi"),
        "no_review": None if profiles.isEmpty() else profiles,
    }
    bad = F.col("poi_id").isNull()
    for reason, present in found.items():
        if present is None:
            known = known.withColumn(reason, F.when(~bad, F.lit(False)))
        else:
            marked = present.select("poi_id").distinct().withColumn("_found", F.lit(True))
            known = known.join(marked, "poi_id", "left").withColumn(reason, F.when(~bad, F.col("_found").isNull())).drop("_found")
    return known.select("id", bad.alias("bad_id"), *found).filter("bad_id or no_coordinate or no_category or no_review")


def lost_pois(spark: SparkSession, folder: str) -> DataFrame:
    """Every POI that the POI table leaves out, and what it lacks."""
    # Each graph is read for several parts of the answer: parse it once.
    graphs = [cut_lineage(nt.triples_only(nt.scan_graph(spark, folder, name))) for name in ("poi_graph", "review_graph")]
    return missing_pois(graphs[0], nt.triples_only(nt.scan_graph(spark, folder, "category_terms")), graphs[1], V)


def poi_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``(poi_id, change, lon, lat, categories, review)`` for every POI that differs
    between two POI tables: ``added``, ``removed`` or ``changed``, with the values
    of the later table."""
    old, new = (table.select("poi_id", F.struct(*RECORD).alias(name)) for table, name in ((earlier, "_old"), (later, "_new")))
    both = old.join(new, "poi_id", "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.select("poi_id", change.alias("change"), "_new.*")


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The POI table after ``changes``."""
    kept = stored.join(changes.select("poi_id"), "poi_id", "left_anti")
    return kept.select("poi_id", *RECORD).unionByName(changes.filter(F.col("change") != "removed").select("poi_id", *RECORD))


def update_poi_table(
    spark: SparkSession, stored: str, updated: str, base: DataFrame, terms: DataFrame, reviews: DataFrame, vocabulary: Vocabulary = DEFAULT
) -> DataFrame:
    """Bring the POI table at ``stored`` up to date with a new delivery of the graphs.

    Writes the changes to ``{updated}/changes`` and the new table to
    ``{updated}/pois``, and returns the changes.  The stored table stays as it is,
    so an update that was stopped can simply run again.
    """
    earlier = spark.read.parquet(stored)
    poi_changes(earlier, ops.build_pois(base, terms, reviews, vocabulary=vocabulary)).write.mode("overwrite").parquet(f"{updated}/changes")
    changes = spark.read.parquet(f"{updated}/changes")
    apply_changes(earlier, changes).write.mode("overwrite").parquet(f"{updated}/pois")
    return changes


# Reference queries (DuckDB SQL).

_DISTANCE = mobility._haversine("v.lat", "v.lon", "s.lat", "s.lon", EARTH_RADIUS_M)
INTERESTING_VENUES_SQL = f"""
WITH v AS MATERIALIZED (SELECT * FROM ({poi_tables.BUILD_POIS_SQL}) WHERE review > {VENUE_RATING}),
s AS MATERIALIZED ({mobility.STAY_POINTS_SQL}),
near AS (
    SELECT v.poi_id, count(*) AS n_stay_points, CAST(sum(s.n_pairs) AS BIGINT) AS n_pairs
    FROM v CROSS JOIN s WHERE {_DISTANCE} < {VENUE_RADIUS_M} GROUP BY v.poi_id)
SELECT v.poi_id, v.lon, v.lat, v.categories, v.review, n_stay_points, n_pairs FROM v JOIN near USING (poi_id)
"""

LOST_POIS_SQL = f"""
WITH known AS (
    SELECT DISTINCT split_part(subject[{len(V.poi_prefix) + 1}:], '/', 1) AS id
    FROM (SELECT subject FROM ({POI_TRIPLES_SQL}) UNION ALL SELECT subject FROM ({REVIEW_TRIPLES_SQL}))
    WHERE starts_with(subject, '{V.poi_prefix}')),
k AS (SELECT id, CASE WHEN regexp_matches(id, '^[0-9]+$') THEN TRY_CAST(id AS BIGINT) END AS poi_id FROM known),
reasons AS (
    SELECT id, poi_id IS NULL AS bad_id,
           CASE WHEN poi_id IS NOT NULL THEN poi_id NOT IN (SELECT poi_id FROM ({poi_tables.POI_COORDINATES_SQL})) END AS no_coordinate,
           CASE WHEN poi_id IS NOT NULL THEN poi_id NOT IN (
               SELECT poi_id FROM ({poi_tables.POI_CATEGORY_EDGES_SQL})
               WHERE term_id IN (SELECT term_id FROM ({poi_tables.TERM_DICTIONARY_SQL}))) END AS no_category,
           CASE WHEN poi_id IS NOT NULL THEN EXISTS (SELECT 1 FROM ({poi_tables.REVIEW_PROFILES_SQL}))
               AND poi_id NOT IN (SELECT poi_id FROM ({poi_tables.REVIEW_PROFILES_SQL})) END AS no_review
    FROM k)
SELECT * FROM reasons WHERE bad_id OR no_coordinate OR no_category OR no_review
"""
