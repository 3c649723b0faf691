"""Jobs that build the POI tables from the raw base graph, the category
dictionary and the review graph.

A job that needs POIs writes the POI table once (replacing its own earlier
output) and reads that table back, so the graphs are parsed once per run
rather than once per use.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.geo import WKT_POINT_PATTERN
from placeweave.operators import pois as ops
from placeweave.plans.graphs import POI_TRIPLES_SQL, REVIEW_TRIPLES_SQL, TERM_TRIPLES_SQL
from placeweave.session import job_path
from placeweave.sources import ntriples as nt
from placeweave.vocabulary import DEFAULT

V = DEFAULT
# The box of the bounding-box report: a few blocks of a city centre.
BOX = {"lon_min": 16.372, "lon_max": 16.380, "lat_min": 48.200, "lat_max": 48.210}


def _triples(spark: SparkSession, folder: str, graph: str) -> DataFrame:
    return nt.triples_only(nt.scan_graph(spark, folder, graph))


def poi_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """One coordinate per POI of the base graph."""
    return ops.poi_coordinates(_triples(spark, folder, "poi_graph"), V)


def poi_category_edges(spark: SparkSession, folder: str) -> DataFrame:
    """POI-to-category-term links as id pairs."""
    return ops.poi_category_edges(_triples(spark, folder, "poi_graph"), V)


def term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every category term with the set of its names."""
    return ops.term_dictionary(_triples(spark, folder, "category_terms"), V)


def poi_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The set of category term ids of each located POI."""
    base = _triples(spark, folder, "poi_graph")
    return ops.poi_category_ids(ops.poi_coordinates(base, V), ops.poi_category_edges(base, V))


def poi_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category names of each located POI."""
    base = _triples(spark, folder, "poi_graph")
    return ops.poi_categories(
        ops.poi_coordinates(base, V), ops.poi_category_edges(base, V), term_dictionary(spark, folder)
    )


def review_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Review category set and rating of each reviewed POI."""
    return ops.review_profiles(_triples(spark, folder, "review_graph"), V)


def poi_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """The base POI table, without reviews."""
    base = _triples(spark, folder, "poi_graph")
    return ops.poi_assemble(ops.poi_coordinates(base, V), poi_categories(spark, folder))


def poi_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Base and review categories merged, with the rating, for POIs in both."""
    return ops.poi_enrich(poi_categories(spark, folder), review_profiles(spark, folder))


def poi_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates attached to the POIs that have reviews."""
    return ops.poi_lookup_join(poi_coordinates(spark, folder), poi_enrich(spark, folder))


def build_pois_table(spark: SparkSession, folder: str, path: str, enrich: str | bool = "auto") -> DataFrame:
    """Build the POI table from the raw graphs, write it to ``path``
    (replacing earlier output) and return it read back."""
    pois = ops.build_pois(
        _triples(spark, folder, "poi_graph"),
        _triples(spark, folder, "category_terms"),
        _triples(spark, folder, "review_graph"),
        enrich=enrich,
        vocabulary=V,
    )
    pois.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_pois(spark: SparkSession, folder: str) -> DataFrame:
    """The POI table, enriched with reviews when any review profile exists."""
    return build_pois_table(spark, folder, job_path(spark, folder, "build_pois"))


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the POI inputs: valid base triples, review category and rating
    triples, and POIs built."""
    base = nt.scan_graph(spark, folder, "poi_graph").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("n_triples").alias("k"), "n"
    )
    reviews = nt.scan_graph(spark, folder, "review_graph")
    review_counts = reviews.agg(
        F.count_if(F.col("predicate") == V.review_category).alias("n_review_categories"),
        F.count_if(F.col("predicate") == V.review_rating).alias("n_ratings"),
    ).select(F.inline(F.array(
        F.struct(F.lit("n_review_categories").alias("k"), F.col("n_review_categories").alias("n")),
        F.struct(F.lit("n_ratings").alias("k"), F.col("n_ratings").alias("n")),
    )))
    built = build_pois_table(spark, folder, job_path(spark, folder, "dataset_counts", "pois"))
    pois = built.agg(F.count(F.lit(1)).alias("n")).select(F.lit("n_pois").alias("k"), "n")
    parts = base.unionByName(review_counts).unionByName(pois)
    return parts.agg(
        *[F.sum(F.when(F.col("k") == k, F.col("n"))).cast("long").alias(k)
          for k in ["n_triples", "n_review_categories", "n_ratings", "n_pois"]]
    )


def bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """POIs of the built table inside the city-centre box, edges included."""
    return ops.bbox_filter(build_pois_table(spark, folder, job_path(spark, folder, "bbox_filter", "pois")), **BOX)


# Reference queries (DuckDB SQL over the graph views).


def _re(text: str) -> str:
    return re.escape(text).replace("'", "''")


_WKT = WKT_POINT_PATTERN.replace("'", "''")
_POI_ID = f"'^{_re(V.poi_prefix)}(\\d+)$'"
_GEOM_ID = f"'^{_re(V.poi_prefix)}(\\d+){_re(V.geometry_suffix)}$'"
_TERM_ID = f"'^{_re(V.term_prefix)}(\\d+)$'"

POI_COORDINATES_SQL = f"""
WITH pts AS (
    SELECT TRY_CAST(regexp_extract(subject, {_GEOM_ID}, 1) AS BIGINT) AS poi_id,
           TRY_CAST(regexp_extract(object, '{_WKT}', 1) AS DOUBLE) AS lon,
           TRY_CAST(regexp_extract(object, '{_WKT}', 2) AS DOUBLE) AS lat
    FROM ({POI_TRIPLES_SQL})
    WHERE lower(predicate) = '{V.wkt.lower()}' AND object_kind = 'literal'
      AND regexp_matches(subject, {_GEOM_ID}) AND regexp_matches(object, '{_WKT}'))
SELECT poi_id, lon, lat FROM (
    SELECT *, row_number() OVER (PARTITION BY poi_id ORDER BY lon, lat) AS rn
    FROM pts WHERE poi_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL)
WHERE rn = 1
"""

POI_CATEGORY_EDGES_SQL = f"""
SELECT TRY_CAST(regexp_extract(subject, {_POI_ID}, 1) AS BIGINT) AS poi_id,
       TRY_CAST(regexp_extract(object, {_TERM_ID}, 1) AS BIGINT) AS term_id
FROM ({POI_TRIPLES_SQL})
WHERE lower(predicate) = '{V.category.lower()}' AND object_kind = 'iri'
  AND regexp_matches(subject, {_POI_ID}) AND regexp_matches(object, {_TERM_ID})
  AND TRY_CAST(regexp_extract(subject, {_POI_ID}, 1) AS BIGINT) IS NOT NULL
  AND TRY_CAST(regexp_extract(object, {_TERM_ID}, 1) AS BIGINT) IS NOT NULL
"""

TERM_DICTIONARY_SQL = f"""
SELECT TRY_CAST(regexp_extract(subject, {_TERM_ID}, 1) AS BIGINT) AS term_id,
       list_sort(list_distinct(list(object))) AS names
FROM ({TERM_TRIPLES_SQL})
WHERE predicate = '{V.term_value}' AND object_kind = 'literal' AND regexp_matches(subject, {_TERM_ID})
GROUP BY 1 HAVING term_id IS NOT NULL
"""

POI_CATEGORY_IDS_SQL = f"""
SELECT poi_id, list_sort(list_distinct(list(term_id))) AS term_ids
FROM ({POI_CATEGORY_EDGES_SQL})
WHERE poi_id IN (SELECT poi_id FROM ({POI_COORDINATES_SQL}))
GROUP BY poi_id
"""

POI_CATEGORIES_SQL = f"""
SELECT e.poi_id, list_sort(list_distinct(flatten(list(d.names)))) AS categories
FROM ({POI_CATEGORY_EDGES_SQL}) e JOIN ({TERM_DICTIONARY_SQL}) d USING (term_id)
WHERE e.poi_id IN (SELECT poi_id FROM ({POI_COORDINATES_SQL}))
GROUP BY e.poi_id
"""

_DECIMAL = ops.DECIMAL_PATTERN.replace("'", "''")
REVIEW_PROFILES_SQL = f"""
SELECT poi_id, categories, review FROM (
    SELECT TRY_CAST(regexp_extract(subject, {_POI_ID}, 1) AS BIGINT) AS poi_id,
           list_sort(list_distinct(list(object) FILTER (WHERE predicate = '{V.review_category}'))) AS categories,
           max(TRY_CAST(trim(object) AS DOUBLE)) FILTER (
               WHERE predicate = '{V.review_rating}' AND regexp_matches(object, '{_DECIMAL}')) AS review
    FROM ({REVIEW_TRIPLES_SQL})
    WHERE object_kind = 'literal' AND predicate IN ('{V.review_category}', '{V.review_rating}')
      AND regexp_matches(subject, {_POI_ID})
    GROUP BY 1)
WHERE poi_id IS NOT NULL AND len(categories) > 0 AND review IS NOT NULL
"""

POI_ASSEMBLE_SQL = f"""
SELECT poi_id, lon, lat, categories, 0.0 AS review
FROM ({POI_COORDINATES_SQL}) JOIN ({POI_CATEGORIES_SQL}) USING (poi_id)
"""

POI_ENRICH_SQL = f"""
SELECT poi_id, list_sort(list_distinct(list_concat(c.categories, p.categories))) AS categories, p.review
FROM ({POI_CATEGORIES_SQL}) c JOIN ({REVIEW_PROFILES_SQL}) p USING (poi_id)
"""

BUILD_POIS_SQL = f"""
WITH enriched AS (
    SELECT poi_id, lon, lat, categories, review
    FROM ({POI_COORDINATES_SQL}) JOIN ({POI_ENRICH_SQL}) USING (poi_id)),
assembled AS ({POI_ASSEMBLE_SQL})
SELECT * FROM enriched WHERE EXISTS (SELECT 1 FROM ({REVIEW_PROFILES_SQL}))
UNION ALL
SELECT * FROM assembled WHERE NOT EXISTS (SELECT 1 FROM ({REVIEW_PROFILES_SQL}))
"""

DATASET_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({POI_TRIPLES_SQL})) AS n_triples,
       (SELECT count(*) FROM ({REVIEW_TRIPLES_SQL}) WHERE predicate = '{V.review_category}') AS n_review_categories,
       (SELECT count(*) FROM ({REVIEW_TRIPLES_SQL}) WHERE predicate = '{V.review_rating}') AS n_ratings,
       (SELECT count(*) FROM ({BUILD_POIS_SQL})) AS n_pois
"""

BBOX_FILTER_SQL = f"""
SELECT * FROM ({BUILD_POIS_SQL})
WHERE lon BETWEEN {BOX['lon_min']} AND {BOX['lon_max']} AND lat BETWEEN {BOX['lat_min']} AND {BOX['lat_max']}
"""

POI_LOOKUP_JOIN_SQL = f"""
SELECT poi_id, c.lon, c.lat, e.categories, e.review FROM ({POI_COORDINATES_SQL}) c JOIN ({POI_ENRICH_SQL}) e USING (poi_id)
"""
