"""From triples to POI tables: coordinates, category links and names, review
profiles, the assembled POI table and the OpenStreetMap amenity table.

Inputs are triples DataFrames with the columns ``subject, predicate, object,
object_kind, datatype, lang``.  Each operator is a filter on predicate and
subject shape followed by one aggregation or equi-join keyed on the POI id,
so joins between them share one partitioning by ``poi_id``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.geo import wkt_point
from placeweave.vocabulary import DEFAULT, Vocabulary

DECIMAL_PATTERN = r"^\s*[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?\s*$"


def select_predicates(triples: DataFrame, iris: Sequence[str], match: str = "ignore_case") -> DataFrame:
    """Triples whose predicate is one of ``iris``: ``exact``, ``ignore_case``
    (both sides lower-cased) or ``substring`` (the predicate contains one)."""
    iris = list(iris)
    p = F.col("predicate")
    if match == "exact":
        cond = p.isin(iris)
    elif match == "ignore_case":
        cond = F.lower(p).isin([i.lower() for i in iris])
    elif match == "substring":
        cond = F.lit(False)
        for iri in iris:
            cond = cond | p.contains(iri)
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return triples.filter(cond)


def id_in_iri(iri: Column, prefix: str, suffix: str = "") -> Column:
    """The digits between ``prefix`` and ``suffix`` as bigint, or NULL when
    the IRI has another shape or the id is not all digits."""
    pattern = "^" + re.escape(prefix) + r"(\d+)" + re.escape(suffix) + "$"
    return F.when(iri.rlike(pattern), F.regexp_extract(iri, pattern, 1).try_cast("long"))


def _coordinates(triples: DataFrame, wkt: str, prefix: str, suffix: str) -> DataFrame:
    geo = select_predicates(triples, [wkt], "ignore_case").filter(F.col("object_kind") == "literal")
    points = geo.select(
        id_in_iri(F.col("subject"), prefix, suffix).alias("poi_id"), wkt_point(F.col("object")).alias("pt")
    ).filter(F.col("poi_id").isNotNull() & F.col("pt").isNotNull())
    first = points.groupBy("poi_id").agg(F.min("pt").alias("pt"))
    return first.select("poi_id", F.col("pt.lon").alias("lon"), F.col("pt.lat").alias("lat"))


def poi_coordinates(triples: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(poi_id, lon, lat)``: one point per POI from its geometry triples;
    with several points the smallest by lon, then lat."""
    return _coordinates(triples, vocabulary.wkt, vocabulary.poi_prefix, vocabulary.geometry_suffix)


def osm_coordinates(triples: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(poi_id, lon, lat)`` for OSM nodes; ways, relations and non-point
    geometries drop out."""
    return _coordinates(triples, vocabulary.wkt, vocabulary.osm_node_prefix, vocabulary.osm_geometry_suffix)


def poi_category_edges(triples: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(poi_id, term_id)``, one row per category triple (repeats kept)."""
    links = select_predicates(triples, [vocabulary.category], "ignore_case").filter(F.col("object_kind") == "iri")
    return links.select(
        id_in_iri(F.col("subject"), vocabulary.poi_prefix).alias("poi_id"),
        id_in_iri(F.col("object"), vocabulary.term_prefix).alias("term_id"),
    ).filter(F.col("poi_id").isNotNull() & F.col("term_id").isNotNull())


def term_dictionary(triples: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(term_id, names)``: distinct lexical forms of each term's names,
    sorted by code point; language tags and datatypes are ignored."""
    values = select_predicates(triples, [vocabulary.term_value], "exact").filter(F.col("object_kind") == "literal")
    ids = values.select(id_in_iri(F.col("subject"), vocabulary.term_prefix).alias("term_id"), "object")
    return ids.filter(F.col("term_id").isNotNull()).groupBy("term_id").agg(
        F.array_sort(F.collect_set("object")).alias("names")
    )


def poi_category_ids(coords: DataFrame, edges: DataFrame) -> DataFrame:
    """``(poi_id, term_ids)`` for located POIs; unknown terms included,
    repeated edges once."""
    located = edges.join(coords.select("poi_id"), "poi_id", "left_semi")
    return located.groupBy("poi_id").agg(F.array_sort(F.collect_set("term_id")).alias("term_ids"))


def poi_categories(coords: DataFrame, edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(poi_id, categories)``: the union of the names of each located POI's
    known terms, distinct and sorted by code point."""
    located = edges.join(coords.select("poi_id"), "poi_id", "left_semi").distinct()
    named = located.join(dictionary, "term_id").select("poi_id", F.explode("names").alias("name"))
    return named.groupBy("poi_id").agg(F.array_sort(F.collect_set("name")).alias("categories"))


def review_profiles(triples: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(poi_id, categories, review)`` for POIs with at least one review
    category and one numeric rating; the review is the largest rating.

    One aggregation per POI computes both parts, so there is no second
    grouping and no join."""
    wanted = select_predicates(triples, [vocabulary.review_category, vocabulary.review_rating], "exact").filter(
        F.col("object_kind") == "literal"
    )
    keyed = wanted.select(
        id_in_iri(F.col("subject"), vocabulary.poi_prefix).alias("poi_id"), "predicate", "object"
    ).filter(F.col("poi_id").isNotNull())
    is_cat = F.col("predicate") == vocabulary.review_category
    rating = F.when(
        (F.col("predicate") == vocabulary.review_rating) & F.col("object").rlike(DECIMAL_PATTERN),
        F.trim(F.col("object")).try_cast("double"),
    )
    profiles = keyed.groupBy("poi_id").agg(
        F.array_sort(F.collect_set(F.when(is_cat, F.col("object")))).alias("categories"),
        F.max(rating).alias("review"),
    )
    return profiles.filter((F.size("categories") > 0) & F.col("review").isNotNull())


def poi_assemble(coords: DataFrame, categories: DataFrame) -> DataFrame:
    """Base POI table ``(poi_id, lon, lat, categories, review = 0.0)``."""
    return coords.join(categories, "poi_id").select(
        "poi_id", "lon", "lat", "categories", F.lit(0.0).alias("review")
    )


def poi_enrich(categories: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(poi_id, categories, review)`` for POIs in both sources; categories
    are the sorted union of both sets."""
    return categories.join(profiles.withColumnRenamed("categories", "review_categories"), "poi_id").select(
        "poi_id",
        F.array_sort(F.array_union("categories", "review_categories")).alias("categories"),
        "review",
    )


def poi_lookup_join(coords: DataFrame, enriched: DataFrame, broadcast_max_rows: int | None = None) -> DataFrame:
    """Attach coordinates to POI records: ``(poi_id, lon, lat, categories,
    review)`` for ids present in both.

    With ``broadcast_max_rows`` the smaller side is broadcast when a count
    proves it holds at most that many rows (a map-side join with no
    shuffle of the large side); otherwise Spark's size-checked planning
    decides, falling back to a shuffle join.
    """
    if broadcast_max_rows is not None and enriched.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows:
        enriched = F.broadcast(enriched)
    return coords.join(enriched, "poi_id").select("poi_id", "lon", "lat", "categories", "review")


def build_pois(
    base: DataFrame,
    terms: DataFrame,
    reviews: DataFrame | None = None,
    enrich: str | bool = "auto",
    vocabulary: Vocabulary = DEFAULT,
) -> DataFrame:
    """The POI table ``(poi_id, lon, lat, categories, review)``.

    ``base`` holds geometry and category triples, ``terms`` the category
    dictionary triples and ``reviews`` the review graph.  With
    ``enrich='auto'`` the enriched table is built when at least one review
    profile exists (then POIs without a profile drop out), else the base
    table; ``True`` and ``False`` force a branch.
    """
    coords = poi_coordinates(base, vocabulary)
    edges = poi_category_edges(base, vocabulary)
    dictionary = term_dictionary(terms, vocabulary)
    categories = poi_categories(coords, edges, dictionary)
    profiles = review_profiles(reviews, vocabulary) if reviews is not None else None
    if enrich == "auto":
        use_reviews = profiles is not None and not profiles.isEmpty()
    else:
        use_reviews = bool(enrich)
        if use_reviews and profiles is None:
            raise ValueError("enrich=True needs the review graph")
    if not use_reviews:
        return poi_assemble(coords, categories)
    return poi_lookup_join(coords, poi_enrich(categories, profiles))


def osm_amenities(triples: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(poi_id, amenity)``: amenity tags of OSM nodes, lexical form as is."""
    tags = select_predicates(triples, [vocabulary.osm_amenity], "substring").filter(F.col("object_kind") == "literal")
    return tags.select(
        id_in_iri(F.col("subject"), vocabulary.osm_node_prefix).alias("poi_id"), F.col("object").alias("amenity")
    ).filter(F.col("poi_id").isNotNull())


def osm_pois(coords: DataFrame, amenities: DataFrame) -> DataFrame:
    """``(poi_id, lon, lat, amenity)``, one row per tag of a located node."""
    return amenities.join(coords, "poi_id").select("poi_id", "lon", "lat", "amenity")


def bbox_filter(
    df: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Rows inside the box, all four bounds inclusive."""
    return df.filter(F.col(lon).between(lon_min, lon_max) & F.col(lat).between(lat_min, lat_max))
