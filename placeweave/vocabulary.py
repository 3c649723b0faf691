"""The RDF vocabulary the jobs read and write.

Every IRI is a field of :class:`Vocabulary`, so a deployment with other
namespaces passes its own instance.  The defaults describe the graphs this
library is usually run on.
"""

from __future__ import annotations

from dataclasses import dataclass

XSD = "http://www.w3.org/2001/XMLSchema#"
GEO = "http://www.opengis.net/ont/geosparql#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


@dataclass(frozen=True)
class Vocabulary:
    # Base POI graph: subjects, the WKT predicate, category links and names.
    poi_prefix: str = "http://data.poi.example/id/poi/"
    term_prefix: str = "http://data.poi.example/id/term/"
    wkt: str = GEO + "asWKT"
    category: str = "http://data.poi.example/def#category"
    term_value: str = "http://data.poi.example/def#termValue"
    # Sub-resources of a POI that belong to its extract.
    poi_parts: tuple[str, ...] = ("address", "phone", "geometry", "name", "accuracy_info", "brandname")
    geometry_suffix: str = "/geometry"
    # Review graph.
    review_category: str = "http://data.poi.example/review#hasCategory"
    review_rating: str = "http://data.poi.example/review#hasRating"
    # OpenStreetMap graph.
    osm_node_prefix: str = "http://osm.example/node/"
    osm_geometry_suffix: str = "/geom"
    osm_amenity: str = "http://osm.example/wiki/Key:amenity"
    # Visit graph.
    visit_prefix: str = "http://data.mobility.example/visit/"
    visit_lat: str = "http://data.mobility.example/def#lat"
    visit_lon: str = "http://data.mobility.example/def#lon"
    visit_start: str = "http://data.mobility.example/def#start"
    visit_end: str = "http://data.mobility.example/def#end"
    # Clustering export.
    export_poi_prefix: str = "http://clustering.poi.example/poi/"
    export_categories: str = "http://clustering.poi.example/hasCategories"
    export_coordinate: str = "http://clustering.poi.example/hasCoordinate/"


DEFAULT = Vocabulary()
