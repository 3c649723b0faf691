"""Graph-level operators: merging graphs, removing repeats and cutting
self-contained extracts of requested POIs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.pois import select_predicates
from placeweave.sources.ntriples import TRIPLE_COLUMNS
from placeweave.vocabulary import DEFAULT, Vocabulary


def dedupe_triples(triples: DataFrame) -> DataFrame:
    """Distinct triples over all six columns (NULLs compare equal).  Repeats
    collapse map-side before the shuffle, so a hot repeated triple costs one
    row per task."""
    return triples.select(*TRIPLE_COLUMNS).distinct()


def merge_graphs(base: DataFrame, reviews: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """Bag union of every base triple and the review graph's category and
    rating triples (predicates matched exactly)."""
    wanted = select_predicates(reviews, [vocabulary.review_category, vocabulary.review_rating], "exact")
    return base.select(*TRIPLE_COLUMNS).unionByName(wanted.select(*TRIPLE_COLUMNS))


def poi_subgraph(triples: DataFrame, ids: DataFrame, vocabulary: Vocabulary = DEFAULT, id_col: str = "poi_id") -> DataFrame:
    """Triples about requested POIs: subject ``{poi_prefix}{id}`` or that IRI
    followed by one of the POI's sub-resources.  Subjects match exactly, ids
    asked twice count once and repeated triples stay.

    Each triple's subject is reduced to the id text it names, and one
    semi-join on that text replaces one lookup per sub-resource.
    """
    parts = "|".join(re.escape(p) for p in vocabulary.poi_parts)
    pattern = "^" + re.escape(vocabulary.poi_prefix) + r"([^/]+)(?:/(?:" + parts + "))?$"
    named = triples.withColumn(
        "_id", F.when(F.col("subject").rlike(pattern), F.regexp_extract("subject", pattern, 1))
    ).filter(F.col("_id").isNotNull())
    wanted = ids.select(F.col(id_col).cast("string").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    return named.join(wanted, "_id", "left_semi").drop("_id")


def category_subgraph(
    subgraph: DataFrame, candidates: DataFrame, vocabulary: Vocabulary = DEFAULT
) -> DataFrame:
    """One hop out: distinct ``candidates`` triples whose subject is a
    category term that ``subgraph`` links to."""
    used = (
        select_predicates(subgraph, [vocabulary.category], "ignore_case")
        .filter(F.col("object_kind") == "iri")
        .select(F.col("object").alias("subject"))
        .distinct()
    )
    return candidates.select(*TRIPLE_COLUMNS).join(used, "subject", "left_semi").distinct()


def extract_pois(
    triples: DataFrame, candidates: DataFrame, ids: DataFrame, vocabulary: Vocabulary = DEFAULT
) -> DataFrame:
    """Self-contained extract: the requested POIs' triples (repeats kept)
    plus the distinct triples describing the category terms they use."""
    own = poi_subgraph(triples, ids, vocabulary)
    terms = category_subgraph(own, candidates, vocabulary)
    return own.select(*TRIPLE_COLUMNS).unionByName(terms)
