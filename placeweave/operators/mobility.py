"""Stay points from user visits, and a verdict on each as a business site.

A visit is one stay of a user at a place with a start and an end.  Visit
pairs link a visit to a later visit of the same user at a different place
nearby; directed place pairs that users moved between at least twice,
pooled over all users, are stay points.  Each stay point is then matched to
saved clusters with POIs around it and judged by the competitors there.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.geo import VISIT_EARTH_RADIUS_M, cell, haversine_m
from placeweave.operators.clusters import matches_category
from placeweave.operators.place_pairs import place_pair_counts
from placeweave.operators.pois import select_predicates
from placeweave.operators.spatial import radius_join
from placeweave.vocabulary import DEFAULT, Vocabulary
from placeweave.worktables import WorkTables

NUMBER_PATTERN = r"^[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?$"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?$"
STAY_KEY = ["lat1", "lon1", "lat2", "lon2"]


def parse_double(text: Column) -> Column:
    """A decimal or exponent-form number as double, else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_utc_datetime(text: Column) -> Column:
    """``YYYY-MM-DDThh:mm:ss[.fff]`` read as UTC (whatever the session time
    zone), else NULL; impossible dates are NULL too."""
    return F.when(text.rlike(DATETIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def visits_from_triples(triples: DataFrame, vocabulary: Vocabulary = DEFAULT) -> DataFrame:
    """``(visit_id, user_key, lat, lon, start_ts, end_ts)``, one row per visit.

    A visit subject is ``{visit_prefix}{user_key}/{n}``.  A visit is kept
    only if each of its four fields has exactly one distinct value and all
    of them parse; identical triples count once.  ``min == max`` per field
    tests "exactly one distinct value" with aggregates that combine
    map-side, so resent lines cost nothing extra.
    """
    pattern = "^" + re.escape(vocabulary.visit_prefix) + r"([^/]+)/([^/]+)$"
    fields = {
        "lat": vocabulary.visit_lat,
        "lon": vocabulary.visit_lon,
        "start": vocabulary.visit_start,
        "end": vocabulary.visit_end,
    }
    rows = select_predicates(triples, list(fields.values()), "exact").filter(F.col("subject").rlike(pattern))
    aggs = []
    for name, iri in fields.items():
        value = F.when(F.col("predicate") == iri, F.col("object"))
        aggs += [F.min(value).alias(f"{name}_lo"), F.max(value).alias(f"{name}_hi")]
    grouped = rows.groupBy(F.col("subject").alias("visit_id")).agg(*aggs)

    def single(name: str) -> Column:
        return F.when(F.col(f"{name}_lo") == F.col(f"{name}_hi"), F.col(f"{name}_lo"))

    visits = grouped.select(
        "visit_id",
        F.regexp_extract("visit_id", pattern, 1).alias("user_key"),
        parse_double(single("lat")).alias("lat"),
        parse_double(single("lon")).alias("lon"),
        parse_utc_datetime(single("start")).alias("start_ts"),
        parse_utc_datetime(single("end")).alias("end_ts"),
    )
    return visits.dropna(subset=["lat", "lon", "start_ts", "end_ts"])


def dwell_minutes(start_ts: Column, end_ts: Column) -> Column:
    """Whole epoch seconds of the end minus the start, over 60."""
    return (F.unix_seconds(end_ts) - F.unix_seconds(start_ts)).cast("double") / F.lit(60.0)


def dwell_filter(visits: DataFrame, min_minutes: float = 5.0) -> DataFrame:
    """Visits with a dwell strictly longer than ``min_minutes``, plus
    ``dwell_min``."""
    out = visits.withColumn("dwell_min", dwell_minutes(F.col("start_ts"), F.col("end_ts")))
    return out.filter(F.col("dwell_min") > F.lit(float(min_minutes)))


def _pair_conditions(d: DataFrame, max_m: float) -> DataFrame:
    return d.filter(
        (F.col("lat1") != F.col("lat2"))
        & (F.col("end1") < F.col("start2"))
        & (F.col("distance_m") <= F.lit(float(max_m)))
    )


def cross_visit_pairs(
    first: DataFrame, second: DataFrame, max_m: float = 1500.0, earth_radius_m: float = VISIT_EARTH_RADIUS_M
) -> DataFrame:
    """Visit pairs with the earlier visit ``a`` from ``first`` and the later
    visit ``b`` from ``second``, under the rules of :func:`visit_pairs`."""
    a = first.select(
        F.col("visit_id").alias("visit_id1"),
        "user_key",
        F.col("lat").alias("lat1"),
        F.col("lon").alias("lon1"),
        F.col("end_ts").alias("end1"),
    )
    b = second.select(
        F.col("visit_id").alias("visit_id2"),
        "user_key",
        F.col("lat").alias("lat2"),
        F.col("lon").alias("lon2"),
        F.col("start_ts").alias("start2"),
    )
    near = radius_join(
        a,
        b,
        max_m,
        site_keys=["visit_id1", "lat1", "lon1", "end1"],
        site_lat="lat1",
        site_lon="lon1",
        poi_lat="lat2",
        poi_lon="lon2",
        earth_radius_m=earth_radius_m,
        inclusive=True,
        match_on=["user_key"],
    )
    return _pair_conditions(near, max_m).select(
        "visit_id1", "visit_id2", "user_key", "lat1", "lon1", "lat2", "lon2", "distance_m"
    )


def visit_pairs(
    visits: DataFrame, max_m: float = 1500.0, earth_radius_m: float = VISIT_EARTH_RADIUS_M
) -> DataFrame:
    """Every ordered pair of a user's visits ``a, b`` at different latitudes
    where ``a`` ends strictly before ``b`` starts and the places lie at most
    ``max_m`` metres apart.

    The pairs are found by a grid join on (user, cell): a visit only meets
    the same user's visits a few cells away, so a user with a long history
    is split across cells and tasks instead of being paired all-to-all.
    """
    return cross_visit_pairs(visits, visits, max_m, earth_radius_m)


def next_visits(visits: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Each visit with the same user's next visit (``next`` struct, NULL for
    the last), in order of start, end, lat, lon and id.

    The order is cut into day buckets: ``lead`` runs inside a (user, day)
    window, and the last visit of a day takes the first visit of the user's
    next non-empty day from a table with one row per (user, day).  No
    window ever spans a user's whole history.
    """
    order = ["start_ts", "end_ts", "lat", "lon", "visit_id"]
    day = bucket if bucket is not None else F.to_date("start_ts")
    v = visits.withColumn("_day", day)
    record = F.struct(*[F.col(c) for c in order])
    inside = Window.partitionBy("user_key", "_day").orderBy(*order)
    v = v.withColumn("_next", F.lead(record).over(inside))
    firsts = v.groupBy("user_key", "_day").agg(F.min(record).alias("_first"))
    firsts = firsts.withColumn(
        "_next_day_first", F.lead("_first").over(Window.partitionBy("user_key").orderBy("_day"))
    ).select("user_key", "_day", "_next_day_first")
    joined = v.join(firsts, ["user_key", "_day"])
    return joined.withColumn("next", F.coalesce("_next", "_next_day_first")).drop(
        "_day", "_next", "_next_day_first"
    )


def visit_pairs_consecutive(
    visits: DataFrame, max_m: float = 1500.0, earth_radius_m: float = VISIT_EARTH_RADIUS_M
) -> DataFrame:
    """Each visit paired only with the same user's next visit, kept under the
    rules of :func:`visit_pairs`; at most one row per first visit."""
    n = next_visits(visits).filter(F.col("next").isNotNull())
    d = n.select(
        F.col("visit_id").alias("visit_id1"),
        F.col("next.visit_id").alias("visit_id2"),
        "user_key",
        F.col("lat").alias("lat1"),
        F.col("lon").alias("lon1"),
        F.col("next.lat").alias("lat2"),
        F.col("next.lon").alias("lon2"),
        F.col("end_ts").alias("end1"),
        F.col("next.start_ts").alias("start2"),
    ).withColumn("distance_m", haversine_m(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"), earth_radius_m))
    return _pair_conditions(d, max_m).select(
        "visit_id1", "visit_id2", "user_key", "lat1", "lon1", "lat2", "lon2", "distance_m"
    )


def visit_pair_counts(
    visits: DataFrame,
    max_m: float = 1500.0,
    earth_radius_m: float = VISIT_EARTH_RADIUS_M,
    min_count: int = 1,
    most: int | None = None,
) -> DataFrame:
    """The pairs of :func:`visit_pairs` counted per directed place pair,
    ``(lat1, lon1, lat2, lon2, n_pairs)``, without listing them; place pairs
    with fewer than ``min_count`` are left out.  ``most`` is for a ranking of that
    length: it leaves out most place pairs that do not reach it."""
    return place_pair_counts(visits, visits, max_m, earth_radius_m, min_count, most)


def stay_points(pairs: DataFrame, min_count: int = 2) -> DataFrame:
    """Directed place pairs with at least ``min_count`` visit pairs over all
    users, with their midpoint.  ``pairs`` lists visit pairs or, with a column
    ``n_pairs``, has them counted (see :func:`visit_pair_counts`)."""
    counted = pairs if "n_pairs" in pairs.columns else pairs.groupBy(*STAY_KEY).agg(F.count(F.lit(1)).alias("n_pairs"))
    return counted.filter(F.col("n_pairs") >= min_count).select(
        *STAY_KEY,
        "n_pairs",
        ((F.col("lat1") + F.col("lat2")) / 2).alias("lat"),
        ((F.col("lon1") + F.col("lon2")) / 2).alias("lon"),
    )


def stay_point_counts(
    visits: DataFrame,
    min_count: int = 2,
    max_m: float = 1500.0,
    earth_radius_m: float = VISIT_EARTH_RADIUS_M,
) -> DataFrame:
    """Stay points straight from visits: the result of
    ``stay_points(visit_pairs(visits))``, for visit histories of any length."""
    return stay_points(visit_pair_counts(visits, max_m, earth_radius_m, min_count), min_count)


def top_stay_points(points: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stay points with most pairs (ties by coordinates), numbered.
    ``limit`` after ``orderBy`` runs as a per-task top-k and one merge."""
    order = [F.desc("n_pairs"), *[F.col(c) for c in STAY_KEY]]
    top = points.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", *STAY_KEY, "n_pairs", "lat", "lon"
    )


def rounded_centres(points: DataFrame) -> DataFrame:
    """Stay points with their centre rounded half-up to 3 decimals (on the
    shortest decimal form of the double): ``r_lat``, ``r_lon``."""

    def rounded(name: str) -> Column:
        # Only values next to a half need their decimal form, which is slow to make.
        scaled = F.col(name) * 1000
        clear = (F.abs(scaled) < 1e9) & (F.abs(F.abs(scaled - F.rint(scaled)) - 0.5) > 1e-5)
        return F.when(clear, F.rint(scaled) / 1000 + F.lit(0.0)).otherwise(F.round(name, 3))

    return points.withColumn("r_lat", rounded("lat")).withColumn("r_lon", rounded("lon"))


def centre_clusters(centres: DataFrame, clustered: DataFrame, half_width: float = 0.05) -> DataFrame:
    """``(r_lat, r_lon, cluster_id)`` for distinct rounded centres and the
    clusters with a POI in the box ``r_lat - w <= latitude < r_lat + w``,
    ``r_lon - w < longitude < r_lon + w``.

    Both sides shrink before the join: centres to distinct rounded points
    (many stay points share one), POIs to distinct (cluster, position).  The
    box test is an equi-join on grid cells of the box's size followed by the
    exact comparison.
    """
    w = float(half_width)
    size = 2 * w
    sp = centres.select("r_lat", "r_lon").distinct()
    sp = sp.withColumn(
        "_lat_cell", F.explode(F.sequence(cell(F.col("r_lat") - F.lit(w), size), cell(F.col("r_lat") + F.lit(w), size)))
    ).withColumn(
        "_lon_cell", F.explode(F.sequence(cell(F.col("r_lon") - F.lit(w), size), cell(F.col("r_lon") + F.lit(w), size)))
    )
    places = (
        clustered.select("cluster_id", F.col("coordinate.latitude").alias("p_lat"), F.col("coordinate.longitude").alias("p_lon"))
        .distinct()
        .withColumn("_lat_cell", cell(F.col("p_lat"), size))
        .withColumn("_lon_cell", cell(F.col("p_lon"), size))
    )
    inside = (
        (F.col("p_lat") >= F.col("r_lat") - F.lit(w))
        & (F.col("p_lat") < F.col("r_lat") + F.lit(w))
        & (F.col("p_lon") > F.col("r_lon") - F.lit(w))
        & (F.col("p_lon") < F.col("r_lon") + F.lit(w))
    )
    return sp.join(places, ["_lat_cell", "_lon_cell"]).filter(inside).select("r_lat", "r_lon", "cluster_id").distinct()


def stay_point_clusters(
    points: DataFrame,
    clustered: DataFrame,
    half_width: float = 0.05,
    keys: Sequence[str] = tuple(STAY_KEY),
) -> DataFrame:
    """``(*keys, r_lat, r_lon, cluster_id)`` for every stay point and every
    cluster with a POI in the box around its rounded centre (see
    :func:`centre_clusters`)."""
    keys = list(keys)
    centres = rounded_centres(points).select(*keys, "r_lat", "r_lon")
    # Stored, the few rounded centres have a known size, and the join need not shuffle the stay points.
    matched = WorkTables(points.sparkSession).store("matched", centre_clusters(centres, clustered, half_width))
    return centres.join(matched, ["r_lat", "r_lon"]).select(*keys, "r_lat", "r_lon", "cluster_id")


def site_verdicts(
    points: DataFrame,
    clustered: DataFrame,
    pattern: str,
    min_rating: float = 3.0,
    half_width: float = 0.05,
    keys: Sequence[str] = tuple(STAY_KEY),
    categories: Column | None = None,
) -> DataFrame:
    """One verdict per stay point: ``no_data`` without a matched cluster,
    ``bad`` if a competitor (a POI of a matched cluster whose category matches
    ``pattern``) is rated strictly above ``min_rating``, else ``good``; with
    ``n_clusters`` and ``n_competitors``.

    Competitors are summarised per cluster (count, best rating) and matches
    per distinct rounded centre, so the per-stay-point step is one join on
    the centre.
    """
    keys = list(keys)
    cats = categories if categories is not None else F.col("categories.categories")
    rivals = clustered.filter(F.coalesce(matches_category(cats, pattern), F.lit(False)))
    per_cluster = rivals.groupBy("cluster_id").agg(
        F.count_distinct("poi_id").alias("_n"), F.max("review").alias("_best")
    )
    centres = rounded_centres(points)
    matched = centre_clusters(centres.select("r_lat", "r_lon"), clustered, half_width)
    per_centre = (
        matched.join(per_cluster, "cluster_id", "left")
        .groupBy("r_lat", "r_lon")
        .agg(
            F.count(F.lit(1)).alias("n_clusters"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_competitors"),
            F.max("_best").alias("_best"),
        )
    )
    # Stored, the few rounded centres have a known size, and the join need not shuffle the stay points.
    per_centre = WorkTables(points.sparkSession).store("per_centre", per_centre)
    out = centres.join(per_centre, ["r_lat", "r_lon"], "left")
    n_clusters = F.coalesce(F.col("n_clusters"), F.lit(0)).cast("long")
    verdict = (
        F.when(n_clusters == 0, F.lit("no_data"))
        .when(F.col("_best") > F.lit(float(min_rating)), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    return out.select(
        *[c for c in points.columns],
        n_clusters.alias("n_clusters"),
        F.coalesce(F.col("n_competitors"), F.lit(0)).cast("long").alias("n_competitors"),
        verdict.alias("verdict"),
    )
