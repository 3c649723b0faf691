"""Visits, visit pairs and stay points."""

import datetime as dt
import random

from pyspark.sql import functions as F

from placeweave.operators import mobility as mob
from placeweave.vocabulary import DEFAULT as V

A = (48.20, 16.37)
B = (48.21, 16.38)
C = (48.23, 16.37)
VISIT_SCHEMA = "visit_id string, user_key string, lat double, lon double, start_ts timestamp, end_ts timestamp"


def at(hh, mm):
    return dt.datetime(2024, 1, 1, hh, mm, tzinfo=dt.timezone.utc)


def visits_df(spark, rows):
    out = []
    for user, place, start, end in rows:
        out.append((f"{user}/{len(out)}", user, place[0], place[1], start, end))
    return spark.createDataFrame(out, VISIT_SCHEMA)


def test_stay_point_example(spark):
    rows = [
        ("u1", A, at(10, 0), at(10, 10)), ("u1", B, at(11, 0), at(11, 10)),
        ("u2", A, at(10, 0), at(10, 10)), ("u2", B, at(11, 0), at(11, 10)),
        ("u3", A, at(10, 0), at(10, 5)), ("u3", B, at(11, 0), at(11, 10)),   # exactly 5 minutes: dropped
        ("u4", A, at(10, 0), at(10, 10)), ("u4", B, at(10, 10), at(10, 20)),  # touching: no pair
        ("u5", A, at(10, 0), at(10, 10)), ("u5", C, at(11, 0), at(11, 10)),   # too far
        ("u6", B, at(10, 0), at(10, 10)), ("u6", A, at(11, 0), at(11, 10)),   # reverse, count 1
    ]
    pairs = mob.visit_pairs(mob.dwell_filter(visits_df(spark, rows)))
    distances = {round(r.distance_m, 3) for r in pairs.collect()}
    assert 1336.651 in distances
    points = mob.stay_points(pairs).collect()
    assert [(r.lat1, r.lon1, r.lat2, r.lon2, r.n_pairs) for r in points] == [(*A, *B, 2)]
    assert (round(points[0].lat, 6), round(points[0].lon, 6)) == (48.205, 16.375)


def brute_pairs(rows, max_m=1500.0):
    import math

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6372800.0 * math.asin(min(1.0, math.sqrt(h)))

    out = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[2] != b[2] and a[5] < b[4] and hav((a[2], a[3]), (b[2], b[3])) <= max_m:
                out.add((a[0], b[0]))
    return out


def random_visits(seed, n=300):
    rng = random.Random(seed)
    places = [(48.2 + rng.uniform(-0.02, 0.02), 16.37 + rng.uniform(-0.02, 0.02)) for _ in range(12)]
    rows = []
    for i in range(n):
        user = f"u{rng.randrange(4)}"
        lat, lon = rng.choice(places)
        start = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        end = start + dt.timedelta(minutes=rng.randrange(-5, 90))
        rows.append((f"v{i}", user, lat, lon, start, end))
    return rows


def test_visit_pairs_equal_brute_force(spark):
    rows = random_visits(7)
    df = spark.createDataFrame(rows, VISIT_SCHEMA)
    got = {(r.visit_id1, r.visit_id2) for r in mob.visit_pairs(df).collect()}
    assert got == brute_pairs(rows)


def test_consecutive_pairs_cross_day_boundaries(spark):
    rows = random_visits(11, 200)
    df = spark.createDataFrame(rows, VISIT_SCHEMA)
    ordered = {}
    for r in sorted(rows, key=lambda r: (r[1], r[4], r[5], r[2], r[3], r[0])):
        ordered.setdefault(r[1], []).append(r)
    expected = set()
    for seq in ordered.values():
        for a, b in zip(seq, seq[1:]):
            if (a[0], b[0]) in brute_pairs([a, b]):
                expected.add((a[0], b[0]))
    got = {(r.visit_id1, r.visit_id2) for r in mob.visit_pairs_consecutive(df).collect()}
    assert got == expected


def test_visits_from_triples_rules(spark):
    p = V.visit_prefix
    f = V.visit_lat.removesuffix("lat")
    xsd = "http://www.w3.org/2001/XMLSchema#"

    def visit(key, lat="48.2", lon="16.3", start="2026-04-01T10:00:00", end="2026-04-01T10:30:00"):
        return [
            (p + key, f + "lat", lat, "literal", xsd + "double", None),
            (p + key, f + "lon", lon, "literal", xsd + "double", None),
            (p + key, f + "start", start, "literal", xsd + "dateTime", None),
            (p + key, f + "end", end, "literal", xsd + "dateTime", None),
        ]

    rows = (
        visit("idA/1")
        + visit("idA/1")  # resent: identical lines count once
        + visit("idA/2", lat="4.82E1", start="2026-04-01T10:00:00.250")
        + visit("idA/3", end="2026-02-30T10:00:00")  # impossible date
        + visit("idA/4")[:3]  # incomplete
        + visit("idA/5")
        + [(p + "idA/5", f + "lat", "48.3", "literal", None, None)]  # second, different latitude
    )
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string, object_kind string, datatype string, lang string")
    got = {r.visit_id.rsplit("/", 1)[1]: r for r in mob.visits_from_triples(triples).collect()}
    assert sorted(got) == ["1", "2"]
    assert got["2"].lat == 48.2 and got["2"].user_key == "idA"
    fraction = mob.visits_from_triples(triples).filter(F.col("visit_id").endswith("/2")).select(
        F.unix_micros("start_ts")
    ).first()[0]
    assert fraction % 1_000_000 == 250_000


def test_dwell_is_strictly_longer(spark):
    rows = [("u", A, at(10, 0), at(10, 5)), ("u", A, at(10, 0), at(10, 6)), ("u", A, at(10, 0), at(9, 0))]
    kept = mob.dwell_filter(visits_df(spark, rows)).collect()
    assert [r.dwell_min for r in kept] == [6.0]


def test_top_stay_points_order(spark):
    pts = spark.createDataFrame(
        [(1.0, 1.0, 2.0, 2.0, 5), (0.0, 1.0, 2.0, 2.0, 5), (3.0, 3.0, 4.0, 4.0, 9)],
        "lat1 double, lon1 double, lat2 double, lon2 double, n_pairs long",
    ).withColumn("lat", F.lit(0.0)).withColumn("lon", F.lit(0.0))
    got = [(r.position, r.lat1) for r in mob.top_stay_points(pts, 2).collect()]
    assert got == [(1, 3.0), (2, 0.0)]


def test_stay_point_box_and_verdict(spark):
    points = spark.createDataFrame(
        [(48.2, 16.3, 48.2111, 16.3111, 2, 48.20555, 16.30555), (10.0, 10.0, 10.1, 10.1, 3, 10.05, 10.05)],
        "lat1 double, lon1 double, lat2 double, lon2 double, n_pairs long, lat double, lon double",
    )
    # Rounded half-up: 48.206, 16.306.  Box: lat in [48.156, 48.256), lon in (16.256, 16.356).
    clustered = spark.createDataFrame(
        [
            (1, 1, (16.30, 48.16), (["Indian Resturant"],), 4.0),
            (2, 2, (16.256, 48.2), (["Indian Resturant"],), 5.0),  # on the open longitude edge
            (3, 3, (16.30, 48.20), (["Cafe"],), 5.0),
        ],
        "poi_id long, cluster_id int, coordinate struct<longitude:double,latitude:double>, "
        "categories struct<categories:array<string>>, review double",
    )
    matches = mob.stay_point_clusters(points, clustered)
    assert sorted((r.cluster_id, r.r_lat, r.r_lon) for r in matches.collect()) == [(1, 48.206, 16.306), (3, 48.206, 16.306)]
    verdicts = {r.lat1: (r.n_clusters, r.n_competitors, r.verdict) for r in mob.site_verdicts(points, clustered, "Indian Resturant").collect()}
    assert verdicts == {48.2: (2, 1, "bad"), 10.0: (0, 0, "no_data")}


def test_stay_point_counts_without_pairs_equal_pair_counts(spark):
    rows = random_visits(5, 400)
    # Repeat some exact start and end times to exercise ties.
    rows += [(f"t{i}", "u0", r[2], r[3], r[5], r[5]) for i, r in enumerate(rows[:20])]
    df = spark.createDataFrame(rows, VISIT_SCHEMA)
    want = sorted(tuple(r) for r in mob.stay_points(mob.visit_pairs(df), min_count=1).collect())
    got = sorted(tuple(r) for r in mob.stay_point_counts(df, min_count=1).collect())
    assert got == want


def test_long_histories_are_counted_without_listing_visit_pairs(spark):
    # One user alternates between two places 150,000 times: 1.1e10 visit pairs each way.
    n = 150_000
    start = F.timestamp_seconds(F.col("id") * 1000)
    place = lambda a, b: F.when(F.col("id") % 2 == 0, a).otherwise(b)
    visits = spark.range(2 * n).select(
        F.concat(F.lit("u/"), "id").alias("visit_id"), F.lit("u").alias("user_key"),
        place(A[0], B[0]).alias("lat"), place(A[1], B[1]).alias("lon"),
        start.alias("start_ts"), F.timestamp_seconds(F.col("id") * 1000 + 600).alias("end_ts"),
    )
    points = mob.stay_points(mob.visit_pair_counts(visits)).collect()
    assert {(r.lat1, r.lat2, r.n_pairs) for r in points} == {(A[0], B[0], n * (n + 1) // 2), (B[0], A[0], n * (n - 1) // 2)}


def test_stay_points_meet_their_centres_without_a_shuffle(spark):
    k = F.col("id")
    points = spark.range(1_000_000).select(
        *((k % 1000 / 1e4 + start).alias(c) for c, start in (("lat1", 48), ("lon1", 16), ("lat2", 48.01), ("lon2", 16))),
        (48 + k % 1000 / 1e4).alias("lat"), (16 + k % 1000 / 1e4).alias("lon"),
    )
    clustered = spark.sql("select 1 cluster_id, 7L poi_id, 4.0 review, struct(16.0D longitude, 48.0D latitude) coordinate, struct(array('Cafe') categories) categories")
    for found in (mob.stay_point_clusters(points, clustered), mob.site_verdicts(points, clustered, "Cafe")):
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_centres_are_rounded_half_up_on_their_decimal_form(spark):
    values = [48.2005, 48.2015, -0.0005, -0.0004, 0.0, 1.0005, 48.20049999999, 48.2005000001, 16.3735, 1e12 + 0.0625, 179.9995]
    values += [k / 2e4 for k in range(-400, 400)]
    points = spark.createDataFrame([(x, -x) for x in values], "lat double, lon double")
    rows = mob.rounded_centres(points).select("r_lat", "r_lon", F.round("lat", 3), F.round("lon", 3)).collect()
    assert all(str(r[0] + 0.0) == str(r[2] + 0.0) and str(r[1] + 0.0) == str(r[3] + 0.0) for r in rows)
