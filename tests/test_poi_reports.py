"""Reports on the POI table, on small made-up tables."""

import math
import random

from support import spark_rows

from placeweave.plans import poi_reports as reports
from placeweave.sources.ntriples import TRIPLE_COLUMNS
from placeweave.vocabulary import DEFAULT as V

POIS = "poi_id long, lon double, lat double, categories array<string>, review double"
TRIPLES = ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)


def test_changes_bring_the_table_up_to_date(spark):
    old = spark.createDataFrame([(1, 1.0, 2.0, ["a"], 3.0), (2, 1.0, 2.0, ["a"], 3.0), (3, 1.0, 2.0, ["a", "b"], 3.0)], POIS)
    new = spark.createDataFrame([(1, 1.0, 2.0, ["a"], 3.0), (3, 1.0, 2.0, ["a", "c"], 3.0), (4, 5.0, 6.0, [], 0.0)], POIS)
    changes = reports.poi_changes(old, new)
    assert {(r.poi_id, r.change) for r in changes.collect()} == {(2, "removed"), (3, "changed"), (4, "added")}
    assert spark_rows(reports.apply_changes(old, changes)) == spark_rows(new)
    assert {(r.poi_id, r.change) for r in reports.poi_changes(new, old).collect()} == {(2, "added"), (3, "changed"), (4, "removed")}
    assert reports.poi_changes(old, old).count() == 0
    nothing = old.limit(0)
    assert spark_rows(reports.apply_changes(nothing, reports.poi_changes(nothing, new))) == spark_rows(new)


def test_update_leaves_the_stored_table(spark, tmp_path):
    stored, updated = str(tmp_path / "stored"), str(tmp_path / "updated")
    old = spark.createDataFrame([(9, 1.0, 2.0, ["a"], 0.0)], POIS)
    old.write.parquet(stored)
    changes = reports.update_poi_table(spark, stored, updated, *graphs(spark, reviewed=False))
    assert {(r.poi_id, r.change) for r in changes.collect()} == {(9, "removed"), (1, "added"), (2, "added")}
    assert {r.poi_id for r in spark.read.parquet(f"{updated}/pois").collect()} == {1, 2}
    assert spark_rows(spark.read.parquet(stored)) == spark_rows(old)


def graphs(spark, reviewed=True):
    """POIs 1 and 2 are whole, but only 1 has reviews; 3 has no known category, 4 no place."""
    poi, term = V.poi_prefix, V.term_prefix
    base = [(f"{poi}{k}/geometry", V.wkt, "POINT (16.3 48.2)", "literal", None, None) for k in (1, 2, 3)]
    base += [(f"{poi}{k}", V.category, f"{term}{8 if k == 3 else 7}", "iri", None, None) for k in (1, 1, 2, 3, 4)]
    base += [(f"{poi}{k}", V.category, f"{term}7", "iri", None, None) for k in ("x1", "", "99999999999999999999")]
    base += [("http://other.example/5", V.category, f"{term}7", "iri", None, None)]
    terms = [(f"{term}7", V.term_value, "Cafe", "literal", None, None)]
    reviews = [(f"{poi}{k}", p, o, "literal", None, None) for k in (1, 3) for p, o in ((V.review_category, "Coffee"), (V.review_rating, "4"))]
    reviews += [(f"{poi}6/name", V.review_category, "Tea", "literal", None, None)]
    return [spark.createDataFrame(rows, TRIPLES) for rows in (base, terms, reviews if reviewed else [])]


def test_missing_pois_name_every_reason(spark):
    found = {r.id: tuple(r)[1:] for r in reports.missing_pois(*graphs(spark)).collect()}
    bad = (True, None, None, None)
    assert found == {
        "": bad, "x1": bad, "99999999999999999999": bad,
        "2": (False, False, False, True), "3": (False, False, True, False), "4": (False, True, False, True), "6": (False, True, True, True),
    }
    unreviewed = {r.id: tuple(r)[1:] for r in reports.missing_pois(*graphs(spark, reviewed=False)).collect()}
    assert unreviewed == {"": bad, "x1": bad, "99999999999999999999": bad, "3": (False, False, True, False), "4": (False, True, False, False)}


def test_venues_equal_brute_force(spark):
    rand = random.Random(3)
    place = lambda: (16.3 + rand.random() / 100, 48.2 + rand.random() / 100)
    pois = [(k, *place(), ["a"], rand.choice([0.0, 3.0, 3.5, 5.0])) for k in range(40)]
    points = [(*place(), rand.randint(2, 9)) for _ in range(60)]
    points += points[:20]  # a pair and its reverse share their midpoint
    table = spark.createDataFrame(points, "lon double, lat double, n_pairs long")

    def distance(a, b):
        (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    want = {}
    for key, lon, lat, _, review in pois:
        near = [n for u, v, n in points if distance((lon, lat), (u, v)) < 200]
        if review > 3 and near:
            want[key] = (len(near), sum(near))
    found = reports.venues_near_stay_points(spark.createDataFrame(pois, POIS), table, 3.0, 200.0)
    assert want and {r.poi_id: (r.n_stay_points, r.n_pairs) for r in found.collect()} == want
