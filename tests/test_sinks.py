"""Clustering documents, CSV exports and metrics files round-trip."""

from pyspark.sql import functions as F
from support import data_dir

SCHEMA = (
    "run_name string, cluster_id int, poi_id long, coordinate struct<longitude:double,latitude:double>, "
    "categories struct<categories:array<string>>, review double"
)
# Invented clustered POIs, including an empty category set, a name with a
# comma and a quote, and a tie in cluster size.
ROWS = [
    ("r1", 3, 1, (16.1, 48.1), (["b", "a"],), 1.0),
    ("r1", 3, 2, (16.2, 48.2), ([],), 0.0),
    ("r1", 1, 3, (16.3, 48.3), (['x,"y"'],), 4.5),
    ("r1", 2, 4, (16.4, 48.4), (["z"],), 2.0),
    ("r2", 0, 1, (1.0, 2.0), (["a"],), 3.0),
]


def test_cluster_ntriples_export_parses_back(spark):
    import os

    from placeweave.plans import saved_clusterings
    from placeweave.sources import ntriples as nt

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = saved_clusterings.clusters_ntriples_export(spark, folder)
    parsed = nt.parse_lines(lines.select("run_name", "cluster_id", "line"))
    got = sorted(tuple(r) for r in parsed.select("run_name", "cluster_id", "subject", "predicate", "object", "object_kind").collect())
    want = sorted(tuple(r) for r in saved_clusterings.clusters_to_triples(spark, folder).collect())
    assert got == want and len(got) > 0


def test_results_of_two_inputs_do_not_disturb_each_other(spark, tmp_path):
    """All results are built first and read afterwards."""
    from placeweave.plans import saved_clusterings as jobs

    written = {}
    for k in (1, 2):
        folder = tmp_path / f"in{k}"
        spark.createDataFrame(ROWS[:k], SCHEMA).write.parquet(str(folder / "cluster_runs.parquet"))
        for job in (
            jobs.clusters_json_scan, jobs.clusters_json_sink, jobs.clusters_csv_export,
            jobs.clusters_ntriples_export, jobs.metrics_csv_sink,
        ):
            written[job.__name__, k] = job(spark, str(folder))
    counts = {key: df.count() for key, df in written.items()}
    assert counts == {
        ("clusters_json_scan", 1): 1, ("clusters_json_scan", 2): 2,
        ("clusters_json_sink", 1): 1, ("clusters_json_sink", 2): 1,
        ("clusters_csv_export", 1): 1, ("clusters_csv_export", 2): 2,
        ("clusters_ntriples_export", 1): 2, ("clusters_ntriples_export", 2): 4,
        ("metrics_csv_sink", 1): 1, ("metrics_csv_sink", 2): 1,
    }


def test_an_empty_run_name_survives(spark, tmp_path):
    from placeweave.plans import saved_clusterings

    runs = spark.read.parquet(f"{data_dir('sf0.001')}/cluster_runs.parquet").where("poi_id % 7 = 0")
    runs.withColumn("run_name", F.when(F.col("run_name") == "pic", "").otherwise(F.col("run_name"))).write.parquet(f"{tmp_path}/cluster_runs.parquet")
    for job in (saved_clusterings.clusters_json_scan, saved_clusterings.cluster_document_lines):
        found = {r.run_name for r in job(spark, str(tmp_path)).select("run_name").distinct().collect()}
        assert found == {"", "onehot_kmeans", "word2vec_kmeans", "mds_kmeans"}
