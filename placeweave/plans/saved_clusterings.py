"""Jobs over saved clusterings (the ``cluster_runs`` table).

``cluster_runs`` holds one row per (run, POI): ``run_name``, ``cluster_id``,
``poi_id``, ``coordinate{longitude, latitude}``, ``categories{categories}``
and ``review``.  Every job scores or exports each run on its own.

Beside each job is a reference query in DuckDB SQL over the same table,
``<JOB>_SQL``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators import clusters as ops
from placeweave.operators import evaluation as ev
from placeweave.session import job_path, table_path
from placeweave.sources import clusters as docs
from placeweave.sources.ntriples import to_lines
from placeweave.vocabulary import DEFAULT

RUN = ["run_name"]
COMPETITOR_PATTERN = "Indian Resturant"  # the source data's own spelling


def load_cluster_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The saved clusterings table of ``folder``."""
    return spark.read.parquet(table_path(folder, "cluster_runs"))


def _named(read_back: DataFrame) -> DataFrame:
    """An empty run name has no folder name of its own and is read back as null."""
    return read_back.withColumn("run_name", F.coalesce("run_name", F.lit("")))


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    runs = load_cluster_runs(spark, folder)
    return ev.contingency(runs, RUN, categories=F.col("categories.categories"))


def cluster_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """POIs per run, cluster and category-set label, with the run's cluster
    and label totals."""
    return _cells(spark, folder).select(
        "run_name", "cluster_id", "label", "n", "cluster_total", "label_total"
    )


def cluster_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Purity of each run."""
    return ev.purity(_cells(spark, folder), RUN)


def cluster_information(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information and the cluster and label entropies of each run."""
    return ev.information(_cells(spark, folder), RUN)


def cluster_nmi(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized mutual information of each run."""
    return ev.nmi(_cells(spark, folder), RUN)


def cluster_rand_index(spark: SparkSession, folder: str) -> DataFrame:
    """Standard Rand index and pair counts of each run."""
    return ev.rand_index(_cells(spark, folder), RUN)


def cluster_rand_index_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The older non-standard Rand index and pair counts of each run."""
    return ev.rand_index_legacy(_cells(spark, folder), RUN)


def cluster_f_score(spark: SparkSession, folder: str) -> DataFrame:
    """Pair-counting F-score (beta 1.5) of each run, standard and older form."""
    return ev.f_scores(_cells(spark, folder), RUN, beta=1.5)


def clustering_report(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    """Purity, NMI, Rand index and F-score of every run side by side."""
    return ev.report(_cells(spark, folder), RUN, legacy=legacy)


def clustering_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far every two saved runs group their common POIs alike."""
    return ev.agreement(load_cluster_runs(spark, folder))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """How common each category is in each cluster, compared with the whole run."""
    return ev.category_profiles(load_cluster_runs(spark, folder), RUN, F.col("categories.categories"))


def metrics_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clustering report as one CSV file and read it back."""
    path = job_path(spark, folder, "metrics_csv")
    docs.write_metrics_csv(clustering_report(spark, folder), path)
    return docs.read_metrics_csv(spark, path)


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members (sorted ids) and size of every non-empty cluster of every run."""
    return ops.cluster_members(load_cluster_runs(spark, folder), RUN)


def clusters_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's clusters numbered by ascending size, ties by id."""
    return ops.clusters_by_size(load_cluster_runs(spark, folder), RUN).select(
        "run_name", "cluster_id", "size", "position"
    )


def first_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """The POIs of each run's smallest cluster."""
    return ops.first_cluster(load_cluster_runs(spark, folder), RUN).select(
        "run_name", "cluster_id", "poi_id", "coordinate", "categories", "review"
    )


def category_search(spark: SparkSession, folder: str, pattern: str = COMPETITOR_PATTERN) -> DataFrame:
    """Clustered POIs with a category name matching ``pattern``."""
    found = ops.category_search(load_cluster_runs(spark, folder), pattern, F.col("categories.categories"))
    return found.select("run_name", "poi_id", "cluster_id", "review")


def clusters_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write one clustering document per run; return the clusters as the
    documents list them (position, id, size)."""
    path = job_path(spark, folder, "clusters_json_sink")
    docs.write_cluster_documents(load_cluster_runs(spark, folder), path, RUN)
    return docs.document_summary(spark, path).select("run_name", "position", "cluster_id", "size")


def clusters_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents, then read them back as one row per POI."""
    path = job_path(spark, folder, "clusters_json_scan")
    docs.write_cluster_documents(load_cluster_runs(spark, folder), path, RUN)
    return _named(docs.read_cluster_documents(spark, path)).select(
        "run_name", "cluster_id", "poi_id", "coordinate", "categories", "review"
    )


def cluster_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run as text with one JSON object per POI, which any number of tasks
    can write and read, and read it back."""
    path = job_path(spark, folder, "cluster_document_lines")
    docs.write_cluster_documents(load_cluster_runs(spark, folder), path, RUN, layout="lines")
    lines = _named(docs.read_cluster_documents(spark, path, layout="lines"))
    return lines.select("run_name", "position", "cluster_id", "size", "poi_id", "coordinate", "categories", "review")


def clusters_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every run as CSV (one folder per run) and read it back."""
    path = job_path(spark, folder, "cluster_csv")
    docs.write_clusters_csv(load_cluster_runs(spark, folder), path, RUN)
    return docs.read_clusters_csv(spark, path).select("run_name", "poi_id", "latitude", "longitude", "categories")


def clusters_to_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Two triples per clustered POI, with run and cluster kept."""
    return docs.clusters_to_triples(load_cluster_runs(spark, folder), RUN, DEFAULT)


def clusters_ntriples_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clustering triples as N-Triples, one folder per run and
    cluster; return the written lines."""
    path = job_path(spark, folder, "cluster_ntriples")
    triples = docs.clusters_to_triples(load_cluster_runs(spark, folder), RUN, DEFAULT).withColumn(
        "datatype", F.lit(None).cast("string")
    ).withColumn("lang", F.lit(None).cast("string"))
    lines = to_lines(triples, extra=["run_name", "cluster_id"])
    lines.write.mode("overwrite").partitionBy("run_name", "cluster_id").text(path)
    back = spark.read.schema("value string, run_name string, cluster_id int").text(path)
    return back.select("run_name", "cluster_id", F.col("value").alias("line"))


# Reference queries (DuckDB SQL over the cluster_runs view).

_LABEL = "array_to_string(list_sort(categories.categories), ';')"
_CELLS = f"""cells AS (
    SELECT run_name, cluster_id, {_LABEL} AS label, count(*) AS n
    FROM cluster_runs GROUP BY run_name, cluster_id, label)"""

CLUSTER_CONTINGENCY_SQL = f"""
WITH {_CELLS}
SELECT run_name, cluster_id, label, n,
       CAST(sum(n) OVER (PARTITION BY run_name, cluster_id) AS BIGINT) AS cluster_total,
       CAST(sum(n) OVER (PARTITION BY run_name, label) AS BIGINT) AS label_total
FROM cells
"""

CLUSTER_PURITY_SQL = f"""
WITH {_CELLS},
per_cluster AS (SELECT run_name, cluster_id, max(n) AS top, sum(n) AS a FROM cells GROUP BY ALL)
SELECT run_name, CAST(sum(top) AS DOUBLE) / CAST(sum(a) AS DOUBLE) AS purity
FROM per_cluster GROUP BY run_name
"""

_TOTALS = f"""{_CELLS},
clusters AS (SELECT run_name, cluster_id, CAST(sum(n) AS DOUBLE) AS a FROM cells GROUP BY ALL),
labels AS (SELECT run_name, label, CAST(sum(n) AS DOUBLE) AS b FROM cells GROUP BY ALL),
runs AS (SELECT run_name, CAST(sum(n) AS DOUBLE) AS nn FROM cells GROUP BY ALL)"""

CLUSTER_INFORMATION_SQL = f"""
WITH {_TOTALS},
mi AS (
    SELECT c.run_name, sum(c.n / r.nn * ln(r.nn * c.n / (k.a * l.b))) AS mi
    FROM cells c JOIN runs r USING (run_name)
    JOIN clusters k ON k.run_name = c.run_name AND k.cluster_id = c.cluster_id
    JOIN labels l ON l.run_name = c.run_name AND l.label = c.label
    GROUP BY c.run_name),
hc AS (SELECT k.run_name, -sum(k.a / r.nn * ln(k.a / r.nn)) AS h_cluster
       FROM clusters k JOIN runs r USING (run_name) GROUP BY k.run_name),
hl AS (SELECT l.run_name, -sum(l.b / r.nn * ln(l.b / r.nn)) AS h_label
       FROM labels l JOIN runs r USING (run_name) GROUP BY l.run_name)
SELECT run_name, mi, h_cluster, h_label FROM mi JOIN hc USING (run_name) JOIN hl USING (run_name)
"""

CLUSTER_NMI_SQL = f"""
WITH info AS ({CLUSTER_INFORMATION_SQL}),
shape AS (SELECT run_name, count(DISTINCT cluster_id) AS k,
                 count(DISTINCT {_LABEL}) AS l FROM cluster_runs GROUP BY run_name)
SELECT run_name,
       CASE WHEN k = 1 AND l = 1 THEN 1.0
            WHEN h_cluster + h_label = 0 THEN NULL
            ELSE mi / ((h_cluster + h_label) / 2) END AS nmi
FROM info JOIN shape USING (run_name)
"""

_PAIRS = f"""{_CELLS},
clusters AS (SELECT run_name, cluster_id, sum(n) AS a, count(*) AS d FROM cells GROUP BY ALL),
labels AS (SELECT run_name, label, sum(n) AS b FROM cells GROUP BY ALL),
base AS (
    SELECT run_name, CAST(sum(n) AS BIGINT) AS nn, CAST(sum(n * (n - 1) // 2) AS BIGINT) AS tp
    FROM cells GROUP BY run_name),
ca AS (SELECT run_name, CAST(sum(a * (a - 1) // 2) AS BIGINT) AS sca FROM clusters GROUP BY ALL),
cb AS (SELECT run_name, CAST(sum(b * (b - 1) // 2) AS BIGINT) AS scb FROM labels GROUP BY ALL)"""

CLUSTER_RAND_INDEX_SQL = f"""
WITH {_PAIRS},
counts AS (
    SELECT run_name, nn, tp, sca - tp AS fp, scb - tp AS fn,
           nn * (nn - 1) // 2 - tp - (sca - tp) - (scb - tp) AS tn
    FROM base JOIN ca USING (run_name) JOIN cb USING (run_name))
SELECT run_name,
       CASE WHEN nn >= 2 THEN CAST(tp + tn AS DOUBLE) / CAST(nn * (nn - 1) // 2 AS DOUBLE) END AS ri,
       tp, fp, tn, fn
FROM counts
"""

CLUSTER_RAND_INDEX_LEGACY_SQL = f"""
WITH {_PAIRS},
top AS (
    SELECT run_name, cluster_id, label FROM (
        SELECT run_name, cluster_id, label,
               row_number() OVER (PARTITION BY run_name, cluster_id ORDER BY n DESC, label) AS rn
        FROM cells) WHERE rn = 1),
fn_pairs AS (
    SELECT x.run_name, CAST(sum(x.n * y.n) AS BIGINT) AS fn
    FROM cells x
    JOIN cells y ON x.run_name = y.run_name AND x.label = y.label AND x.cluster_id < y.cluster_id
    JOIN top tx ON tx.run_name = x.run_name AND tx.cluster_id = x.cluster_id
    JOIN top ty ON ty.run_name = y.run_name AND ty.cluster_id = y.cluster_id
    WHERE x.label = tx.label OR x.label = ty.label
    GROUP BY x.run_name),
ordered AS (
    SELECT run_name, d, row_number() OVER (PARTITION BY run_name ORDER BY a DESC, cluster_id DESC) AS rn,
           count(*) OVER (PARTITION BY run_name) AS k
    FROM clusters),
last_two AS (
    SELECT run_name,
           CASE WHEN max(k) >= 2 THEN max(CASE WHEN rn = 1 THEN d END) * max(CASE WHEN rn = 2 THEN d END)
                ELSE 0 END AS product
    FROM ordered GROUP BY run_name),
counts AS (
    SELECT run_name, tp, sca - tp AS fp, coalesce(fn, 0) AS fn, product - coalesce(fn, 0) AS tn
    FROM base JOIN ca USING (run_name) JOIN last_two USING (run_name) LEFT JOIN fn_pairs USING (run_name))
SELECT run_name,
       CASE WHEN tp + tn + fp + fn = 0 THEN NULL
            ELSE CAST(tp + tn AS DOUBLE) / CAST(tp + tn + fp + fn AS DOUBLE) END AS ri,
       tp, fp, CAST(tn AS BIGINT) AS tn, fn
FROM counts
"""


def _f_sql(counts: str) -> str:
    return f"""
    SELECT run_name,
           CASE WHEN p IS NULL OR r IS NULL OR 2.25 * p + r = 0 THEN NULL
                ELSE 3.25 * p * r / (2.25 * p + r) END AS f
    FROM (SELECT run_name,
                 CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p,
                 CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS r
          FROM ({counts}))"""


CLUSTER_F_SCORE_SQL = f"""
SELECT s.run_name, s.f AS f_score, o.f AS f_score_legacy
FROM ({_f_sql(CLUSTER_RAND_INDEX_SQL)}) s JOIN ({_f_sql(CLUSTER_RAND_INDEX_LEGACY_SQL)}) o USING (run_name)
"""

CLUSTERING_REPORT_SQL = f"""
SELECT p.run_name AS algorithm, p.purity, m.nmi, r.ri, f.f AS f_score
FROM ({CLUSTER_PURITY_SQL}) p
JOIN ({CLUSTER_NMI_SQL}) m USING (run_name)
JOIN ({CLUSTER_RAND_INDEX_SQL}) r USING (run_name)
JOIN ({_f_sql(CLUSTER_RAND_INDEX_SQL)}) f USING (run_name)
"""

METRICS_CSV_SINK_SQL = CLUSTERING_REPORT_SQL

CLUSTER_MEMBERS_SQL = """
SELECT run_name, cluster_id, CAST(count(*) AS BIGINT) AS size, list_sort(list(poi_id)) AS poi_ids
FROM cluster_runs GROUP BY run_name, cluster_id
"""

CLUSTERS_BY_SIZE_SQL = """
SELECT run_name, cluster_id, size,
       CAST(row_number() OVER (PARTITION BY run_name ORDER BY size, cluster_id) AS INTEGER) AS position
FROM (SELECT run_name, cluster_id, CAST(count(*) AS BIGINT) AS size FROM cluster_runs GROUP BY ALL)
"""

FIRST_CLUSTER_SQL = f"""
SELECT c.run_name, c.cluster_id, c.poi_id, c.coordinate, c.categories, c.review
FROM cluster_runs c
JOIN ({CLUSTERS_BY_SIZE_SQL}) s ON s.run_name = c.run_name AND s.cluster_id = c.cluster_id AND s.position = 1
"""

CATEGORY_SEARCH_SQL = f"""
SELECT run_name, poi_id, cluster_id, review FROM cluster_runs
WHERE len(list_filter(categories.categories, lambda x: regexp_matches(x, '{COMPETITOR_PATTERN}'))) > 0
"""

CLUSTERS_JSON_SINK_SQL = f"""
SELECT run_name, position, cluster_id, size FROM ({CLUSTERS_BY_SIZE_SQL})
"""

CLUSTERS_JSON_SCAN_SQL = """
SELECT run_name, cluster_id, poi_id, coordinate, categories, review FROM cluster_runs
"""

CLUSTERS_CSV_EXPORT_SQL = f"""
SELECT run_name, poi_id, coordinate.latitude AS latitude, coordinate.longitude AS longitude, {_LABEL} AS categories
FROM cluster_runs
"""

_EXPORT = DEFAULT
CLUSTERS_TO_TRIPLES_SQL = f"""
SELECT run_name, cluster_id, '{_EXPORT.export_poi_prefix}' || CAST(poi_id AS VARCHAR) AS subject,
       '{_EXPORT.export_categories}' AS predicate,
       array_to_string(list_sort(categories.categories), ',') AS object, 'literal' AS object_kind
FROM cluster_runs
UNION ALL
SELECT run_name, cluster_id, '{_EXPORT.export_poi_prefix}' || CAST(poi_id AS VARCHAR),
       '{_EXPORT.export_coordinate}',
       '(' || CAST(coordinate.latitude AS VARCHAR) || ',' || CAST(coordinate.longitude AS VARCHAR) || ')', 'literal'
FROM cluster_runs
"""

_ESCAPED = (
    "replace(replace(replace(replace(replace(object, '\\', '\\\\'), '\"', '\\\"'), chr(10), '\\n'), chr(13), '\\r'), chr(9), '\\t')"
)
CLUSTERS_NTRIPLES_EXPORT_SQL = f"""
SELECT run_name, cluster_id, '<' || subject || '> <' || predicate || '> \"' || {_ESCAPED} || '\" .' AS line
FROM ({CLUSTERS_TO_TRIPLES_SQL})
"""

CLUSTERING_AGREEMENT_SQL = """
WITH p AS (
    SELECT a.run_name AS run_a, b.run_name AS run_b, a.cluster_id AS x, b.cluster_id AS y
    FROM cluster_runs a JOIN cluster_runs b ON a.poi_id = b.poi_id AND a.run_name < b.run_name),
c AS (SELECT run_a, run_b, x, y, count(*)::DOUBLE AS n FROM p GROUP BY ALL),
t AS (
    SELECT *, sum(n) OVER (PARTITION BY run_a, run_b, x) AS a, sum(n) OVER (PARTITION BY run_a, run_b, y) AS b,
           sum(n) OVER (PARTITION BY run_a, run_b) AS total FROM c),
s AS (
    SELECT run_a, run_b, any_value(total) AS total, sum(n * (n - 1)) AS both_, sum(n * (a - 1)) AS in_a, sum(n * (b - 1)) AS in_b,
           sum(n / total * ln(total * n / (a * b))) AS mi, -sum(n / total * ln(a / total)) - sum(n / total * ln(b / total)) AS h
    FROM t GROUP BY run_a, run_b)
SELECT run_a, run_b, total::BIGINT AS n_pois,
       CASE WHEN total > 1 THEN 1 + (2 * both_ - in_a - in_b) / (total * (total - 1)) END AS rand_index,
       CASE WHEN h = 0 THEN 1.0 ELSE mi / (h / 2) END AS nmi
FROM s
"""

CLUSTER_PROFILES_SQL = """
WITH p AS (SELECT run_name, cluster_id, list_distinct(categories.categories) AS names FROM cluster_runs),
n AS (
    SELECT run_name, cluster_id, category, count(*) AS n_pois
    FROM (SELECT run_name, cluster_id, unnest(names) AS category FROM p) WHERE category IS NOT NULL GROUP BY ALL)
SELECT n.*, n_pois / size AS share, n_pois / size / (sum(n_pois) OVER (PARTITION BY run_name, category) / total) AS lift
FROM n JOIN (SELECT run_name, cluster_id, count(*) AS size FROM p GROUP BY ALL) USING (run_name, cluster_id)
JOIN (SELECT run_name, count(*) AS total FROM p GROUP BY ALL) USING (run_name)
"""

CLUSTER_DOCUMENT_LINES_SQL = """
SELECT run_name, CAST(position AS INTEGER) AS position, cluster_id, size, poi_id, coordinate, categories, review
FROM cluster_runs JOIN (
    SELECT run_name, cluster_id, count(*) AS size, row_number() OVER (PARTITION BY run_name ORDER BY count(*), cluster_id) AS position
    FROM cluster_runs GROUP BY run_name, cluster_id) USING (run_name, cluster_id)
"""
