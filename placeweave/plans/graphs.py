"""Jobs over the raw RDF graph tables: parsing, staging, validation, merging
and extracts.

A graph table holds one raw line per row: ``(file_name, line_no, line)``.
Beside each job is a DuckDB reference query ``<JOB>_SQL`` over the same
tables; it parses lines with an RE2 form of the same statement grammar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.ntriples import STATEMENT_PATTERN
from placeweave.operators import triples as tops
from placeweave.operators.pois import select_predicates
from placeweave.session import job_path
from placeweave.sources import ntriples as nt
from placeweave.vocabulary import DEFAULT

V = DEFAULT
STAGED_FOLDERS = ["graph", "predicate_key"]
STAGED_SCHEMA = (
    "file_name string, line_no long, subject string, predicate string, object string, object_kind string, "
    "datatype string, lang string, line string, reason string, graph string, predicate_key string"
)


def _scan(spark: SparkSession, folder: str, graph: str) -> DataFrame:
    return nt.scan_graph(spark, folder, graph)


def ntriples_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Triples of the base POI graph, one row per valid line."""
    return _scan(spark, folder, "poi_graph")


def ntriples_dir_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The visit graph's files as one bag of triples, marker and checksum
    files ignored, blank nodes qualified per file."""
    return nt.scan_directory(nt.read_lines(spark, folder, "visit_graph"))


def triples_by_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Base-graph triples whose predicate is the WKT or the category IRI,
    compared ignoring case."""
    return select_predicates(_scan(spark, folder, "poi_graph"), [V.wkt, V.category], "ignore_case")


def dedupe_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct triples of the base POI graph."""
    return tops.dedupe_triples(_scan(spark, folder, "poi_graph"))


def ntriples_sink(spark: SparkSession, folder: str, keep_datatypes: bool = True) -> DataFrame:
    """Write the base graph as N-Triples text and parse the files back."""
    path = job_path(spark, folder, "ntriples_sink")
    nt.write_ntriples(nt.triples_only(_scan(spark, folder, "poi_graph")), path, keep_datatypes=keep_datatypes)
    return nt.read_ntriples(spark, path)


def merge_review_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the base graph with the review categories and ratings, write
    the merged graph as N-Triples and parse it back."""
    merged = tops.merge_graphs(_scan(spark, folder, "poi_graph"), _scan(spark, folder, "review_graph"), V)
    path = job_path(spark, folder, "merged_graph")
    nt.write_ntriples(merged, path)
    return nt.read_ntriples(spark, path)


def _extract_ids(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/extract_ids.parquet")


def poi_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Base-graph triples about the requested POIs and their sub-resources."""
    return tops.poi_subgraph(_scan(spark, folder, "poi_graph"), _extract_ids(spark, folder), V)


def _term_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return nt.triples_only(_scan(spark, folder, "category_terms")).unionByName(
        nt.triples_only(_scan(spark, folder, "poi_graph"))
    )


def category_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """The triples describing the category terms the extracted POIs use."""
    own = poi_subgraph(spark, folder)
    return tops.category_subgraph(own, _term_candidates(spark, folder), V)


def extract_poi_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Write a self-contained N-Triples extract of the requested POIs and
    parse it back."""
    extract = tops.extract_pois(
        _scan(spark, folder, "poi_graph"), _term_candidates(spark, folder), _extract_ids(spark, folder), V
    )
    path = job_path(spark, folder, "poi_extract")
    nt.write_ntriples(extract, path)
    return nt.read_ntriples(spark, path)


def _all_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [nt.read_lines(spark, folder, g).withColumn("graph", F.lit(g)) for g in nt.GRAPH_TABLES],
    )


def graph_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph and file: lines, valid statements, blank or comment lines
    and malformed lines."""
    classified = nt.classify_lines(_all_lines(spark, folder))
    status = F.col("status")
    return classified.groupBy("graph", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(status == "valid").alias("n_valid"),
        F.count_if(status == "skipped").alias("n_skipped"),
        F.count_if(status == "invalid").alias("n_invalid"),
    )


def predicate_key(predicate: Column) -> Column:
    """The folder name of a predicate in the staged table."""
    return F.substring(F.sha2(predicate, 256), 1, 16)


def stage_triples_to(spark: SparkSession, folder: str, root: str) -> tuple[str, str]:
    """Parse the five graphs once and write both outputs in one job.

    ``{root}/table=staged`` holds the valid triples partitioned by graph and
    predicate; ``{root}/table=quarantine`` holds every malformed line with
    its graph, file, line number and a reason.  Predicates of any length name
    their folders by a digest (:func:`predicate_key`).  Blank and comment
    lines go nowhere; marker and checksum files are skipped.  Both tables
    exist afterwards, even when empty.  The whole root is replaced, so a rerun
    never duplicates rows.  Returns both table paths.
    """
    lines = _all_lines(spark, folder).filter(nt.is_data_file(F.col("file_name")))
    classified = nt.classify_lines(lines).filter(F.col("status") != "skipped")
    valid = F.col("status") == "valid"
    out = classified.select(
        F.when(valid, F.lit("staged")).otherwise(F.lit("quarantine")).alias("table"),
        "graph",
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        *[F.col("_t")[c].alias(c) for c in nt.TRIPLE_COLUMNS],
        F.when(~valid, F.col("line")).alias("line"),
        F.when(~valid, nt.invalid_reason(F.col("line"))).alias("reason"),
        predicate_key(F.col("_t")["predicate"]).alias("predicate_key"),
    )
    # Rebalancing by the partition columns gives each folder a few
    # right-sized files instead of one file per task and predicate; adaptive
    # execution splits a hot predicate over several tasks.
    out = out.hint("rebalance", "table", *STAGED_FOLDERS)
    out.write.mode("overwrite").partitionBy("table", *STAGED_FOLDERS).parquet(root)
    paths = f"{root}/table=staged", f"{root}/table=quarantine"
    # A table without rows got no folder from the write above.
    nothing = spark.createDataFrame([], STAGED_SCHEMA)
    for path in paths:
        nothing.write.mode("append").partitionBy(*STAGED_FOLDERS).parquet(path)
    return paths


def stage_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all five graphs and return the staged triples."""
    staged, _ = stage_triples_to(spark, folder, job_path(spark, folder, "staged_graphs"))
    return read_staged(spark, staged)


def read_staged(spark: SparkSession, path: str, predicates: list[str] | None = None) -> DataFrame:
    """The staged triples table, of ``predicates`` only when given.  These
    and filters on ``graph`` read no other folders."""
    staged = spark.read.schema(STAGED_SCHEMA).parquet(path)
    if predicates is not None:
        keys = [predicate_key(F.lit(p)) for p in predicates]
        staged = staged.filter(F.col("predicate_key").isin(keys) & F.col("predicate").isin(predicates))
    return staged.select("graph", "file_name", "line_no", *nt.TRIPLE_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines with their reasons."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path).select("graph", "file_name", "line_no", "line", "reason")


# Reference queries (DuckDB SQL over the graph views).

_RE2 = STATEMENT_PATTERN.replace("*+", "*").replace("'", "''")
_PARSE = f"""
SELECT file_name, line_no,
       CASE WHEN starts_with(s, '<') THEN s[2:-2] ELSE s END AS subject,
       p[2:-2] AS predicate,
       CASE WHEN oi <> '' THEN oi[2:-2] WHEN ob <> '' THEN ob
            WHEN contains(ol, '\\') THEN json_extract_string('"' || ol[2:-2] || '"', '$')
            ELSE ol[2:-2] END AS object,
       CASE WHEN oi <> '' THEN 'iri' WHEN ob <> '' THEN 'bnode' ELSE 'literal' END AS object_kind,
       CASE WHEN dt <> '' THEN dt[4:-2] END AS datatype,
       CASE WHEN lg <> '' THEN lg[2:] END AS lang
FROM (
    SELECT file_name, line_no,
           regexp_extract(line, '{_RE2}', 1) AS s, regexp_extract(line, '{_RE2}', 2) AS p,
           regexp_extract(line, '{_RE2}', 3) AS oi, regexp_extract(line, '{_RE2}', 4) AS ob,
           regexp_extract(line, '{_RE2}', 5) AS ol, regexp_extract(line, '{_RE2}', 6) AS dt,
           regexp_extract(line, '{_RE2}', 7) AS lg
    FROM {{table}} WHERE regexp_matches(line, '{_RE2}'))
"""
_SKIPPABLE = "regexp_matches(line, '^\\s*(#.*)?$')"

POI_TRIPLES_SQL = _PARSE.replace("{table}", "poi_graph")
TERM_TRIPLES_SQL = _PARSE.replace("{table}", "category_terms")
REVIEW_TRIPLES_SQL = _PARSE.replace("{table}", "review_graph")
OSM_TRIPLES_SQL = _PARSE.replace("{table}", "osm_graph")
VISIT_TRIPLES_SQL = _PARSE.replace("{table}", "visit_graph")
_SIX = "subject, predicate, object, object_kind, datatype, lang"

NTRIPLES_SCAN_SQL = POI_TRIPLES_SQL

NTRIPLES_DIR_SCAN_SQL = f"""
SELECT * FROM ({VISIT_TRIPLES_SQL})
WHERE NOT (contains(regexp_extract(file_name, '([^/]*)$', 1), 'SUCCESS')
           OR ends_with(lower(regexp_extract(file_name, '([^/]*)$', 1)), '.crc'))
"""

TRIPLES_BY_PREDICATE_SQL = f"""
SELECT * FROM ({POI_TRIPLES_SQL})
WHERE lower(predicate) IN ('{V.wkt.lower()}', '{V.category.lower()}')
"""

DEDUPE_TRIPLES_SQL = f"SELECT DISTINCT {_SIX} FROM ({POI_TRIPLES_SQL})"

NTRIPLES_SINK_SQL = f"SELECT {_SIX} FROM ({POI_TRIPLES_SQL})"

MERGE_REVIEW_GRAPH_SQL = f"""
SELECT {_SIX} FROM ({POI_TRIPLES_SQL})
UNION ALL
SELECT {_SIX} FROM ({REVIEW_TRIPLES_SQL}) WHERE predicate IN ('{V.review_category}', '{V.review_rating}')
"""

_PARTS = "|".join(V.poi_parts)
POI_SUBGRAPH_SQL = f"""
SELECT * FROM ({POI_TRIPLES_SQL})
WHERE regexp_matches(subject, '^{V.poi_prefix.replace('.', '[.]')}[^/]+(/({_PARTS}))?$')
  AND regexp_extract(subject, '^{V.poi_prefix.replace('.', '[.]')}([^/]+)', 1)
      IN (SELECT CAST(poi_id AS VARCHAR) FROM extract_ids)
"""

CATEGORY_SUBGRAPH_SQL = f"""
SELECT DISTINCT {_SIX} FROM (
    SELECT {_SIX} FROM ({TERM_TRIPLES_SQL}) UNION ALL SELECT {_SIX} FROM ({POI_TRIPLES_SQL}))
WHERE subject IN (SELECT object FROM ({POI_SUBGRAPH_SQL})
                  WHERE lower(predicate) = '{V.category.lower()}' AND object_kind = 'iri')
"""

EXTRACT_POI_SUBGRAPH_SQL = f"""
SELECT {_SIX} FROM ({POI_SUBGRAPH_SQL})
UNION ALL
SELECT {_SIX} FROM ({CATEGORY_SUBGRAPH_SQL})
"""

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{g}' AS graph, file_name, line_no, line FROM {g}" for g in nt.GRAPH_TABLES
)
GRAPH_LINE_REPORT_SQL = f"""
SELECT graph, file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_matches(line, '{_RE2}')) AS n_valid,
       count(*) FILTER (WHERE NOT regexp_matches(line, '{_RE2}') AND {_SKIPPABLE}) AS n_skipped,
       count(*) FILTER (WHERE NOT regexp_matches(line, '{_RE2}') AND NOT {_SKIPPABLE}) AS n_invalid
FROM ({_ALL_LINES}) GROUP BY graph, file_name
"""

STAGE_TRIPLES_SQL = " UNION ALL ".join(
    f"""SELECT '{g}' AS graph, * FROM ({_PARSE.replace("{table}", g)})
    WHERE NOT (contains(regexp_extract(file_name, '([^/]*)$', 1), 'SUCCESS')
               OR ends_with(lower(regexp_extract(file_name, '([^/]*)$', 1)), '.crc'))"""
    for g in nt.GRAPH_TABLES
)
