"""N-Triples sources and sinks.

Graphs arrive either as text files or as tables of raw lines
``(file_name, line_no, line)``.  Both are parsed by the same column
expressions (:mod:`placeweave.functions.ntriples`), so a graph is read once,
in parallel, with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.ntriples import format_statement, is_skippable, rewrite_statement, split_terms, terms_to_triple
from placeweave.session import table_path

TRIPLE_COLUMNS = ["subject", "predicate", "object", "object_kind", "datatype", "lang"]
LINE_COLUMNS = ["file_name", "line_no"]
GRAPH_TABLES = ["category_terms", "poi_graph", "review_graph", "osm_graph", "visit_graph"]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when it arrives in fewer
    partitions than that (a small file in one row group); large inputs
    already split into many tasks and pass through without a shuffle."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) keep the input as is.
        return df
    return df.repartition(cores) if parts < cores else df


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw lines of graph table ``name`` stored as Parquet in ``folder``."""
    return spread(spark.read.parquet(table_path(folder, name)).select("file_name", "line_no", "line"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of N-Triples text files under ``path`` (a file, or a folder
    with its subfolders).

    ``file_name`` is the file's path; text sources carry no line numbers, so
    ``line_no`` is NULL.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def parse_lines(lines: DataFrame, strict: bool = False, line_col: str = "line") -> DataFrame:
    """Parse raw lines into triples, keeping every other column.

    Invalid lines are skipped.  With ``strict=True`` the job fails on the
    first line that is neither a statement nor blank or a comment.  The term
    array is staged in its own projection so each line is matched once; the
    triple fields are then read from it by a generator, which also drops the
    invalid lines without a second match.
    """
    keep = [c for c in lines.columns if c != line_col]
    terms = F.col("_terms")
    if strict:
        bad = terms.isNull() & ~is_skippable(F.col(line_col))
        terms = F.when(bad, F.raise_error(F.concat(F.lit("malformed N-Triples line: "), F.col(line_col)))).otherwise(
            terms
        )
    rewritten = lines.select(*keep, line_col, rewrite_statement(F.col(line_col)).alias("_rw"))
    staged = rewritten.select(*keep, line_col, split_terms(F.col("_rw"), F.col(line_col)).alias("_terms"))
    triple = F.when(terms.isNotNull(), terms_to_triple(terms))
    return staged.select(*keep, F.inline(F.array(triple))).filter(F.col("subject").isNotNull())


def scan_graph(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Triples of graph table ``name`` with their ``file_name`` and ``line_no``."""
    return parse_lines(read_lines(spark, folder, name), strict=strict)


def triples_only(df: DataFrame) -> DataFrame:
    """Just the six triple columns."""
    return df.select(*TRIPLE_COLUMNS)


def is_data_file(file_name: Column) -> Column:
    """False for marker and checksum files: base names containing ``SUCCESS``
    or ending in ``.crc`` (any case)."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return ~(base.contains("SUCCESS") | F.lower(base).endswith(".crc"))


def qualify_blank_nodes(triples: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Make blank-node labels unique per file: ``_:x`` becomes ``_:{file}/x``.

    Labels are local to the file they appear in, so two files that both say
    ``_:b1`` describe different nodes.
    """

    def qualify(term: Column) -> Column:
        return F.when(
            term.startswith("_:"), F.concat(F.lit("_:"), F.col(file_col), F.lit("/"), F.substring(term, 3, 1 << 30))
        ).otherwise(term)

    return triples.withColumn("subject", qualify(F.col("subject"))).withColumn(
        "object", F.when(F.col("object_kind") == "bnode", qualify(F.col("object"))).otherwise(F.col("object"))
    )


def scan_directory(lines: DataFrame) -> DataFrame:
    """One bag of triples from the files of one directory.

    Marker and checksum files are ignored, bad lines skipped, blank nodes
    qualified by file name; repeated triples stay.
    """
    data = lines.filter(is_data_file(F.col("file_name")))
    return qualify_blank_nodes(parse_lines(data))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (``valid``, ``skipped`` or ``invalid``) and the parsed
    triple ``_t`` (NULL unless valid) to raw lines."""
    rewritten = lines.withColumn("_rw", rewrite_statement(F.col(line_col)))
    staged = rewritten.withColumn("_terms", split_terms(F.col("_rw"), F.col(line_col))).drop("_rw")
    terms = F.col("_terms")
    return staged.select(
        *lines.columns,
        F.when(terms.isNotNull(), terms_to_triple(terms)).alias("_t"),
        F.when(terms.isNotNull(), F.lit("valid"))
        .when(is_skippable(F.col(line_col)), F.lit("skipped"))
        .otherwise(F.lit("invalid"))
        .alias("status"),
    )


def invalid_reason(line: Column) -> Column:
    """A short reason for an invalid line."""
    trimmed = F.rtrim(F.regexp_replace(line, r"\s+#[^\"<>]*$", ""))
    return (
        F.when(line.rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"), F.lit("control_characters"))
        .when(~trimmed.startswith("<") & ~trimmed.startswith("_:"), F.lit("no_subject"))
        .when(~trimmed.endswith("."), F.lit("truncated_statement"))
        .otherwise(F.lit("syntax_error"))
    )


def to_lines(triples: DataFrame, keep_datatypes: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Render triples as N-Triples text lines in a ``line`` column."""
    line = format_statement(
        F.col("subject"),
        F.col("predicate"),
        F.col("object"),
        F.col("object_kind"),
        F.col("datatype"),
        F.col("lang"),
        keep_datatypes=keep_datatypes,
    )
    return triples.select(*(extra or []), line.alias("line"))


def write_ntriples(
    triples: DataFrame,
    path: str,
    keep_datatypes: bool = True,
    partition_by: list[str] | None = None,
    compression: str | None = None,
) -> None:
    """Write triples as valid N-Triples text files under ``path``.

    Existing output is replaced, so a rerun after a failure never appends.
    Write errors propagate.  ``partition_by`` columns become folders.
    """
    lines = to_lines(triples, keep_datatypes=keep_datatypes, extra=partition_by)
    writer = lines.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_ntriples(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Triples of N-Triples text files under ``path``, without file and line."""
    return triples_only(parse_lines(read_text_lines(spark, path), strict=strict))
