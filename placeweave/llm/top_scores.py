"""Exact top-k search by distributed histogram selection.

For each block of queries, every row is scored.  A histogram of each query's
scores shows in which bin its k-th highest score lies; that bin is divided again
until it holds one score.  A last pass keeps what scores higher, and of the rows
at exactly that score those with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.storage import WorkTables
from placeweave.llm.vectors import as_wide, usable_rows

BINS = 256
QUERY_BLOCK = 4096
_CHUNK = 2048
_EXACT = 2.0**53
_OWN = np.iinfo(np.int64).min


def top_inner_products(
    vectors: DataFrame, query_every: int = 20, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows that score highest for each query.

    Components become ``floor(scale * x)`` and the score is the integer inner product.
    Queries are the rows whose id is divisible by ``query_every``; all rows with
    another id are candidates.  Equal scores rank by smaller id.  Rows with a null id
    and vectors that are null, empty or hold null or non-finite components take no
    part; shorter vectors count as filled up with zeros.  Repeated rows of an id rank
    as separate candidates, but ask only once.  Without queries the result is empty.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark)
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    queries = work.store("queries", rows.where(F.col("id") % query_every == 0).dropDuplicates(["id"]))
    longest = rows.mapInArrow(_longest(scale), "length double").agg(F.max("length")).first()[0]
    blocks = -(-queries.count() // QUERY_BLOCK)
    results = []
    for block in range(blocks):
        found = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not found.num_rows:
            continue
        good, matrix = usable_rows(found.column("v").chunk(0))
        if len(good):
            ids = found.column("id").to_numpy()[good]
            results.append(work.store(f"block{block}", _search(rows, ids, _integers(matrix, scale), scale, k, longest)))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _integers(matrix: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * matrix)


def _longest(scale: int):
    def longest(batches):
        for batch in batches:
            matrix = _integers(usable_rows(batch.column(1))[1], scale)
            yield pa.record_batch([pa.array([np.sqrt((matrix**2).sum(axis=1)).max(initial=0.0)])], names=["length"])

    return longest


def _scored(batches, queries: np.ndarray, ids: np.ndarray, scale: int, exact: bool):
    """``candidate ids, scores`` with a row per query; a query's own row scores least."""
    for batch in batches:
        good, matrix = usable_rows(batch.column(1))
        own = batch.column(0).to_numpy()[good]
        order = np.argsort(own, kind="stable")
        own, matrix = own[order], matrix[order]
        for at in range(0, len(own), _CHUNK):
            part = _integers(matrix[at : at + _CHUNK], scale)
            width = max(part.shape[1], queries.shape[1])
            left, right = as_wide(queries, width), as_wide(part, width).T
            scores = (left @ right).astype(np.int64) if exact else left.astype(np.int64) @ right.astype(np.int64)
            some = own[at : at + _CHUNK]
            scores[ids[:, None] == some] = _OWN
            yield some, scores


def _search(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, scale: int, k: int, longest: float) -> DataFrame:
    bound = np.sqrt((queries**2).sum(axis=1)).max() * longest
    exact = bool(bound < _EXACT)
    low, width = np.full(len(ids), -int(bound) - 1), 2 * int(bound) + 3
    end = low + width
    wanted = np.full(len(ids), k)
    few = np.zeros(len(ids), bool)
    while width > 1:
        step = -(-width // BINS)
        parts = rows.mapInArrow(_histogram(queries, ids, scale, exact, low, end, step, wanted), "query int, bin int, n long")
        table = parts.groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow()
        histogram = np.zeros((len(ids), BINS), np.int64)
        histogram[table["query"].to_numpy(), table["bin"].to_numpy()] = table["n"].to_numpy()
        at_least = histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
        few |= at_least[:, 0] < wanted
        chosen = np.maximum((at_least >= wanted[:, None]).sum(axis=1) - 1, 0)
        each = np.arange(len(ids))
        wanted = wanted - (at_least[each, chosen] - histogram[each, chosen])
        low, width = low + chosen * step, step
        # The last bin may be narrower; what lies beyond it counted as higher already.
        end = np.minimum(end, low + step)
    low[few] = _OWN
    kept = rows.mapInArrow(_winners(queries, ids, scale, exact, low, wanted), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _histogram(queries, ids, scale, exact, low, end, step, wanted):
    """Counts of each query's scores from ``low`` to below ``end`` in bins of ``step``.  Bins
    below a task's own ``wanted``-th score cannot hold the global one and are left out."""

    def histogram(batches):
        counts = np.zeros(len(ids) * BINS, np.int64)
        base = (np.arange(len(ids)) * BINS)[:, None]
        for _, scores in _scored(batches, queries, ids, scale, exact):
            above = scores - low[:, None]
            inside = (scores >= low[:, None]) & (scores < end[:, None])
            counts += np.bincount((base + above // step)[inside], minlength=len(counts))
        counts = counts.reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < wanted[:, None]))
        yield pa.record_batch(
            [pa.array(query.astype(np.int32)), pa.array(bins.astype(np.int32)), pa.array(counts[query, bins])], names=["query", "bin", "n"]
        )

    return histogram


def _winners(queries, ids, scale, exact, limit, ties):
    """Rows that score above the limit, and the smallest ids among those at it."""

    def winners(batches):
        for some, scores in _scored(batches, queries, ids, scale, exact):
            tied = scores == limit[:, None]
            tied &= tied.cumsum(axis=1) <= ties[:, None]
            query, row = np.nonzero((scores > limit[:, None]) | tied & (limit > _OWN)[:, None])
            yield pa.record_batch([pa.array(ids[query]), pa.array(some[row]), pa.array(scores[query, row])], names=["query_id", "id", "score"])

    return winners
