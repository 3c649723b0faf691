"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction; a vector belongs to it when their inner product
is high, and similar vectors belong to common filters.  Directions are products of
two codebooks, one for each half of the (randomly rotated) dimensions, so a few
hundred codes give tens of thousands of directions, and all that a vector exceeds
are listed from the two sorted lists of code products.  Directions that share codes
catch or miss a pair together, so several sets with their own rotation and codes are used.  Vectors are compared
within each filter only, and every link is counted in the first filter that both
ends share.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.blocks import in_block_pairs
from placeweave.llm.components import connected_components
from placeweave.llm.storage import WorkTables
from placeweave.llm.vectors import as_wide, usable_rows

MEMBERS = 64
#: Filters of a set that vectors at the threshold share on average.
SHARED = 2.0
#: Part of such pairs that may share no filter of any set, and how many random ones measure it.
MISSED = 0.01
TRIALS = 2000
BLOCK = 1024


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """``id, n_links, component`` for every vector.

    Vectors link when their cosine is ``threshold`` or more; ``n_links`` counts the
    linked vectors found and ``component`` is the smallest id they reach.  Of
    links at the threshold about ``MISSED`` are missed, of closer ones fewer, and no
    link is below the threshold.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing.  Shorter vectors count as filled up with
    zeros.  Rows with a null id are left out; repeated rows of an id are one vector,
    the one that sorts first.
    """
    work = WorkTables(vectors.sparkSession)
    rows = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.col(vector_col).cast("array<double>")).alias("v")
    )
    valid = rows.mapInArrow(_valid, "id long, v array<double>")
    named = work.store("named", valid.select("id", "v", F.xxhash64("v").alias("h"), F.hash("v").alias("g")))
    groups = work.store("groups", named.groupBy("h", "g").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("v").alias("v")))
    count, width = groups.agg(F.count("*"), F.max(F.size("v"))).first()
    filters = CapFilters(width or 1, count, threshold, seed)
    listed = groups.select("first", "copies", "v").mapInArrow(filters.listed, "id long, copies long, v array<double>, filters array<int>")
    members = listed.withColumn("filter", F.explode("filters"))
    task = ["filter", "low", "high"]
    pairs = work.store(
        "pairs",
        in_block_pairs(members, "filter", "id", BLOCK)
        .select(*task, "own", "id", "copies", "v", "filters")
        .repartition(*task)
        .sortWithinPartitions(*task)
        .mapInArrow(_compare(threshold), "id long, links long, other long"),
    )
    reached = connected_components(pairs.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        groups.join(links.withColumnRenamed("id", "first"), "first", "left")
        .join(reached.withColumnRenamed("node", "first"), "first", "left")
        .select("h", "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    )
    known = named.select("id", "h", "g").join(found, ["h", "g"]).select("id", "n_links", "component")
    return rows.select("id").join(known, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def _valid(batches):
    for batch in batches:
        good, matrix = usable_rows(batch.column(1))
        yield batch.take(pa.array(good[(matrix != 0).any(axis=1)]))


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


class CapFilters:
    """Sets of random product directions, as many as ``count`` vectors need.

    The cap height lets about ``MEMBERS`` unrelated vectors into each filter.  Sets are
    added until no more than ``MISSED`` of random pairs at the threshold share no filter.
    """

    def __init__(self, width: int, count: int, threshold: float, seed: int):
        normal = NormalDist()
        self.height = normal.inv_cdf(1 - min(0.25, MEMBERS / max(count, 1)))
        at = np.linspace(self.height, self.height + 8, 4001)
        spread = (1 - threshold**2) ** 0.5
        both = sum(normal.pdf(x) * (1 - normal.cdf((self.height - threshold * x) / spread)) for x in at) * (at[1] - at[0])
        self.size = int(np.ceil((SHARED / both) ** 0.5))
        self.half = width // 2
        self.sets: list[tuple[np.ndarray, np.ndarray]] = []
        random = np.random.default_rng(seed)
        one = _unit(random.normal(size=(TRIALS, width)))
        other = random.normal(size=(TRIALS, width))
        other -= (one * other).sum(axis=1, keepdims=True) * one
        # In one dimension nothing is at right angles, and vectors that link are equal.
        other = threshold * one + spread * _unit(other) if width > 1 else one
        while len(one) > MISSED * TRIALS:
            self.sets.append((np.linalg.qr(random.normal(size=(width, width)))[0], random.normal(size=(width, self.size))))
            last = len(self.sets) - 1
            apart = [not len(np.intersect1d(a, b, True)) for a, b in zip(self._of_set(one, last), self._of_set(other, last))]
            one, other = one[apart], other[apart]

    def of(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each unit vector, the ascending numbers of all filters it exceeds."""
        return [np.concatenate(found) for found in zip(*(self._of_set(unit, k) for k in range(len(self.sets))))]

    def _of_set(self, unit: np.ndarray, number: int) -> list[np.ndarray]:
        rotation, codes = self.sets[number]
        turned = as_wide(unit, len(rotation)) @ rotation
        left = turned[:, : self.half] @ codes[: self.half]
        right = turned[:, self.half :] @ codes[self.half :]
        order = np.argsort(-right, axis=1)
        out = []
        for row in range(len(unit)):
            falling = right[row, order[row]]
            lengths = np.searchsorted(-falling, left[row] - self.height, "right")
            first = np.repeat(np.arange(self.size), lengths)
            place = np.arange(len(first)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            out.append(np.sort((number * self.size + first) * self.size + order[row, place]).astype(np.int32))
        return out

    def listed(self, batches):
        for batch in batches:
            _, matrix = usable_rows(batch.column(2))
            found = self.of(_unit(matrix)) if batch.num_rows else []
            yield pa.record_batch([*batch.columns, pa.array([f.tolist() for f in found], pa.list_(pa.int32()))], names=["id", "copies", "v", "filters"])


def _compare(threshold: float):
    def compare(batches):
        task, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if end > start:
                    now = tuple(keys[start].tolist())
                    if now != task:
                        yield from _links_of(task, held, threshold)
                        task, held = now, []
                    held.append(batch.slice(start, end - start))
        yield from _links_of(task, held, threshold)

    return compare


def _links_of(task, held, threshold):
    """Per vector, the links that this task counts, and enough of them to connect all."""
    if sum(part.num_rows for part in held) < 2:
        return
    number, low, high = task
    table = pa.Table.from_batches(held).combine_chunks()
    own, ids, copies = (table.column(k).to_numpy() for k in (3, 4, 5))
    _, matrix = usable_rows(table.column(6).chunk(0))
    linked = _cosines(matrix) >= threshold
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= own[:, None] != own
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return
    linked = linked[np.ix_(some, some)]
    filters = table.column(7).chunk(0).take(pa.array(some))
    lengths = filters.value_lengths().to_numpy()
    flat, member = filters.flatten().to_numpy(), np.repeat(np.arange(len(some)), lengths)
    earlier = flat < number
    if earlier.any():
        numbers, column = np.unique(flat[earlier], return_inverse=True)
        belongs = np.zeros((len(some), len(numbers)), np.float32)
        belongs[member[earlier], column] = 1
        linked &= belongs @ belongs.T == 0
    links = linked @ copies[some]
    nearest = np.where(linked, ids[some], np.iinfo(np.int64).max).min(axis=1)
    rows = np.flatnonzero(links)
    joined = [(int(ids[some[k]]), int(links[k]), int(nearest[k])) for k in rows]
    joined += [(a, 0, b) for a, b in _bridges(linked, ids[some])]
    if joined:
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*joined)], names=["id", "links", "other"])


def _cosines(matrix: np.ndarray) -> np.ndarray:
    unit = _unit(matrix)
    return unit @ unit.T


def _bridges(linked: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what links to each vector's smallest neighbour leave apart."""
    reached, out = np.zeros(len(ids), bool), []
    for start in range(len(ids)):
        if reached[start]:
            continue
        reached[start] = True
        waiting = [start]
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(linked[at] & ~reached)
            reached[new] = True
            out += [(int(ids[at]), int(ids[k])) for k in new]
            waiting += new.tolist()
    return out
