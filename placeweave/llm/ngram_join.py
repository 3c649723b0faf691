"""Exact Jaccard join of documents on their word shingles.

1. Documents with equal shingle sets become one set, named by its smallest id.
2. Any two sets that reach the threshold share a shingle among the first
   ``n - ceil(t * n) + 1`` of each, whatever the order of shingles, as long as
   all sets use the same one.  The order here is rarest first, by a merged count
   sketch, so passages that many documents share come last.  Sets that share such
   a shingle are searched together; of shingles with the same sets one is enough.
3. The search is an R-tree over count vectors: shingles are hashed into groups, a
   set is the point of its group counts, and two sets overlap in at most the sum of
   their smaller coordinates.  Sets that may be linked by this bound, directly or
   through others, form a family.
4. Within a family, the pairs that the R-tree finds are verified on the sets.

Both searches skip pairs that are known to be connected, and cut a large group into
blocks whose pairs are separate tasks.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.blocks import in_block_pairs
from placeweave.llm.components import connected_components
from placeweave.llm.sketches import (
    SKETCH_SCHEMA,
    cells_for,
    count_levels,
    level_of,
    may_repeat,
    merged_sketch,
    repeated_bits,
    row_cells,
    sketch_batches,
    text_bytes,
)
from placeweave.llm.storage import WorkTables
from placeweave.llm.words import mixed, shingle_set

#: Most cells, of half a byte each, in the sketch that orders shingles by how common they are.
FREQUENCY_CELLS = 1 << 26
GROUPS = 256
LEAF = 32
BLOCK = 2000
#: Up to so many places in tasks (28 bytes each) are sent to the texts, larger tables are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def linked_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: Fraction = Fraction(3, 4),
) -> DataFrame:
    """``id, n_shingles, component`` for every document.

    Two documents are linked when their sets of distinct shingles have a Jaccard
    similarity of ``threshold`` or more; ``component`` is the smallest id that
    links reach.  A text with fewer words than a shingle is one shingle.  Null
    texts and texts without words have no shingles and link with nothing.  Rows
    with a null id are left out, and repeated rows of an id count as one
    document per text.  An empty table gives an empty result.
    """
    work = WorkTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    cells = cells_for(text_bytes(texts) // 48, FREQUENCY_CELLS)
    counted = texts.select("text").mapInArrow(_frequency_sketch(shingle_words, cells), SKETCH_SCHEMA)
    sets = work.store(
        "sets",
        texts.mapInArrow(
            _set_rows(shingle_words, threshold, merged_sketch(counted, cells, count_levels)),
            "id long, size long, set_a long, set_b long, point binary, keys array<long>",
        ),
    )
    filled = sets.where("size > 0")
    named = work.store("named", filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.min("point").alias("point")))
    known = work.store("known", sets.join(named.select("set_a", "set_b", "first"), ["set_a", "set_b"], "left").select("id", "size", "first"))
    together = work.store("together", _sets_to_compare(sets))
    points = in_block_pairs(together, "key", "set_a", BLOCK).join(named.withColumnRenamed("first", "id"), "set_a")
    possible = work.store("possible", _search(points, _possible_links(threshold), "key", "point"))
    work.release("sets", "together")

    families = work.store("families", connected_components(possible).withColumnsRenamed({"node": "id", "component": "family"}))
    places = work.store("places", in_block_pairs(families, "family", "id", BLOCK))
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    links = work.store("links", _search(texts.join(places, "id"), _verified_links(shingle_words, threshold), "family", "text"))

    copies = known.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links.unionByName(copies))
    counts = known.groupBy("id").agg(F.max("size").alias("n_shingles"))
    return counts.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def _sets_to_compare(sets: DataFrame) -> DataFrame:
    """``key, set_a``: the sets that share each key, for one key of those that the
    same sets share."""
    cells = cells_for(sets.agg(F.sum(F.size("keys").cast("long"))).first()[0] or 0)
    repeated = merged_sketch(sets.select("keys").mapInArrow(_key_sketch(cells), SKETCH_SCHEMA), 2 * cells, repeated_bits)
    keys = sets.select("set_a", "keys").mapInArrow(_repeated_keys(repeated), "set_a long, key long")
    mixed_set = F.xxhash64("set_a")
    lists = (
        keys.groupBy("key")
        .agg(
            F.min("set_a").alias("least"), F.max("set_a").alias("most"), F.count("*").alias("n"),
            F.sum(F.shiftrightunsigned(mixed_set, 32)).alias("upper"), F.sum(mixed_set.bitwiseAND(F.lit(0xFFFFFFFF))).alias("lower"),
        )
        .where("least < most")
        .groupBy("least", "most", "n", "upper", "lower")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    return keys.join(lists, "key").select("key", "set_a").distinct()


def _cells(shingles: np.ndarray, cells: int) -> np.ndarray:
    return shingles >> np.uint64(64 - cells.bit_length() + 1)


def _frequency_sketch(shingle_words: int, cells: int):
    def sketch(batches):
        return sketch_batches(
            (_cells(shingle_set(text, shingle_words), cells) for b in batches for text in b.column(0).to_pylist()),
            cells,
        )

    return sketch


def _set_rows(shingle_words: int, threshold: Fraction, frequency: np.ndarray):
    """Each document's set size, a 128-bit fingerprint of its set, its group counts and its rarest shingles,
    without those that the sketch shows to be in no other document."""

    def set_rows(batches):
        for batch in batches:
            rows, keys, points = [], [], []
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingle_set(text, shingle_words)
                size = len(found)
                levels = level_of(frequency, _cells(found, 2 * len(frequency)))
                rarest = np.argsort(levels, kind="stable")[: size - _ceil(threshold * size) + 1]
                keys.append(found[rarest[levels[rarest] > 0]].view(np.int64))
                points.append(_packed(_group_counts(found)))
                both = np.array([found.sum(dtype=np.uint64), mixed(found).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                rows.append((ident, size, *both.tolist()))
            columns = list(zip(*rows)) or [()] * 4
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.record_batch(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(points, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["id", "size", "set_a", "set_b", "point", "keys"],
            )

    return set_rows


def _key_sketch(cells: int):
    def sketch(batches):
        keys = (batch.column(0).flatten().to_numpy().view(np.uint64) for batch in batches)
        return sketch_batches((np.concatenate(row_cells(some, cells)) for some in keys), 2 * cells)

    return sketch


def _repeated_keys(repeated: np.ndarray):
    """One row per key that the sketch counts twice or more; keys of one document only mostly end here."""

    def rows(batches):
        for batch in batches:
            lists = batch.column(1)
            keys = lists.flatten().to_numpy()
            owners = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())
            kept = may_repeat(repeated, keys.view(np.uint64))
            yield pa.record_batch([pa.array(owners[kept]), pa.array(keys[kept])], names=["set_a", "key"])

    return rows


def _ceil(value: Fraction) -> int:
    return -(-value.numerator // value.denominator)


def _group_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def _packed(counts: np.ndarray) -> bytes:
    """One byte per group, or four if some count needs them."""
    return counts.astype(np.uint8 if counts.max() < 256 else np.int32).tobytes()


def _unpacked(point: bytes) -> np.ndarray:
    return np.frombuffer(point, np.uint8 if len(point) == GROUPS else np.int32).astype(np.int32)


def _search(members: DataFrame, find, group: str, data: str) -> DataFrame:
    """Links ``a, b`` that ``find`` sees in the ``data`` of the members placed in each task."""
    task = [group, "low", "high"]
    return (
        members.select(*task, "own", "id", data)
        .repartition(*task)
        .sortWithinPartitions(*task)
        .mapInArrow(_by_task(find), "a long, b long")
        .distinct()
    )


def _by_task(find):
    def search(batches):
        task, rows = None, []
        for batch in (whole.slice(k, 256) for whole in batches for k in range(0, whole.num_rows, 256)):
            for *now, block, ident, data in zip(*(column.to_pylist() for column in batch.columns)):
                if now != task:
                    yield from links(task, rows)
                    task, rows = now, []
                rows.append((block, ident, data))
        yield from links(task, rows)

    def links(task, rows):
        if len(rows) > 1:
            blocks, ids, data = zip(*rows)
            found = find(data, np.array(blocks) if task[1] != task[2] else None)
            if found:
                yield pa.record_batch([pa.array([ids[pair[k]] for pair in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return search


def _possible_links(threshold: Fraction):
    def find(points, blocks):
        return CountVectorTree(np.stack([_unpacked(p) for p in points]), threshold).spanning_links(blocks)

    return find


def _verified_links(shingle_words: int, threshold: Fraction):
    def find(texts, blocks):
        sets = [shingle_set(text, shingle_words) for text in texts]
        tree = CountVectorTree(np.stack([_group_counts(s) for s in sets]), threshold)
        return tree.spanning_links(blocks, Overlaps(sets))

    return find


class Overlaps:
    """Sizes of the intersections of one set with many."""

    def __init__(self, sets: list[np.ndarray]):
        numbers, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.marked = np.zeros(len(numbers), bool)

    def __call__(self, k: int, others: np.ndarray) -> np.ndarray:
        return np.concatenate([self._some(k, others[at : at + LEAF]) for at in range(0, len(others), LEAF)])

    def _some(self, k: int, others: np.ndarray) -> np.ndarray:
        own = self.flat[self.starts[k] : self.starts[k] + self.sizes[k]]
        self.marked[own] = True
        lengths = self.sizes[others]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(self.starts[others] - ends + lengths, lengths)
        overlap = np.add.reduceat(self.marked[self.flat[places]].astype(np.int64), ends - lengths)
        self.marked[own] = False
        return overlap


class CountVectorTree:
    """R-tree over the group counts of shingle sets.

    Sets are ordered by size; a leaf holds neighbours in that order and is bounded
    by its largest count in each group and by its smallest set.
    """

    def __init__(self, points: np.ndarray, threshold: Fraction):
        sizes = points.sum(axis=1)
        self.order = np.argsort(sizes, kind="stable")
        self.sizes, self.points = sizes[self.order], points[self.order]
        self.up, self.down = threshold.numerator, threshold.denominator
        self.leaves = np.arange(0, len(sizes), LEAF)
        self.corners = np.maximum.reduceat(self.points, self.leaves)
        self.smallest = self.sizes[self.leaves]

    def enough(self, overlap, size, others):
        """Whether an overlap makes the Jaccard similarity reach the threshold."""
        return self.down * overlap >= self.up * (size + others - overlap)

    def candidates(self, k: int, apart: np.ndarray) -> np.ndarray:
        """Sets before ``k`` and ``apart`` from it whose count vectors allow a link."""
        point, size = self.points[k], self.sizes[k]
        leaves = np.flatnonzero(np.logical_or.reduceat(apart, self.leaves[self.leaves < k]))
        bound = np.minimum(self.corners[leaves], point).sum(axis=1)
        leaves = leaves[self.enough(np.minimum(bound, size), size, self.smallest[leaves])]
        near = (self.leaves[leaves][:, None] + np.arange(LEAF)).ravel()
        near = near[near < k]
        near = near[apart[near]]
        return near[self.enough(np.minimum(self.points[near], point).sum(axis=1), size, self.sizes[near])]

    def spanning_links(self, blocks: np.ndarray | None = None, overlaps: Overlaps | None = None) -> list[tuple[int, int]]:
        """Links that connect all sets linked by the bound or, with ``overlaps``, by
        their true overlap; with ``blocks``, links between different blocks only."""
        blocks = None if blocks is None else blocks[self.order]
        label = np.arange(len(self.sizes))
        links = []
        for k in range(1, len(self.sizes)):
            apart = label[:k] != label[k]
            if blocks is not None:
                apart &= blocks[:k] != blocks[k]
            near = self.candidates(k, apart)
            if overlaps and len(near):
                near = near[self.enough(overlaps(self.order[k], self.order[near]), self.sizes[k], self.sizes[near])]
            for other in near:
                if label[other] != label[k]:
                    links.append((int(self.order[other]), int(self.order[k])))
                    label[label == label[other]] = label[k]
        return links
