"""Count sketches built per partition and merged slice by slice.

A sketch has ``width`` cells, cut into slices.  A task sends only the cells it
has touched, so the merge moves no empty cells, and each slice is summed as it
streams in.  The number of cells follows from the number of hashes counted, up
to a bound that keeps the merged sketch in memory.  Beyond it cells are shared
more often, which lets more hashes through to the exact step behind the sketch
and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.words import mixed

SKETCH_SCHEMA = "slice int, gaps binary"
SLICES = 4096
#: Bounds of the number of cells in a row: whole bytes in every slice, and 32 MB as a bitmap.
LEAST_CELLS, MOST_CELLS = 8 * SLICES, 1 << 28
_SECOND_ROW = np.uint64(0xC2B2AE3D27D4EB4F)
_FLUSH = 4_000_000


def cells_for(hashes: int, most: int = MOST_CELLS) -> int:
    """Cells of a row that counts so many hashes: a power of two, four cells or more for each."""
    return min(most, max(LEAST_CELLS, 1 << (4 * hashes - 1).bit_length()))


def text_bytes(texts: DataFrame) -> int:
    """Total length of the column ``text``, from which the number of words can be judged."""
    return texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def sketch_batches(cells: Iterator[np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    """Rows of the partition's sketch for a stream of cell-number arrays."""
    waiting, size = [], 0
    for some in cells:
        waiting.append(some.astype(np.uint32))
        size += len(some)
        if size >= _FLUSH:
            yield _rows(np.concatenate(waiting), width)
            waiting, size = [], 0
    if size:
        yield _rows(np.concatenate(waiting), width)


def _rows(cells: np.ndarray, width: int) -> pa.RecordBatch:
    per_slice = width // SLICES
    cells = np.sort(cells)
    edges = np.searchsorted(cells, np.arange(SLICES + 1, dtype=np.int64) * per_slice)
    used = [k for k in range(SLICES) if edges[k] < edges[k + 1]]
    return pa.record_batch(
        [
            pa.array(used, pa.int32()),
            pa.array([_gaps(cells[edges[k] : edges[k + 1]] - np.uint32(k * per_slice)) for k in used], pa.binary()),
        ],
        names=["slice", "gaps"],
    )


def _gaps(places: np.ndarray) -> bytes:
    """Sorted places as steps from one to the next, all lowest bytes first: the
    higher bytes are mostly zero and vanish when the shuffle compresses them."""
    return np.diff(places, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(gaps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(gaps, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel())


def repeated_bits(counts: np.ndarray) -> np.ndarray:
    """A packed bitmap of the cells counted twice or more."""
    return np.packbits(counts >= 2, bitorder="little")


def count_levels(counts: np.ndarray) -> np.ndarray:
    """Half a byte per cell: three levels for two doublings of its count up to about a thousand, 0 for a count of one or none."""
    levels = np.minimum(15, np.round(1.5 * np.log2(np.maximum(counts, 1)))).astype(np.uint8)
    return levels[::2] | levels[1::2] << 4


def level_of(levels: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The levels of some cells."""
    cells = cells.astype(np.int64)
    return (levels[cells >> 1] >> (4 * (cells & 1)).astype(np.uint8)) & 15


def merged_sketch(partials: DataFrame, width: int, summary: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The summed sketch of ``width`` cells, as the bytes that ``summary`` makes of each slice's counts."""
    per_slice = width // SLICES

    def row(number: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([number], pa.int32()), pa.array([summary(total).tobytes()], pa.binary())], names=["slice", "data"])

    def add(batches):
        current, total = None, np.zeros(per_slice, np.uint32)
        for batch in batches:
            for number, gaps in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != current:
                    if current is not None:
                        yield row(current, total)
                    current, total = number, np.zeros(per_slice, np.uint32)
                np.add.at(total, _places(gaps), np.uint32(1))
        if current is not None:
            yield row(current, total)

    size = len(summary(np.zeros(per_slice, np.uint32)))
    out = np.zeros(size * SLICES, np.uint8)
    found = partials.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "slice int, data binary").toArrow()
    for number, data in zip(found["slice"].to_pylist(), found["data"]):
        out[number * size : (number + 1) * size] = np.frombuffer(data.as_buffer(), np.uint8)
    return out


def row_cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash's cell in each of the two rows of a sketch of ``2 * cells``."""
    shift = np.uint64(64 - cells.bit_length() + 1)
    return hashes >> shift, (mixed(hashes * _SECOND_ROW) >> shift) + np.uint64(cells)


def may_repeat(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash was counted twice or more in both rows; never wrong on a repeated one."""
    first, second = (cells.astype(np.int64) for cells in row_cells(hashes, 4 * len(bitmap)))
    return (bitmap[first >> 3] >> (first & 7).astype(np.uint8)) & (bitmap[second >> 3] >> (second & 7).astype(np.uint8)) & 1 == 1
