"""Packing of tokenised documents into sequences of a fixed length.

Lengths, not documents, are planned: there are at most ``capacity`` of them, so a
histogram of any corpus fits on the driver.  The plan is a linear grouping scheme:

- the larger pieces, in order of length, are cut into groups of equal size, and
  each piece counts as long as the longest of its group;
- these few sizes are combined into well-filled configurations;
- the actual pieces take the places of their group, which leaves some more room;
- the small pieces go where they fit best.

Every step works on runs of sequences that are filled alike.  A piece finds its
place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.storage import WorkTables

CAPACITY = 2048
SIZES = 256
SMALL = 16
_RANK_BITS = 48
_STOP = re.compile(rb"(?<=[a-z])([,.])(?=\s)")


def packed_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece.

    A document is its token ids and then ``end_id``.  Documents longer than
    ``capacity`` are cut into pieces of that length, the last one shorter; all others
    are one piece.  Null and empty texts are the end id alone.  Every row is packed,
    also repeated rows and rows with a null id.  An empty table gives an empty result.
    """
    work = WorkTables(docs.sparkSession)
    with open(tokenizer_file, "rb") as file:
        tokenizer = file.read()
    pieces = work.store(
        "pieces",
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
            _cut(tokenizer, capacity, end_id),
            "id long, piece int, start long, length long, ids_crc32 long, part int, nth long",
        ),
    )
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["length", "part"])
        .select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
        .mapInArrow(
            _placed(packing_plan(histogram)),
            "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )


class ChunkIds(dict):
    """Token ids, as 32-bit bytes, of texts without white space.

    The tokenizer drops white space and never joins what it separates, so a text's
    ids are those of its chunks in a row.
    """

    def __init__(self, tokenizer: bytes, limit: int = 800_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.limit = limit

    def learn(self, chunks: set[bytes]) -> None:
        if len(self) > self.limit:
            self.clear()
        new = list(chunks.difference(self))
        found = self.tokenizer.encode_batch_fast([c.decode() for c in new], add_special_tokens=False)
        self.update(zip(new, (array("I", e.ids).tobytes() for e in found)))


@lru_cache(maxsize=1)
def chunk_ids(tokenizer: bytes) -> ChunkIds:
    """One table for all tasks that a Python worker runs, so it stays warm."""
    return ChunkIds(tokenizer)


def _chunks(text: str) -> list[bytes]:
    """Chunks in the form that most texts share: the tokenizer ignores case (but not in
    its own special tokens) and always parts a word from the stop at its end."""
    data = text.encode()
    return (data if b"<|" in data else _STOP.sub(rb" \1", data.lower())).split()


def _cut(tokenizer: bytes, capacity: int, end_id: int):
    def cut(batches):
        known = chunk_ids(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for whole in batches:
            for batch in (whole.slice(k, 256) for k in range(0, whole.num_rows, 256)):
                chunks = [_chunks(text or "") for text in batch.column(1).to_pylist()]
                known.learn(set().union(*chunks))
                rows = []
                for ident, words in zip(batch.column(0).to_pylist(), chunks):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((ident, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return cut


def _placed(plan: np.ndarray):
    """Look up each piece's sequence and offset by its length and rank."""
    starts = (plan[:, 0] << _RANK_BITS) + plan[:, 1]
    order = np.argsort(starts)
    starts, plan = starts[order], plan[order]

    def placed(batches):
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            run = np.searchsorted(starts, (length << _RANK_BITS) + rank, "right") - 1
            sequence = plan[run, 3] + rank - plan[run, 1]
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(sequence), pa.array(plan[run, 4])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return placed


class _Sequences:
    """Runs of sequences by the room they have left, and where lengths were put."""

    def __init__(self, capacity: int):
        self.capacity, self.used, self.mask = capacity, 0, 0
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.placements: list[tuple[int, int, int, int, int]] = []

    def open(self, count: int) -> tuple[int, int, int]:
        self.used += count
        return self.used - count, count, self.capacity

    def put(self, length: int, rank: int, run: tuple[int, int, int], count: int) -> list[tuple[int, int, int]]:
        """Put ``count`` pieces into the run's first sequences, one each: the filled part and the rest."""
        first, size, room = run
        self.placements.append((length, rank, count, first, self.capacity - room))
        return [(first, count, room - length), *([(first + count, size - count, room)] if count < size else [])]

    def give_back(self, run: tuple[int, int, int]) -> None:
        first, count, room = run
        self.runs[room].append((first, count))
        self.mask |= 1 << room

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take a run with the least room that is enough."""
        fitting = self.mask >> length
        if not fitting:
            return None
        room = length + (fitting & -fitting).bit_length() - 1
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            self.mask ^= 1 << room
        return first, count, room


def packing_plan(histogram: np.ndarray) -> np.ndarray:
    """Rows ``length, first rank, count, first sequence, offset`` for a histogram of
    piece lengths (its last entry counts the pieces that fill a sequence)."""
    capacity = len(histogram) - 1
    sequences = _Sequences(capacity)
    if histogram[capacity]:
        sequences.put(capacity, 0, sequences.open(int(histogram[capacity])), int(histogram[capacity]))
    groups = _equal_groups(histogram, capacity // SMALL)
    for sizes, times in _configurations(groups, capacity):
        runs = [sequences.open(times)]
        for group in sizes:
            filled = []
            for run in runs:
                while run:
                    length, rank, count = groups[group].pop()
                    taken = min(count, run[1])
                    if taken < count:
                        groups[group].append((length, rank + taken, count - taken))
                    done, *rest = sequences.put(length, rank, run, taken)
                    filled.append(done)
                    run = rest[0] if rest else None
            runs = filled
        for run in runs:
            sequences.give_back(run)
    for length in range(capacity // SMALL, 0, -1):
        rank, left = 0, int(histogram[length])
        while left:
            run = sequences.tightest(length) or sequences.open(-(-left // (capacity // length)))
            taken = min(left, run[1])
            for part in sequences.put(length, rank, run, taken):
                sequences.give_back(part)
            rank, left = rank + taken, left - taken
    return np.array(sequences.placements, np.int64).reshape(-1, 5)


def _equal_groups(histogram: np.ndarray, small: int) -> list[list[tuple[int, int, int]]]:
    """The larger pieces from long to short in groups of equal size, each a stack of
    ``length, rank, count`` whose longest piece lies at the bottom."""
    total = int(histogram[small + 1 : -1].sum())
    room = size = max(1, -(-total // SIZES))
    groups: list[list[tuple[int, int, int]]] = [[]]
    for length in range(len(histogram) - 2, small, -1):
        rank, left = 0, int(histogram[length])
        while left:
            if not room:
                groups.append([])
                room = size
            taken = min(left, room)
            groups[-1].append((length, rank, taken))
            rank, left, room = rank + taken, left - taken, room - taken
    return groups if total else []


def _configurations(groups: list[list[tuple[int, int, int]]], capacity: int):
    """Combinations of group sizes, each with how many sequences to fill that way.

    The longest size left is completed by the sizes that fill most of the rest.
    """
    sizes = [group[0][0] for group in groups]
    left = [sum(count for *_, count in group) for group in groups]
    for longest in range(len(groups)):
        while left[longest]:
            left[longest] -= 1
            room = capacity - sizes[longest]
            reached, steps = 1, []
            limit = (1 << (room + 1)) - 1
            for group in range(longest, len(groups)):
                for _ in range(min(left[group], room // sizes[group])):
                    wider = (reached | reached << sizes[group]) & limit
                    if wider == reached:
                        break
                    steps.append((group, reached))
                    reached = wider
            left[longest] += 1
            chosen, total = [longest], reached.bit_length() - 1
            for group, before in reversed(steps):
                if not before >> total & 1:
                    chosen.append(group)
                    total -= sizes[group]
            uses = {group: chosen.count(group) for group in chosen}
            times = min(left[group] // n for group, n in uses.items())
            for group, n in uses.items():
                left[group] -= n * times
            yield chosen, times
