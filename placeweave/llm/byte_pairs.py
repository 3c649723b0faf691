"""Byte-level BPE encoding and decoding by tree reduction.

Encoded strings form a monoid: two encodings join into that of both strings.  A
string is halved until a part is short or known, and neighbours are joined again.
Only tokens near the seam can change: a growing window around it is encoded anew
until the tokens on either side of each of its ends, encoded together, stay as
they are.  Merges happen in order of rank, so a sequence in which every two
neighbours stay apart is the encoding of the whole string.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 6
_LIMIT = 250_000
_NEVER = 1 << 30


def encoded(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id, token_ids`` for every row, by the ranks in a ``.tiktoken`` file.

    Each match of ``pattern`` is encoded by itself; there are no special tokens.  Null
    and empty texts have no tokens.  Repeated rows and null ids are kept as they are.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def encode(batches):
        coder = byte_pairs(ranks)
        matches = regex.compile(pattern).findall
        for whole in batches:
            for batch in (whole.slice(k, 512) for k in range(0, whole.num_rows, 512)):
                ids = [np.frombuffer(b"".join(map(coder.__getitem__, matches(text or ""))), np.int32) for text in batch.column(1).to_pylist()]
                yield pa.record_batch([batch.column(0), _lists(ids)], names=["id", "token_ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, token_ids array<int>")


def decoded(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """The encoded rows with the bytes of their tokens, ``decoded``; null ids give null."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def decode(batches):
        pieces = {rank: token for token, rank in read_ranks(ranks).items()}
        for batch in (whole.slice(k, 256) for whole in batches for k in range(0, whole.num_rows, 256)):
            texts = [None if ids is None else b"".join([pieces[k] for k in ids]) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=["id", "token_ids", "decoded"])

    tokens = tokens.select("id", "token_ids")
    return tokens.mapInArrow(decode, f"id {tokens.schema['id'].dataType.simpleString()}, token_ids array<int>, decoded binary")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else np.empty(0, np.int32)))


def read_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=1)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One coder for all tasks that a Python worker runs, so it stays warm."""
    return BytePairs(ranks)


class BytePairs(dict):
    """The token ids of each match seen, as 32-bit bytes; emptied when full."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.ranks = read_ranks(ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.leaves: dict[bytes, tuple[int, ...]] = {}
        self.windows: dict[tuple[int, ...], tuple[int, ...]] = {}

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        known = self.ranks.get(data)
        ids = array("i", self.encode(data) if known is None else [known]).tobytes()
        if len(self) >= _LIMIT:
            self.clear()
        self[match] = ids
        return ids

    def encode(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= LEAF:
            return self.leaf(data)
        middle = len(data) // 2 // LEAF * LEAF or LEAF
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def leaf(self, data: bytes) -> tuple[int, ...]:
        known = self.leaves.get(data)
        if known is None:
            if len(self.leaves) >= _LIMIT:
                self.leaves.clear()
            known = self.leaves[data] = self.merge(data)
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded strings in a row."""
        before = after = 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            window = self.again(left[-before:] + right[:after])
            settled_left = before == len(left) or self.stay_apart(left[-before - 1], window[0])
            settled_right = after == len(right) or self.stay_apart(window[-1], right[after])
            if settled_left and settled_right:
                return left[:-before] + window + right[after:]
            before, after = before * (1 if settled_left else 2), after * (1 if settled_right else 2)

    def again(self, tokens: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the tokens' bytes in a row."""
        known = self.windows.get(tokens)
        if known is None:
            known = self.merge(b"".join([self.tokens[k] for k in tokens]))
            if len(tokens) <= 4:
                if len(self.windows) >= _LIMIT:
                    self.windows.clear()
                self.windows[tokens] = known
        return known

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether two tokens side by side are encoded as themselves."""
        return self.again((a, b)) == (a, b)

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Merge neighbours, lowest rank first and leftmost among equals."""
        ranks = self.ranks
        if len(data) > 64:
            return self._merge_long(data)
        parts = [data[k : k + 1] for k in range(len(data))]
        pairs = [ranks.get(data[k : k + 2], _NEVER) for k in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < _NEVER:
            k = pairs.index(best)
            parts[k] += parts.pop(k + 1)
            del pairs[k]
            if k < len(pairs):
                pairs[k] = ranks.get(parts[k] + parts[k + 1], _NEVER)
            if k:
                pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], _NEVER)
        return tuple([ranks[p] for p in parts])

    def _merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same by a queue of possible merges, for windows of any length."""
        ranks, size = self.ranks, len(data)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        queue = [(rank, k, k + 2) for k in range(size - 1) if (rank := ranks.get(data[k : k + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, start, end = heapq.heappop(queue)
            middle = ends[start]
            if middle < 0 or middle >= end or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, -1
            if end < size:
                starts[end] = start
                if (rank := ranks.get(data[start : ends[end]])) is not None:
                    heapq.heappush(queue, (rank, start, ends[end]))
            if start and (rank := ranks.get(data[starts[start] : end])) is not None:
                heapq.heappush(queue, (rank, starts[start], end))
        out, at = [], 0
        while at < size:
            out.append(ranks[data[at : ends[at]]])
            at = ends[at]
        return tuple(out)
