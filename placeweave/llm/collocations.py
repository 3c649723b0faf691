"""Phrases whose words occur together far more often than apart.

1. Every task counts the hashes of its n-grams and cuts the counts into hash
   partitions.  The summaries of a partition are merged by Misra and Gries's rule: when
   there are more counters than the capacity, all are lowered until the surplus is
   gone.  With a capacity above the partition's n-grams divided by the threshold, the
   total lowered stays below the threshold, so no frequent n-gram is lost.
2. A second pass counts exactly the n-grams that survived.  Survivors travel as a
   bitmap of bounded size; a full one lets more n-grams through to the exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.blocks import spread_lookup
from placeweave.llm.sketches import cells_for, text_bytes
from placeweave.llm.storage import WorkTables
from placeweave.llm.words import mixed, run_hashes, word_hashes

UNKNOWN = "und"
#: Bytes that end a piece, and what stands for them: a word that no UTF-8 text holds.
_ENDS, _END = b".,;:!?\x0a\x0b\x0c\x0d", b"\xff"
_TO_ENDS = bytes.maketrans(_ENDS, b"\n" * len(_ENDS))
#: Text that a task counts at a time, and n-grams in a hash partition.
_BLOCK, _PARTITION = 8_000_000, 1 << 22
_LEAST_PARTITIONS = 64
_SUMMARY = "part int, counted boolean, mass long, keys binary, counts binary"


def collocations(
    docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000
) -> DataFrame:
    """``group, rank, phrase, a, l, r, n, score``: the best phrases of each group.

    Texts have A-Z lower-cased and are split at ``.,;:!?`` and line ends into pieces, and
    those at spaces and tabs into words.  A phrase is 2 to ``longest`` words of a piece that
    occur ``a >= least`` times in the group.  Cut in two, its parts occur ``l`` and ``r``
    times, and the cut scores ``a * a / (l * r)`` in millionths, rounded down; the lowest
    cut counts, the earliest of equal ones.  A phrase is left out if a longer one that
    contains it occurs at least ``covered`` percent as often.  ``n`` is the number of words
    in the group.  Equal scores rank by ``a``, then by the bytes of the phrase.

    Null texts are empty, null groups are ``und``, and repeated rows count each time.
    Documents without phrases, and empty tables, give no rows.
    """
    work = WorkTables(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN)).alias("group"))
    grams = text_bytes(texts) * longest // 6
    parts = max(_LEAST_PARTITIONS, 1 << (grams // _PARTITION).bit_length())
    summaries = texts.mapInArrow(_summaries(longest, parts), _SUMMARY)
    frequent = _frequent(summaries, parts, max(8 * parts, cells_for(grams // least)), least)
    found = texts.mapInArrow(_frequent_phrases(longest, frequent), "group string, size int, phrase binary, count long")
    counts = work.store(
        "counts",
        found.groupBy("group", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("a")).where((F.col("size") == 0) | (F.col("a") >= least)),
    )

    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    cuts = counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = work.store("cuts", cuts.select("group", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    first = work.store("first", _with_count(cuts, counts, "left", "l"))
    both = _with_count(first, counts, "right", "r")
    wide = lambda c: F.col(c).cast("decimal(16,0)")
    scored = both.withColumns({"joint": wide("a") * wide("a") * 1_000_000, "apart": wide("l") * wide("r")}).withColumn("score", F.expr("joint div apart"))
    best = scored.groupBy("group", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = counts.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    longer = inner.groupBy("group", part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["group", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("group", F.col("a").alias("n"))
    return ranked.join(totals, "group").select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _with_count(cuts: DataFrame, counts: DataFrame, side: str, name: str) -> DataFrame:
    """``cuts`` with how often the phrase in column ``side`` occurs; common words are parts of many phrases."""
    uses = cuts.groupBy("group", side).agg(F.count("*").alias("uses"))
    table = counts.select("group", F.col("phrase").alias(side), F.col("a").alias(name)).join(uses, ["group", side])
    return spread_lookup(cuts, table, ["group", side], "uses")


def _blocks(batches, longest: int) -> Iterator[tuple[str, list[bytes], np.ndarray, list[np.ndarray]]]:
    """Words of a group with their piece ends, and for each length the hashes and starts of its n-grams."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for text, group in zip(batch.column(0), batch.column(1).to_pylist()):
            for some in _slices(text.as_py().encode("utf-8", "surrogatepass").lower().translate(_TO_ENDS)):
                waiting.setdefault(group, []).append(some)
                size += len(some)
                if size >= _BLOCK:
                    yield from (_grams(g, t, longest) for g, t in waiting.items())
                    waiting, size = {}, 0
    yield from (_grams(g, t, longest) for g, t in waiting.items())


def _slices(data: bytes) -> Iterator[bytes]:
    """A long text in parts that end with a piece."""
    at = 0
    while len(data) - at > _BLOCK:
        end = data.find(b"\n", at + _BLOCK)
        if end < 0:
            break
        yield data[at:end]
        at = end
    yield data[at:]


def _grams(group: str, texts: list[bytes], longest: int):
    words = b"\n".join(texts).replace(b"\n", b" " + _END + b" ").split()
    hashes = word_hashes(words)
    inside = hashes != np.uint64(xxhash.xxh3_64_intdigest(_END))
    own, whole, found = np.uint64(xxhash.xxh3_64_intdigest(group.encode("utf-8", "surrogatepass"))), inside, []
    for size in range(1, longest + 1):
        if size > 1:
            whole = whole[:-1] & inside[size - 1 :]
        starts = np.flatnonzero(whole)
        found.append((mixed(run_hashes(hashes, size)[starts] ^ own), starts))
    return group, words, found


def _planes(values: np.ndarray) -> bytes:
    """32-bit values, all lowest bytes first: the higher ones are mostly zero and compress well."""
    return values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _summaries(longest: int, parts: int):
    """Counts of a block's n-grams by the 32 hash bits after those that name the partition.

    A first row for each partition tells how many n-grams the block adds to it."""
    shift = np.uint64(32 - parts.bit_length() + 1)

    def summaries(batches):
        for _, _, found in _blocks(batches, longest):
            keys, counts = np.unique(np.concatenate([h for h, _ in found]) >> shift, return_counts=True)
            edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            used = np.flatnonzero(np.diff(edges))
            mass = np.add.reduceat(counts, edges[used]) if len(used) else counts[:0]
            blank = [None] * len(used)
            some = [(keys[edges[p] : edges[p + 1]] & np.uint64(0xFFFFFFFF), counts[edges[p] : edges[p + 1]]) for p in used]
            for counted, columns in ((False, (mass, blank, blank)), (True, (blank, [_planes(np.diff(k, prepend=np.uint64(0))) for k, _ in some], [_planes(np.minimum(c, 0xFFFFFFFF)) for _, c in some]))):
                yield pa.record_batch(
                    [pa.array(used, pa.int32()), pa.array([counted] * len(used), pa.bool_()), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    names=["part", "counted", "mass", "keys", "counts"],
                )

    return summaries


class FrequentKeys:
    """A Misra-Gries summary that keeps every key counted ``least`` times or more.

    ``mass`` is the sum of all counts to come."""

    def __init__(self, mass: int, least: int):
        self.capacity, self.least, self.lowered = mass // least + 1, least, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting, self.size = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self._merge()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self.waiting))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        self.keys, self.counts = keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts
        if len(self.counts) > self.capacity:
            surplus = len(self.counts) - self.capacity - 1
            lower = int(np.partition(self.counts, surplus)[surplus])
            left = self.counts > lower
            self.keys, self.counts = self.keys[left], self.counts[left] - lower
            self.lowered += lower
        self.waiting, self.size = [], 0

    def survivors(self) -> np.ndarray:
        """Keys that may have been counted ``least`` times."""
        self._merge()
        return self.keys[self.counts + self.lowered >= self.least]


def _frequent(summaries: DataFrame, parts: int, cells: int, least: int) -> np.ndarray:
    """A bitmap of ``cells`` bits, set for the highest hash bits of each n-gram that may be frequent."""
    per_part = cells // parts
    shift = np.uint64(32 - per_part.bit_length() + 1)

    def row(part: int, summary: FrequentKeys) -> pa.RecordBatch:
        bits = np.zeros(per_part, bool)
        bits[(summary.survivors() >> shift).astype(np.int64)] = True
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], names=["part", "bits"])

    def merge(batches):
        current, mass, summary = None, 0, None
        for batch in batches:
            for part, counted, more, keys, counts in zip(*(batch.column(c) for c in range(5))):
                part = part.as_py()
                if part != current:
                    if summary:
                        yield row(current, summary)
                    current, mass, summary = part, 0, None
                if not counted.as_py():
                    mass += more.as_py()
                    continue
                summary = summary or FrequentKeys(mass, least)
                summary.add(np.cumsum(_values(keys.as_py()), dtype=np.uint64), _values(counts.as_py()).astype(np.int64))
        if summary:
            yield row(current, summary)

    out = np.zeros(cells // 8, np.uint8)
    merged = summaries.repartition("part").sortWithinPartitions("part", "counted").mapInArrow(merge, "part int, bits binary").toArrow()
    for part, bits in zip(merged["part"].to_pylist(), merged["bits"]):
        out[part * per_part // 8 : (part + 1) * per_part // 8] = np.frombuffer(bits.as_buffer(), np.uint8)
    return out


def _frequent_phrases(longest: int, frequent: np.ndarray):
    """How often each block has every n-gram that may be frequent, and as size 0 its number of words."""
    shift = np.uint64(64 - (8 * len(frequent)).bit_length() + 1)

    def phrases(batches):
        for group, words, found in _blocks(batches, longest):
            for size, (hashes, starts) in enumerate(found, 1):
                cells = (hashes >> shift).astype(np.int64)
                may = (frequent[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
                _, first, counts = np.unique(hashes[may], return_index=True, return_counts=True)
                texts = [b" ".join(words[at : at + size]) for at in starts[may][first].tolist()]
                sizes = np.full(len(texts), size, np.int32)
                if size == 1:
                    texts, counts, sizes = [*texts, b""], np.append(counts, len(starts)), np.append(sizes, np.int32(0))
                yield pa.record_batch(
                    [pa.array([group] * len(texts), pa.string()), pa.array(sizes, pa.int32()), pa.array(texts, pa.binary()), pa.array(counts, pa.int64())],
                    names=["group", "size", "phrase", "count"],
                )

    return phrases
