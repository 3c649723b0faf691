"""Removal of passages that occur earlier in the corpus.

A window is a run of consecutive words.  A first pass counts in a merged sketch,
never too low, how often each window may occur; a second pass groups exactly the
windows that may be repeated and keeps the earliest place of each.  All other
places of those windows are repeats, and the words under them go.

The sketch need not see every window: each window is represented by the smallest
hash among the half-length runs inside it.  Equal windows have the same
representative at the same distance from their start, so its count is never
below theirs, and neighbouring windows mostly share one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.sketches import SKETCH_SCHEMA, cells_for, may_repeat, merged_sketch, repeated_bits, row_cells, sketch_batches, text_bytes
from placeweave.llm.words import run_hashes, word_hashes

_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
#: Text for each run that the sketch counts: about six words of six bytes.
_BYTES_PER_RUN = 36


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, carry: list[str] | None = None
) -> DataFrame:
    """``id, n_words, n_removed, text`` with every repeated window's words removed.

    A word goes when a ``window``-word run that covers it also starts earlier: in a
    document with a smaller id, or before in the same one.  Runs are judged on the
    input.  The words kept are joined by single spaces.  Null and empty texts have
    no words and give an empty text.  Repeated rows of one id are one document:
    they do not count as repeats of each other.  Rows with a null id are left out.
    Columns named in ``carry`` come along unchanged in the struct ``row``.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*(F.col(c) for c in carry or [id_col])).alias("row"),
    )
    cells = cells_for(text_bytes(texts) // _BYTES_PER_RUN)
    repeated = merged_sketch(texts.select("text").mapInArrow(_sketch(window, cells), SKETCH_SCHEMA), 2 * cells, repeated_bits)
    places = texts.select("id", "text").mapInArrow(_repeated_windows(window, repeated), "a long, b long, id long, start int")
    earliest = places.groupBy("a", "b").agg(F.min(F.struct("id", "start")).alias("place"))
    originals = earliest.groupBy("place.id").agg(F.collect_list("place.start").alias("originals"))
    joined = texts.join(originals, "id", "left").select("id", "text", "originals", "row")
    row_type = joined.schema["row"].dataType.simpleString()
    out = joined.mapInArrow(_kept(window, repeated), f"id long, n_words long, n_removed long, text string, row {row_type}")
    return out if carry else out.drop("row")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _representatives(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the half-length runs, and the smallest of them in each window."""
    runs = run_hashes(words, window // 2)
    return runs, _sliding(runs, window - window // 2 + 1, np.minimum)


def _sketch(window: int, cells: int):
    def places(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = _words(text)
                if len(words) >= window:
                    runs, least = _representatives(word_hashes(words), window)
                    edge = np.zeros(window - window // 2, np.uint64)
                    chosen = runs == _sliding(np.concatenate([edge, least, edge]), len(edge) + 1, np.maximum)
                    yield np.concatenate(row_cells(runs[chosen], cells))

    return lambda batches: sketch_batches(places(batches), 2 * cells)


def _suspects(words: list[bytes], window: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and the starts of windows that the sketch counts twice or more."""
    hashes = word_hashes(words)
    if len(words) < window:
        return hashes, np.empty(0, np.int64)
    return hashes, np.flatnonzero(may_repeat(repeated, _representatives(hashes, window)[1]))


def _repeated_windows(window: int, repeated: np.ndarray):
    """Windows that may be repeated, each batch sending only its earliest of each."""

    def windows(batches):
        for batch in batches:
            parts = []
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes, starts = _suspects(_words(text), window, repeated)
                if len(starts):
                    a, b = run_hashes(hashes, window)[starts], run_hashes(hashes * _SECOND, window)[starts]
                    parts.append((a.view(np.int64), b.view(np.int64), np.full(len(starts), ident), starts.astype(np.int32)))
            if parts:
                a, b, ids, starts = map(np.concatenate, zip(*parts))
                order = np.lexsort((starts, ids, b, a))
                a, b = a[order], b[order]
                new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
                order = order[new]
                yield pa.record_batch([pa.array(x) for x in (a[new], b[new], ids[order], starts[order])], names=["a", "b", "id", "start"])

    return windows


def _kept(window: int, repeated: np.ndarray):
    def kept(batches):
        for batch in batches:
            totals, removed, texts = [], [], []
            for text, originals in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = _words(text)
                _, starts = _suspects(words, window, repeated)
                if originals.is_valid:
                    starts = np.setdiff1d(starts, originals.values.to_numpy(), assume_unique=True)
                change = np.zeros(len(words) + 1, np.int64)
                change[starts] += 1
                np.subtract.at(change, starts + window, 1)
                keep = np.cumsum(change[:-1]) == 0
                totals.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode("utf-8", "surrogatepass"))
            yield pa.record_batch(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string()), batch.column(3)],
                names=["id", "n_words", "n_removed", "text", "row"],
            )

    return kept
