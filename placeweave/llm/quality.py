"""Document quality by co-training two views.

One classifier sees only the text, the other only the page metadata.  Both start
from labelled documents.  In each round they score a pool of unlabelled documents,
and each hands the ones it is sure of to the other as further examples.  At the
end their scores are calibrated together on labelled documents that neither has
seen, and the combined score decides.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED = 10_000
POOL = 10_000
ROUNDS = 4
SURE = 0.98
#: Losing a clean document costs more than keeping a bad one.
KEEP_FROM = 0.25
_SLOTS = 64
_WEAK = 100
#: Rows that training turns into double precision at a time.
_BLOCK = 1000

#: Kind of each byte: letters by case, digits, bytes of other scripts, and white space; each punctuation mark is its own kind.
_KINDS = np.zeros(256, np.int64)
for _byte in range(256):
    _char = chr(_byte)
    _KINDS[_byte] = (
        0 if _byte in (9, 11, 12, 13, 32) else 1 if _byte == 10 else 2 if "a" <= _char <= "z" else 3 if "A" <= _char <= "Z"
        else 4 if "0" <= _char <= "9" else 5 if _byte >= 128 else 6 + (_byte * 7) % 18
    )
_KIND_COUNT = 24


def text_features(text: str | None) -> np.ndarray:
    """How often each kind of character follows each other one, and words repeat the
    word before them, over the whole text.  Short texts give weak evidence."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1] * _KIND_COUNT + kinds[1:], minlength=_KIND_COUNT**2) if len(kinds) > 1 else np.zeros(_KIND_COUNT**2)
    words = data.split()
    repeated = sum(map(eq, words, words[1:])) / (len(words) + 5)
    weak = _WEAK / (len(kinds) + _WEAK)
    return np.append(np.sqrt(pairs / (len(kinds) + _WEAK)), [3 * np.sqrt(repeated), 3 * weak])


def metadata_features(values: list) -> np.ndarray:
    """One slot per value of each column; numbers by their order of magnitude."""
    out = np.zeros(_SLOTS * len(values))
    for k, value in enumerate(values):
        if isinstance(value, (int, float)):
            value = int(np.log2(abs(value) + 1)) if np.isfinite(value) else None
        out[k * _SLOTS + xxhash.xxh32_intdigest(repr(value)) % _SLOTS] = 1
    return out


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _BLOCK + 1)


def fit(features: np.ndarray, labels: np.ndarray, rows: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on some rows by Newton steps, a block of rows at a time;
    the last weight is the constant."""
    weights, penalty = np.zeros(features.shape[1] + 1), np.full(features.shape[1] + 1, ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        slope, curve = penalty * weights, np.diag(penalty)
        for some in _blocks(rows):
            x = np.hstack([features[some], np.ones((len(some), 1))])
            p = probability(x @ weights)
            slope += x.T @ (p - labels[some])
            curve += (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _score(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


def _scores(view: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.concatenate([_score(view[some], weights) for some in _blocks(rows)])


def co_train(views: list[np.ndarray], labels: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each view and of their combination.

    ``views`` hold a feature row per document, ``labels`` 1, 0 or, for the pool, -1.
    """
    known = np.flatnonzero(labels >= 0)
    held_out, seeds, pool = known[::4], np.setdiff1d(known, known[::4]), np.flatnonzero(labels < 0)
    taught = [labels.astype(float), labels.astype(float)]
    for turn in range(ROUNDS + 1):
        weights = []
        for view, own in zip(views, taught):
            rows = np.concatenate([seeds, pool[own[pool] >= 0]])
            weights.append(fit(view, own, rows))
        if turn == ROUNDS:
            break
        for view, own, other in zip(views, weights, reversed(taught)):
            sure = probability(_scores(view, own, pool))
            other[pool[sure >= SURE]] = 1
            other[pool[sure <= 1 - SURE]] = 0
    scores = np.stack([_scores(view, own, held_out) for view, own in zip(views, weights)], axis=1)
    return weights, fit(scores, labels[held_out].astype(float), np.arange(len(scores)), ridge=0.1)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata_cols: tuple[str, ...] = ("lang", "source", "n_chars"),
    label_col: str = "quality",
    labelled: int = LABELLED,
    pool: int = POOL,
    keep_from: float = KEEP_FROM,
) -> DataFrame:
    """``id, text_score, metadata_score, quality, keep`` for every row.

    The classifiers are fitted on at most ``labelled`` labelled and ``pool``
    unlabelled documents, chosen by a hash of the id.  All documents are scored on
    their whole text.  ``quality`` is the probability of the label 1, and ``keep``
    says whether it is ``keep_from`` or more.  If the labels do not hold both classes,
    every document gets quality 1.  Null and empty texts have no text features and
    null metadata count as a value of their own.  Repeated rows and null ids are
    scored like others.
    """
    source = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.struct(*(F.col(c) for c in metadata_cols)).alias("metadata")
    )
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(label_col).cast("int").alias("label"))
    order = [F.xxhash64("id"), "id"]
    chosen = known.orderBy(*order).limit(labelled)
    unlabelled = source.select("id").where("id is not null").join(known, "id", "left_anti").withColumn("label", F.lit(-1)).orderBy(*order).limit(pool)
    examples = source.join(F.broadcast(chosen.unionByName(unlabelled)), "id").mapInArrow(_examples, "id long, label int, text array<float>, metadata array<float>")
    table = examples.toArrow()
    by_id = np.argsort(table["id"].to_numpy(), kind="stable")
    given = table["label"].to_numpy()[by_id]
    model = None
    if {0, 1} <= set(given[given >= 0][::4].tolist()) and {0, 1} <= set(np.delete(given[given >= 0], slice(None, None, 4)).tolist()):
        views = [np.concatenate([c.flatten().to_numpy() for c in table[v].chunks]).reshape(len(given), -1)[by_id] for v in ("text", "metadata")]
        del table
        model = co_train(views, given)
        del views

    def score(batches):
        for batch in batches:
            count = batch.num_rows
            scores, combined = np.full((count, 2), np.nan), np.ones(count)
            if model and count:
                for k, features in enumerate(_features(batch.column(1), batch.column(2))):
                    scores[:, k] = _score(features, model[0][k])
                combined = probability(_score(scores, model[1]))
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c) for c in (*probability(scores).T.copy(), combined, combined >= keep_from))],
                names=["id", "text_score", "metadata_score", "quality", "keep"],
            )

    return source.mapInArrow(score, "id long, text_score double, metadata_score double, quality double, keep boolean")


def _features(texts: pa.Array, metadata: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.stack([text_features(t.as_py()) for t in texts]),
        np.stack([metadata_features(list(m.values())) for m in metadata.to_pylist()]),
    )


def _examples(batches):
    for batch in batches:
        if batch.num_rows:
            columns = [pa.array(list(f.astype(np.float32)), pa.list_(pa.float32())) for f in _features(batch.column(1), batch.column(2))]
            yield pa.record_batch([batch.column(0), batch.column(3), *columns], names=["id", "label", "text", "metadata"])
