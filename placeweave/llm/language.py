"""Language identification by cross-parsing.

A text is cut into phrases, each the longest stretch that occurs in a language's
sample.  A text in that language needs few of them.  Naming a phrase by its place in
the sample takes log2(sample length) bits, so phrases count by that, and the language
with the fewest bits wins.

The suffix automaton of a sample follows a text for as long as it matches.  It is kept
as a table of steps, so the stretches of many texts are parsed side by side.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bound of each language's sample: so many documents, and so many characters from a random place of each.
DOCUMENTS, CHARACTERS = 100, 250
#: Letters with a code of their own; rarer ones share the codes after them.
_OWN, _RARE = 96, 16
_BREAK, _BLANK, _FIRST = 0, 1, 2
#: Texts are parsed in stretches of so many characters, and so many characters at a time.
STRETCH = 512
_AT_ONCE = 4_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Steps from state to state; state 0 accepts exactly the stretches of ``codes``."""
    steps, links, lengths, last = [{}], [-1], [0], 0
    for code in codes:
        new, at = len(steps), last
        steps.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = links[at]
        if at >= 0:
            follow = steps[at][code]
            if lengths[at] + 1 < lengths[follow]:
                twin = len(steps)
                steps.append(dict(steps[follow]))
                links.append(links[follow])
                lengths.append(lengths[at] + 1)
                links[follow] = twin
                while at >= 0 and steps[at].get(code) == follow:
                    steps[at][code] = twin
                    at = links[at]
                follow = twin
            links[new] = follow
        last = new
    return steps


def _parser(codes: list[int], alphabet: int) -> np.ndarray:
    """For each state and code, four times the next state plus the phrases that end.

    Without a step the phrase ends and the next begins with this code, which is a phrase
    of its own if the sample lacks it."""
    steps = suffix_automaton(codes)
    start = np.full(alphabet, -1, np.int64)
    start[list(steps[0])] = list(steps[0].values())
    table = np.tile(np.where(start >= 0, 4 * start + 1, 2), (len(steps), 1))
    table[0] = np.where(start >= 0, 4 * start, 1)
    for state, known in enumerate(steps):
        table[state, list(known)] = 4 * np.fromiter(known.values(), np.int64, len(known))
    return table.astype(np.int32)


class LanguageModel:
    """Parsers of the languages in ``samples``, which maps each to some texts in it."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        seen = Counter()
        for texts in samples.values():
            for text in texts:
                seen.update(c for c in text.lower() if c.isalpha())
        ranked = sorted(seen, key=lambda c: (-seen[c], c))[:_OWN]
        self.own = np.array([ord(c) for c in ranked], np.int64)
        self.alphabet = _FIRST + len(ranked) + _RARE
        self.tables, self.bits = [], []
        for language in self.languages:
            codes = []
            for text in samples[language]:
                codes += [*self.codes(text).tolist(), _BREAK]
            self.tables.append(_parser(codes, self.alphabet))
            self.bits.append(np.log2(len(codes) + 1))

    def _code_table(self) -> np.ndarray:
        if "_codes" not in self.__dict__:
            points = np.arange(0x110000)
            self._codes = np.where(_letters(), _FIRST + len(self.own) + points % _RARE, _BLANK).astype(np.uint8)
            self._codes[self.own] = _FIRST + np.arange(len(self.own))
        return self._codes

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_codes"}

    def codes(self, text: str | None) -> np.ndarray:
        """Codes of the letters; anything between them is one blank.  Empty without letters."""
        codes = self._code_table()[_points(text or "")]
        blank = codes == _BLANK
        codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))] if len(codes) else codes
        return codes if len(codes) > 1 or (len(codes) and codes[0] != _BLANK) else codes[:0]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """The number of phrases of each text (rows) in each language (columns)."""
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        sizes = np.array([len(t) for t in texts], np.int64)
        if not sizes.sum():
            return out
        flat = np.concatenate(texts)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        within = STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        starts = (np.cumsum(sizes) - sizes)[owner] + within
        lengths = np.minimum(STRETCH, sizes[owner] - within)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, owner = starts[order], lengths[order], owner[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        for column, table in enumerate(self.tables):
            steps = table.ravel()
            state, count = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
            for at, n in enumerate(active):
                found = steps[state[:n] * self.alphabet + flat[starts[:n] + at]]
                count[:n] += found & 3
                state[:n] = found >> 2
            out[:, column] = np.bincount(owner, count + (state > 0), len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how probable it is against the others."""
        names, scores, waiting, size = [], [], [], 0
        for k, text in enumerate(texts):
            waiting.append(self.codes(text))
            size += len(waiting[-1])
            if size >= _AT_ONCE or k == len(texts) - 1:
                bits = self.phrases(waiting) * np.array(self.bits)
                best = bits.argmin(axis=1) if self.languages else np.zeros(len(waiting), int)
                chance = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -99)).sum(axis=1) if self.languages else np.zeros(len(waiting))
                known = np.array([len(w) > 0 for w in waiting]) & bool(self.languages)
                names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
                scores.append(np.where(known, chance, 0.0))
                waiting, size = [], 0
        return names, np.concatenate(scores) if scores else np.empty(0)


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents: int = DOCUMENTS, characters: int = CHARACTERS
) -> LanguageModel:
    """A model of every language in ``lang_col``, from a sample of labelled rows.

    The sample takes ``characters`` characters from each of up to ``documents`` documents
    per language, chosen by a hash of the id.  Rows without a language or without a letter
    teach nothing.
    """
    text, size = F.col(text_col).cast("string"), F.length(F.col(text_col).cast("string"))
    place = F.pmod(F.xxhash64(F.lit("place"), id_col), F.greatest(size - characters + 1, F.lit(1))).cast("int") + 1
    pieces = labelled.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}")).select(
        F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("order"), F.substr(text, place, F.lit(characters)).alias("piece")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))
    samples: dict[str, list[str]] = {}
    for row in pieces.withColumn("rank", rank).where(F.col("rank") <= documents).orderBy("lang", "rank").collect():
        samples.setdefault(row["lang"], []).append(row["piece"])
    return LanguageModel(samples)


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, language, score`` for every row, from its whole text alone.

    ``score`` is the probability of the language against the others the model knows.
    Null texts and texts without letters are ``und`` with score 0, and so is everything
    if the model knows no language.  Repeated rows and null ids are predicted like others.
    """

    def predict(batches):
        for batch in batches:
            names, scores = model.predict(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["id", "language", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(predict, "id long, language string, score double")
