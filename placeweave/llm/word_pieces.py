"""Token counts by a longest-match automaton.

A word is cut greedily into the longest vocabulary pieces.  The automaton is the
trie of the vocabulary; where a word leaves the trie, a failure link leads to the
state after the pieces that are now certain, and says how many they are.  So a
word is counted in one pass over its bytes, without building any piece.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.byte_pairs import read_ranks


def token_counts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_tokens`` for every row.

    Words are separated by white space and carry one space in front, as the pieces of
    a byte-level vocabulary (``.tiktoken``) do.  Null and empty texts count 0.
    Repeated rows and null ids are kept as they are.
    """
    with open(vocabulary_file, "rb") as file:
        data = file.read()

    def count(batches):
        lengths = PieceCounter(read_ranks(data))
        for batch in batches:
            words = tokens = None
            words, tokens = [], []
            for text in batch.column(1).to_pylist():
                own = (text or "").encode().split()
                words.append(len(own))
                tokens.append(sum(map(lengths.__getitem__, own)))
            yield pa.record_batch([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["id", "n_words", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_tokens long")


class PieceCounter(dict):
    """Number of pieces of each word seen; emptied when full.

    ``steps[state << 8 | byte]`` leads down the trie; ``fail`` and ``popped`` are a
    state's failure link and the pieces it completes; ``rest`` counts the pieces of a
    word that ends in the state.
    """

    def __init__(self, vocabulary, limit: int = 500_000):
        super().__init__()
        self.limit = limit
        self.steps: dict[int, int] = {}
        complete = [True]
        for piece in [*vocabulary, *(bytes([b]) for b in range(256))]:
            state = 0
            for byte in piece:
                state = self.steps.setdefault(state << 8 | byte, len(complete))
                if state == len(complete):
                    complete.append(False)
            complete[state] = True
        size = len(complete)
        self.fail, self.popped, self.rest = [0] * size, [0] * size, [0] * size
        below: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for key, state in self.steps.items():
            below[key >> 8].append((key & 255, state))
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, state in below[parent]:
                if complete[state]:
                    self.popped[state] = 1
                else:
                    self.fail[state], popped = self._step(self.fail[parent], byte)
                    self.popped[state] = self.popped[parent] + popped
                self.rest[state] = self.popped[state] + self.rest[self.fail[state]]
                waiting.append(state)

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and how many pieces became certain."""
        popped = 0
        while (following := self.steps.get(state << 8 | byte)) is None:
            popped += self.popped[state]
            state = self.fail[state]
        return following, popped

    def __missing__(self, word: bytes) -> int:
        steps, fail, popped = self.steps, self.fail, self.popped
        state, count = steps[32], 0
        for byte in word:
            while (following := steps.get(state << 8 | byte)) is None:
                count += popped[state]
                state = fail[state]
            state = following
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = count + self.rest[state]
        return count
