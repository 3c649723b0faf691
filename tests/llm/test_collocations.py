"""Collocations against brute force, on short texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from placeweave.llm import collocations

SCHEMA = "doc_id long, text string, lang string, size int, phrase string, a string"


def made_up_docs(seed=6, count=250):
    rand = random.Random(seed)
    words = ["the", "of", "New", "york", "city", "Ünal", "a", "x-1", "\x1c", "中文", *(f"w{k}" for k in range(30))]
    ends = [" ", " ", " ", " ", "\t ", ". ", ", ", "\n", "!?", "\r\n"]
    docs = []
    for k in range(count):
        text = ""
        for _ in range(rand.randint(0, 60)):
            word = "New York city" if rand.random() < 0.05 else "Red  Cross" if rand.random() < 0.05 else rand.choice(words)
            text += word + rand.choice(ends)
        docs.append((k, text, rand.choice(["en", "en", "de", None])))
    return docs + [(1000, None, "en"), (1001, "", "fr"), (1002, "alone", "es"), (1003, "very long " * 3000, "en"), (None, "no id", "en"), docs[0], docs[0]]


def brute_force(docs, least, top):
    counts = {}
    for _, text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                own.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found, n = [], sum(v for p, v in f.items() if len(p) == 1)
        phrases = {p: v for p, v in f.items() if len(p) > 1 and v >= least}
        for p, a in phrases.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * v >= 50 * a for q, v in phrases.items()):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, top", [(8_000_000, 2000), (300, 7)])
def test_phrases_equal_brute_force(spark, monkeypatch, block, top):
    monkeypatch.setattr(collocations, "_BLOCK", block)
    docs = made_up_docs()
    table = spark.createDataFrame([(*d, 1, "x", "y") for d in docs], SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in collocations.collocations(table, top=top).collect())
    assert found and found == brute_force(docs, 10, top)


def test_summaries_keep_every_frequent_key():
    rand = np.random.default_rng(2)
    keys = np.concatenate([np.repeat(np.arange(40), 10), rand.integers(100, 1 << 40, 20_000), np.full(5000, 77)]).astype(np.uint64)
    rand.shuffle(keys)
    summary = collocations.FrequentKeys(len(keys), 10)
    for some in np.array_split(keys, 50):
        summary.add(*np.unique(some, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    survivors = summary.survivors()
    assert 0 < summary.lowered < 10 and {*range(40), 77} <= set(survivors.tolist()) and len(survivors) < 500


def test_an_empty_table_gives_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
