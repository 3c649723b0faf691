"""Cross-parsing against greedy search in the sample, on made-up languages."""

import random

import numpy as np

from placeweave.llm import language

SYLLABLES = {"aa": ["ba", "ko", "lu", "mi", "é"], "bb": ["str", "ung", "ko", "ein", "ß"], "cc": ["語", "文", "字", "学", "生"]}


def made_up_text(rand, lang, words):
    return " ".join("".join(rand.choices(SYLLABLES[lang], k=rand.randint(1, 4))) for _ in range(words)).capitalize()


def greedy_phrases(sample, codes):
    """Phrases of one stretch, each the longest that some sample text contains."""
    count, at = 0, 0
    while at < len(codes):
        size = 1
        while at + size < len(codes) and any(bytes(codes[at : at + size + 1]) in s for s in sample):
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_equal_greedy_search():
    rand = random.Random(4)
    samples = {lang: [made_up_text(rand, lang, 30) for _ in range(3)] for lang in SYLLABLES}
    model = language.LanguageModel(samples)
    texts = ["", "x", "語", "- 5 -", made_up_text(rand, "aa", 1), made_up_text(rand, "bb", 400) + " qqq " + made_up_text(rand, "cc", 40)]
    codes = [model.codes(t) for t in texts]
    known = [[model.codes(t).tobytes() for t in samples[lang]] for lang in model.languages]
    cut = lambda c: [c[k : k + language.STRETCH].tolist() for k in range(0, len(c), language.STRETCH)]
    expected = [[sum(greedy_phrases(sample, part) for part in cut(c)) for sample in known] for c in codes]
    assert model.phrases(codes).tolist() == expected


def test_held_out_texts_and_odd_rows(spark):
    rand = random.Random(9)
    rows = [(k, made_up_text(rand, lang, rand.randint(2, 60)), lang, "x") for k, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(1000, None, "aa", "x"), (1001, "", "bb", "x"), (1002, "12 … !", "aa", "x"), (None, made_up_text(rand, "bb", 9), None, "x"), (1003, made_up_text(rand, "cc", 40_000), None, "x")]
    docs = spark.createDataFrame(rows + odd + odd[:1], "doc_id long, text string, lang string, language string")
    model = language.learn_languages(docs.where("doc_id % 2 = 0"), documents=20)
    assert model.languages == ["aa", "bb", "cc"]
    found = language.predicted_languages(docs, model).collect()
    assert len(found) == len(rows) + 6 and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["id"]: r["language"] for r in found}
    assert np.mean([by_id[k] == lang for k, _, lang, _ in rows if k % 2]) >= 0.95
    assert [by_id[k] for k in (1000, 1001, 1002, None, 1003)] == ["und", "und", "und", "bb", "cc"]


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert [tuple(r) for r in language.predicted_languages(docs, model).collect()] == [(1, "und", 0.0)]
    assert language.predicted_languages(docs.limit(0), model).collect() == []
