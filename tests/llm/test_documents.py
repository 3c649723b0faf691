"""Document operators against brute force, on small texts made up for the test."""

import os
import random
import re

import pytest

import corpus_pipeline
from placeweave.llm import byte_pairs, licences, ngram_join, packing, quality, repeats, word_pieces

SCHEMA = "doc_id long, text string, id string, component string, key int, n_words string, row string"


def made_up_texts(seed=5, count=60):
    """Random words, near copies of one text, shared passages, and odd rows."""
    rand = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    line = lambda n: " ".join(rand.choice(words) for _ in range(n))
    base, passage = line(90).split(), line(30)
    texts = [None, "", " \n\t", "one", "One", "one two three", "a b c d e", "x " * 3000, "   é\x1c中 \U0001f600"]
    for _ in range(count):
        copy = list(base)
        for _ in range(rand.randint(0, 5)):
            copy[rand.randrange(90)] = rand.choice(words)
        texts += [" ".join(copy), f"{line(rand.randint(1, 60))} {passage}\n{line(rand.randint(0, 9))}"]
    return [(7 * k % 983, text) for k, text in enumerate(texts)] + [(990, texts[-1]), (991, texts[-1])]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1, "z", None) for i, t in rows], SCHEMA)


def components(rows):
    sets = {}
    for ident, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[ident] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block", [2000, 7])
def test_linked_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = made_up_texts()
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in ngram_join.linked_documents(table(spark, rows)).collect()}
    assert found == components(rows)


def test_repeated_windows_equal_brute_force(spark):
    rows = made_up_texts(seed=8)
    seen, expected = set(), {}
    for ident, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[ident] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    out = repeats.without_repeats(table(spark, rows), carry=["doc_id", "text"]).collect()
    assert {r["id"]: (r["n_words"], r["n_removed"], r["text"]) for r in out} == expected
    assert {r["row"]["doc_id"]: r["row"]["text"] for r in out} == dict(rows)


def test_packing_fills_sequences_without_gaps(spark):
    rows = made_up_texts(count=150)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.packed_pieces(table(spark, rows), file, capacity=512).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    lengths = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["id"], []).append((p["piece"], p["start"], p["length"]))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert {i: [(k, a, min(512, n - a)) for k, a in enumerate(range(0, n, 512))] for i, n in lengths.items()} == {i: sorted(v) for i, v in by_doc.items()}
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    room = []  # first fit by falling length, one document at a time
    for length in sorted((n for *_, n in (p for v in by_doc.values() for p in v)), reverse=True):
        at = next((k for k, free in enumerate(room) if free >= length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else 512) - length]
    assert len(by_sequence) <= 1.01 * len(room) + 1


def test_byte_pairs_equal_tiktoken_and_round_trip(spark):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as data:
        ranks = byte_pairs.read_ranks(data.read())
    reference = tiktoken.Encoding("reference", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*made_up_texts(count=5), (995, "a" * 3001), (996, "it's  <|endoftext|> =====" * 40), (996, "again")]
    out = byte_pairs.decoded(byte_pairs.encoded(table(spark, rows), file), file).collect()
    assert sorted((r["id"], r["token_ids"], bytes(r["decoded"])) for r in out) == sorted(
        (i, reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows
    )


def test_token_counts_equal_greedy_cutting(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as data:
        pieces = byte_pairs.read_ranks(data.read())

    def greedy(word):
        count = 0
        while word:
            word = word[next(k for k in range(min(len(word), 128), 0, -1) if word[:k] in pieces or k == 1) :]
            count += 1
        return count

    rows = made_up_texts(count=5)
    out = {r["id"]: r["n_tokens"] for r in word_pieces.token_counts(table(spark, rows), file).collect()}
    assert out == {i: sum(greedy(b" " + w) for w in (t or "").encode().split()) for i, t in rows}


def test_quality_on_held_out_documents(spark):
    rand = random.Random(2)
    rows, labels = [], []
    for k in range(600):
        good = rand.random() < 0.7
        words = ["".join(rand.choice("aeiorst") for _ in range(rand.randint(2, 8))) for _ in range(40)]
        rows.append((k, " ".join(w if good else w.upper() + "!!" for w in words), "de", f"s{k % 9}", None if k % 5 else 40))
        labels.append((k, int(good)))
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None), (1001, "", "", "", 0)], "doc_id long, text string, lang string, source string, n_chars int")
    known = spark.createDataFrame(labels[:300], "doc_id long, quality int")
    kept = {r["id"]: r["keep"] for r in quality.quality_scores(docs, known).collect()}
    assert len(kept) == 602
    assert sum(kept[k] == bool(good) for k, good in labels[300:]) >= 0.98 * 300
    assert all(r["keep"] for r in quality.quality_scores(docs, known.limit(0)).collect())


def test_licence_rules(spark):
    rows = [
        (1, "Some text\nReleased under the MIT License."),
        (2, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
        (3, "All rights reserved.\nLicensed under the Apache License, Version 2.0."),
        (4, None),
        (5, ""),
        (6, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
            "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
        (7, "We discuss the MIT License."),
    ]
    found = {r["id"]: r["licences"] for r in licences.licence_scan(table(spark, rows)).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["Apache-2.0", "All rights reserved"], 4: [], 5: [], 6: ["GPL-3.0"], 7: []}


MIT = """The MIT License (MIT)
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to
the following conditions:

The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.
"""
GNU = "# Tool is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n"


@pytest.mark.parametrize("end", ["", "\nMore text follows.", "\n\nMore text"])
def test_licence_texts_as_they_are_wrapped(spark, end):
    texts = {
        MIT: ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": ["CC-BY-NC-3.0"],
        "This program is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        GNU.format("General Public License", "2"): ["GPL-2.0"],
        GNU.format("Lesser General Public License", "2.1"): ["LGPL-2.1"],
        GNU.format("Affero General Public License", "3"): ["AGPL-3.0"],
        "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["LGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed": ["MPL-2.0"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': ["Apache-2.0"],
        "This is not licensed under the MIT License.": [],
        "We ask whether it is licensed under the MIT License.": [],
    }
    rows = [(k, text + end) for k, text in enumerate(texts)]
    found = {r["id"]: r["licences"] for r in licences.licence_scan(table(spark, rows)).collect()}
    assert found == dict(enumerate(texts.values()))


@pytest.mark.parametrize("start,end", [("", ""), ("# Tool\n\nIt parses text.\n\n", "\n\nThanks to everyone."), ("It parses text. ", "\nMore text")])
def test_everyday_licence_notices(spark, start, end):
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": ["MIT"],
        "Licensed under the MIT license (http://www.opensource.org/licenses/mit-license.php)": ["MIT"],
        "Distributed under the [Apache 2.0 License](https://www.apache.org/licenses/LICENSE-2.0). See `LICENSE` for more.": ["Apache-2.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
        "Requests is released under the ISC License.": ["ISC"],
        "React is MIT licensed.": ["MIT"],
        "License: BSD-3-Clause": ["BSD-3-Clause"],
        "This is not licensed under the MIT License.": [],
        "What is licensed under the MIT License?": [],
        "React is not MIT licensed.": [],
        "She studied at MIT.": [],
        "The license of MIT courses differs from the GPL version 3.": [],
        "We compare the MIT License with the Apache License, Version 2.0.": [],
    }
    found = {r["id"]: r["licences"] for r in licences.licence_scan(table(spark, [(k, start + t + end) for k, t in enumerate(texts)])).collect()}
    assert found == dict(enumerate(texts.values()))


def test_licence_tags_and_headings(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;": ["GPL-2.0"],
        "x = 1  # SPDX-License-Identifier: Apache-2.0 OR MIT\ny = 2": ["MIT", "Apache-2.0"],
        "## License\n\nMIT\n": ["MIT"],
        "License\n-------\n\nMIT © Jane Doe\n\nMore": ["MIT"],
        "## License\n[MIT](LICENSE)": ["MIT"],
        "## License\n\nAsk us first.\n\nMIT\n": [],
        "## Universities\n\nMIT\n": [],
    }
    found = {r["id"]: r["licences"] for r in licences.licence_scan(table(spark, list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_both_bsd_licences_in_one_text(spark):
    two = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
        "   and/or other materials provided with the distribution.\n"
    )
    three = two + "3. Neither the name of Tools Inc. nor the names of its contributors may be used to endorse or promote products\n   derived from this software without specific prior written permission.\n"
    rows = [(1, two), (2, three), (3, f"{three}\n{two}"), (4, f"{two}\n{three}")]
    found = {r["id"]: r["licences"] for r in licences.licence_scan(table(spark, rows)).collect()}
    both = ["BSD-3-Clause", "BSD-2-Clause"]
    assert found == {1: both[1:], 2: both[:1], 3: both, 4: both}


def test_documents_without_id_stay_whole_among_repeats(spark):
    passage = " ".join(f"w{k}" for k in range(80))
    rows = [(1, passage, len(passage)), (2, passage, len(passage)), (None, passage, len(passage)), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = [tuple(r) for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()]
    assert len(found) == 4 and rows[0] in found and rows[1] not in found
    assert [r for r in found if r[0] is None and r[1]] == [rows[2]] and rows[3] in found


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).limit(0)
    files = os.environ["TOKENIZER_DIR"]
    for out in (
        ngram_join.linked_documents(none),
        repeats.without_repeats(none),
        packing.packed_pieces(none, os.path.join(files, "word_bpe_49k.json")),
        byte_pairs.encoded(none, os.path.join(files, "byte_bpe_multi_50k.tiktoken")),
        word_pieces.token_counts(none, os.path.join(files, "byte_bpe_multi_50k.tiktoken")),
        licences.licence_scan(none),
    ):
        assert out.count() == 0
