"""Training-data operators against brute force, exact round trips and held-out
rows. All texts, pages and vectors here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialguard.llm import (bpe, components, grams, languages, licences, minhash, mixing, scoring,
                            toxicity, vectors, warc)

TEXTS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _prose(seed: int, words: int, syllables=("ka", "lo", "mi", "ter", "sun", "ve")) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 3), (3, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 140)} | {3: 3, 5: 3}
    assert {r.id: r.component_id for r in found.collect()} == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("slice_size", [minhash.SLICE, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(minhash, "SLICE", slice_size)
    rng, rows = random.Random(1), [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one")]
    for group in range(6):
        base = _prose(group, 80).split()
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"x{rng.random()}"
            rows.append((len(rows) + 1, " ".join(words)))
    rows.append(rows[10])
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    found = minhash.near_duplicates(spark.createDataFrame([*rows, (None, "no id")], TEXTS)).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id} == {
        i: (len(x), root[i]) for i, x in sets.items()}
    assert minhash.near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vector_links_and_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_FILTER", 20)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng, rows = np.random.default_rng(3), []
    for group in range(40):
        base = rng.standard_normal(16)
        for _ in range(5):
            rows.append((len(rows), (base + 0.06 * rng.standard_normal(16)).astype("f4").tolist(), group % 3))
    rows += [(len(rows) + i, rows[0][1], 0) for i in range(40)]
    good = len(rows)
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [math.nan] * 16, 0), (903, rows[0][1], None)]
    x, label = np.array([r[1] for r in rows[:good]], float), np.array([r[2] for r in rows[:good]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    root = np.arange(good)
    for _ in range(10):
        root = np.where(near, root[None], good).min(1)
    found = {r.vec_id: r for r in vectors.near_identical(_vectors(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert [(found[i].n_links, found[i].component_id) for i in range(good)] == [
        (near[i].sum() - 1, root[i]) for i in range(good)]
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903))

    table = _vectors(spark, rows[:good])
    got = defaultdict(list)
    for r in vectors.nearest(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for i in range(0, good, 20):
        score = x @ x[i]
        want = sorted((j for j in range(good) if j != i), key=lambda j: (-score[j], j))[:5]
        assert len(got[i]) == 5
        hits += len(set(got[i]) & set(want))
    assert hits >= 0.9 * 5 * len(range(0, good, 20))


def test_neighbours_beside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::3] = x[0] + 0.16 * x[::3]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": x.tolist()}))
    got = defaultdict(set)
    for r in vectors.nearest(table, table.where("vec_id % 20 = 0")).collect():
        got[r.query_id].add(r.vec_id)
    recall = {}
    for i in range(0, len(x), 20):
        score = x @ x[i]
        score[i] = -2
        recall[i] = len(got[i] & set(np.argsort(-score)[:20].tolist())) / 20
    assert np.mean(list(recall.values())) >= 0.9
    assert np.mean([r for i, r in recall.items() if i % 3]) >= 0.9


def test_bpe_equals_the_tokenizers_library(spark, tokenizer):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [None, "", " ", "a<|endoftext|> b  <|endoftext|>", "aaaaaaaaaaaa bbbb\n\n  x", "don't 12345 \t é漢字🎉🎉",
             "ab" * 3000, "\r\n\x00    x", *[_prose(i, 50) for i in range(20)], _prose(0, 50)]
    rows = bpe.with_token_ids(spark.createDataFrame(list(enumerate(texts)), TEXTS), tokenizer)
    found = {r.doc_id: r for r in bpe.with_decoded_text(rows, tokenizer).collect()}
    library = tokenizers.Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        assert found[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")


def test_lexicon_holds_exactly_its_words(tokenizer):
    words = [b"ing", b"ring", b"string", b"strings", b"a"]
    vocabulary = bpe.Vocabulary(tokenizer)
    lexicon = bpe.Lexicon(bpe.compile_lexicon(vocabulary, words))
    asked = [*words, b"rin", b"stringsx", b"b"]
    size = np.array([len(w) for w in asked])
    places = lexicon.places(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(size) - size, size)
    assert places.tolist() == [*[sorted(words).index(w) for w in words], -1, -1, -1]


def test_archives_read_back_whole_at_any_split(spark, tmp_path):
    same = "<p>twice</p>" * 20
    rows = [(i, f"http://x/{i}\r\nno-header: 1", _prose(i, 200)) for i in range(30)] + [
        (40, None, same), (41, "u", same), (42, "u", "short"), (43, "u", "short"), (44, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.page_records(pages), f"file://{tmp_path}/archives")
    for split in (500, 1 << 20):
        found = {r.record_id: r for r in warc.read_archives(archives, split).collect()}
        assert warc.read_archives(archives, split).count() == len(found) == len(rows)
        for i, _, html in rows:
            record = found[f"urn:page:{i}"]
            assert record.payload_bytes == len((html or "").encode())
            if i == 41:
                assert (record.record_type, record.refers_to, record.payload) == ("revisit", "urn:page:40", None)
            else:
                assert record.record_type == "response" and bytes(record.payload).decode() == (html or "")


def test_licences_need_their_sentences_in_order(spark):
    grant, condition = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-condition"]
    texts = ["Words. Licensed under CC BY-NC 4.0.\nMore words.", f"MIT\n\n{grant}\n{condition}", f"{condition}\n{grant}",
             "A permission slip.", None, "", "RELEASED under the  MIT license."]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    found = {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()}
    assert found == {0: ["CC-BY-NC-4.0"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: [], 6: ["MIT"]}


def test_licence_lines_need_no_stop_before_them(spark):
    grant = licences.SENTENCES["mit-grant"].replace(" and ", "\nand ").replace(" the ", "\n  the ")
    texts = ["mika terlo\nLicensed under CC BY-NC 4.0.", "mika\r\nLicensed under CC BY 4.0\r\nterlo",
             f"Copyright kalo\n{grant}\n\n{licences.SENTENCES['mit-condition']}",
             "It was never licensed under CC BY 4.0.", "Licensed under CC BY 4.0 or not."]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    found = {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()}
    assert found == {0: ["CC-BY-NC-4.0"], 1: ["CC-BY-4.0"], 2: ["MIT"], 3: [], 4: []}


#: As the licences' own texts word and wrap them.
PUBLISHED = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as
published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.""",
}


@pytest.mark.parametrize("sign", ["", "# ", " * ", "// "])
def test_published_licence_texts(spark, sign):
    texts = [(i, "Copyright kalo\n" + "\n".join(sign + line for line in text.split("\n")), name)
             for i, (name, text) in enumerate(PUBLISHED.items())]
    rows = licences.scan_licences(spark.createDataFrame(texts, f"{TEXTS}, name string")).collect()
    assert all(r.licences == [r.name] for r in rows)


def test_every_licence_rule_can_match(spark):
    texts = [(i, "\n".join(licences.SENTENCES[s] for s in " ".join(rule).split()), name)
             for i, (name, rule) in enumerate((n, r) for n, rules in licences.RULES.items() for r in rules)]
    rows = licences.scan_licences(spark.createDataFrame(texts, f"{TEXTS}, name string")).collect()
    assert all(r.name in r.licences for r in rows)


def test_licences_named_by_identifier(spark):
    texts = ["// SPDX-License-Identifier: Apache-2.0\npackage kalo", "# SPDX-License-Identifier: LGPL-2.1-or-later",
             "/* SPDX-License-Identifier: MIT */", "SPDX-License-Identifier: Kalo-1.0"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), TEXTS)).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [["Apache-2.0"], ["LGPL-2.1"], ["MIT"], []]


def test_mixing_reaches_its_targets(spark):
    languages_ = {"x": ("ka", "lo", "mi"), "y": ("ter", "sun", "ve")}
    rows = [(i, _prose(i, 60, languages_["x" if i % 4 else "y"]), ("x" if i % 4 else "y") if i % 3 else None)
            for i in range(400)] + [(400, None, None), (401, "", "x")]
    rated = mixing.mixing_rates(spark.createDataFrame(rows, f"{TEXTS}, lang string"), "lang", {"x": 0.5, "y": 0.5})
    x, y = rated.agg(*[F.sum(F.expr(f"mix_rate * mix_tokens * mix_posterior[{i}]")) for i in (0, 1)]).first()
    assert rated.count() == len(rows) and abs(x / (x + y) - 0.5) < 0.01
    assert abs(rated.agg(F.sum("mix_copies")).first()[0] - rated.agg(F.sum("mix_rate")).first()[0]) < 30
    assert mixing.mixing_rates(spark.createDataFrame([], f"{TEXTS}, lang string"), "lang").count() == 0


def test_word_baseline_and_byte_model(spark):
    rows = [(i, _prose(i, 40)) for i in range(60)] + [(60, None), (61, ""), (62, "Unseen WORDS")]
    found = {r.doc_id: r for r in scoring.language_model_scores(
        spark.createDataFrame(rows, TEXTS), "doc_id % 5 <> 1").collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i in tokens if i % 5 != 1 for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), total)


def test_byte_model_keeps_contexts_of_rare_texts_in_a_large_corpus(spark):
    common, rare = _prose(1, 3000), "Zygomorphic quartz vexed jumping fjords. " + _prose(2, 20)
    rows = [(i, common) for i in range(60)] + [(100, rare), (101, rare), (102, "Zygotes vex quarks; " + common[:50])]
    found = {r.doc_id: r.score for r in scoring.language_model_scores(
        spark.createDataFrame(rows, TEXTS), "doc_id <= 100").collect()}
    after = defaultdict(Counter)
    for text, copies in ((common, 60), (rare, 1)):
        line = b"\xff" * 6 + text.encode() + b"\xff"
        for i in range(6, len(line)):
            for k in range(7):
                after[line[i - k:i]][line[i]] += copies

    def chance(context, byte):
        seen, shorter = after.get(context), lambda b: chance(context[1:], b) if context else 1 / 256
        if not seen:
            return shorter(byte)
        if byte in seen:
            return (seen[byte] - 0.5) / seen.total()
        return 0.5 * len(seen) / seen.total() * shorter(byte) / (1 - sum(map(shorter, seen)))

    for i, text in rows[-3:]:
        line = b"\xff" * 6 + text.encode() + b"\xff"
        want = sum(math.log10(chance(line[k - 6:k], line[k])) for k in range(6, len(line)))
        assert found[i] == pytest.approx(want, rel=1e-4)


@pytest.mark.parametrize("exclusion", [True, False])
def test_back_off_models_sum_to_one(exclusion):
    data = np.frombuffer(_prose(0, 300).encode(), np.uint8)
    keys, n = np.unique(grams.grams(data, np.array([0, len(data)]), 2)[0], return_counts=True)
    model = grams.BackOff(grams.all_levels(keys, n, 2, distinct=not exclusion), 1, 2, 0.5, exclusion)
    for context in (b"ka", b"zz", b"a "):
        every = np.arange(256, dtype=np.uint64) | np.uint64(context[1] << 8 | context[0] << 16)
        assert (10.0 ** model.log10(every)).sum() == pytest.approx(1, abs=1e-3)


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": ("ka", "lo", "mi"), "bb": ("ter", "sün", "ve")}
    rows = [(i, _prose(i, 30, kinds[k]), k) for i, k in enumerate(list(kinds) * 60)]
    table = spark.createDataFrame(rows, f"{TEXTS}, lang string")
    odd = spark.createDataFrame([(900, None, None), (901, "12 34!", "aa"), (902, "", "aa")], f"{TEXTS}, lang string")
    found = languages.identify_languages(table.where("doc_id >= 80").unionByName(odd), table.where("doc_id < 80"))
    for r in found.collect():
        assert r.lang_pred == (r.lang if r.doc_id < 900 else "und") and r.lang_accepted == (r.doc_id < 900)
    assert languages.identify_languages(table, table.where("false")).where("lang_pred <> 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark):
    rng, rows, marks = random.Random(5), [], []
    for i in range(600):
        toxic, words = i % 5 == 0, _prose(i, 40).split()
        if toxic:
            words[rng.randrange(40)] = rng.choice(("idiot", "worthless", f"grobble{rng.choice('abcdefgh')}"))
        rows.append((i, " ".join(words)))
        marks.append((i, int(toxic)))
    table = spark.createDataFrame([*rows, (900, None), (901, "")], TEXTS)
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(table, table, labels.where("doc_id < 400")).collect()}
    wrong = [i for i, toxic in marks if i >= 400 and found[i].toxic != bool(toxic)]
    assert len(wrong) <= 4 and not found[900].toxic and not found[901].toxic
    assert toxicity.score_toxicity(table, table, labels.where("false")).where("toxic").count() == 0
