"""Each corpus operator against a plain rewrite of its definition, on rows made up here."""

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rota.llm import jobs
from rota.llm.chunks import kept_by_worker
from rota.llm.encoding import decode_documents, encode_documents
from rota.llm.language_model import history, score_texts
from rota.llm.licenses import licenses, scan_licenses
from rota.llm.near_documents import link_documents
from rota.llm.near_vectors import link_vectors
from rota.llm.packing import digest_pieces, pack, pack_documents
from rota.llm.personal_data import mask_personal_data, personal_spans
from rota.llm.pieces import PieceEncoder
from rota.llm.quality import keep_good, learn_quality, score_quality
from rota.llm.token_counts import count_tokens
from rota.llm.vector_search import top_k
from rota.llm.words import hashed_words

# Made up for the tests: odd white space, marks, signs of several scripts, and token strings inside texts.
ODD_TEXTS = [None, "", " ", "\n\n a\n \nb", "a\tb \t c", "x<|endoftext|> y", "İΣΑΣ ẞ é", "q" * 3000, "　a\xa0b", "日本語 😀 ﬁ", "▁▁a ▁",
             "\x00\x1c z", "1,234 5.6", "a a a a a a a a", "same words here now and then", "same words here now and then"]
DOCS = "doc_id long, text string, lang string, digest string, n_tokens string, n_chars long"


def mixed_texts(n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choice(" \n\tabcdeéΣ'sT1.,日▁😀́<|>") for _ in range(rng.randrange(60))) for _ in range(n)]


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", "y", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS + mixed_texts(200)).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return [t or "" for t in ODD_TEXTS + mixed_texts(200)]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


# --- tokenizers

def test_pieces_equal_the_library(texts):
    encoder = PieceEncoder(jobs.tokenizer_file("piece_bpe_32k.model"))
    letters = random.Random(1)
    for text in texts + ["".join(letters.choice("thean ") for _ in range(50)) for _ in range(500)]:
        ids = encoder.encode(text)
        assert ids == encoder.model.encode(text)
        assert encoder.decode(ids) == encoder.model.decode(ids)


def test_encoders_are_kept_until_their_file_changes(tmp_path):
    file = tmp_path / "words"
    file.write_text("one")
    read = lambda path: [Path(path).read_text()]
    first = kept_by_worker(read, str(file))
    assert first == ["one"] and kept_by_worker(read, str(file)) is first
    file.write_text("two")
    os.utime(file, ns=(1, 1))
    assert kept_by_worker(read, str(file)) == ["two"]


def test_encoded_documents_decode_again(odd, empty, texts):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    found = {r.doc_id: r.text for r in decode_documents(encode_documents(odd, path), path).collect()}
    assert all(found[i] == t.replace("▁", " ") for i, t in enumerate(texts))
    assert encode_documents(empty, path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library_and_are_kept(spark, odd, empty, texts, tmp_path, name):
    path, cache = jobs.tokenizer_file(name), str(tmp_path / "cache")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(odd, path, cache).collect()}
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    else:
        import sentencepiece

        count = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    assert found == {i: (len(t.encode()), count(t)) for i, t in enumerate(texts)}
    stored = spark.read.parquet(cache).count()
    assert stored == len(set(texts))
    assert count_tokens(odd.union(odd), path, cache).count() == 2 * len(texts)
    assert count_tokens(empty, path, cache).count() == 0
    assert spark.read.parquet(cache).count() == stored


def test_packing_holds_every_token_once(odd, empty, texts):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    packed = pack_documents(odd, path, window=64)
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in digest_pieces(packed).collect()}
    for r in packed.collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text, add_special_tokens=False).ids + [0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids == ids[at:at + r.length]
            assert digests[i, r.start] == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    short = 0
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [0, *itertools.accumulate(r.length for r in rows)][:-1]
        total = sum(r.length for r in rows)
        assert total <= 64
        short += total < 64
    assert short <= 3  # one for each partition
    assert pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("lengths", [[], [1], [600] * 9, [1024, 2048, 1], [random.Random(2).randrange(1, 3000) for _ in range(300)]])
def test_windows_fill_up(lengths):
    held = Counter()
    for _, _, length, window, _ in pack(lengths, 1024):
        held[window] += length
    assert sum(held.values()) == sum(lengths) and len(held) == -(-sum(lengths) // 1024)


# --- personal data

def plain_spans(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, good in kinds for m in re.finditer(p, text) if good(m[0])]


def test_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and numbers.
    parts = ["a.b@mail.example.com", "@", ".", "4539 1488 0343 6467", "4539148803436467", "+1 (555) 010-9999", "10.0.0.255", "1.2.3.4.5.6.7.8",
             "300.1.1.1", "0001.02.3.4", " ", "-", "7", "+", "é", "😀", "x@y.z.@k.l", "99999999999999999999", "\n", "+49 30 123456"]
    rng = random.Random(4)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(600)] + [None, "", "5" * 20000, "a" * 50000]
    rows = documents(spark, texts).select("doc_id", personal_spans(F.col("text")).alias("s")).collect()
    for r in rows:
        basic = [f"{s.kind}:{s.start}:{s.end}" for s in r.s if s.kind in ("email", "ip", "card", "phone")]
        assert basic == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id]


def test_checksums_and_context_add_spans_and_masking_keeps_the_rest(spark):
    # Made-up account, insurance and mail details.
    texts = ["iban GB82 WEST 1234 5698 7654 32 end", "iban GB83 WEST 1234 5698 7654 32 end", "ssn 078-05-1120", "part 078-05-1120",
             "é to a@b.cc, or 10.1.1.1!", None, ""]
    docs = documents(spark, texts)
    kinds = {r.doc_id: [s.kind for s in r.s] for r in docs.select("doc_id", personal_spans(F.col("text")).alias("s")).collect()}
    assert [kinds[i] for i in range(4)] == [["iban"], [], ["social"], []]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert got[4] == ("é to [email], or [ip]!", 22) and got[5][0] is None and got[6] == ("", 0) and got[3][0] == texts[3]


def test_account_numbers_end_before_the_next_word(spark):
    # Account numbers from public examples of the format, in made-up sentences.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947",
               "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = [" BIC: COBADEFF", " Please pay", " 2020", " A", " GB82 WEST 1234 5698 7654 32", ". Next", "\n12", ""]
    cases = [(f"To {n}{a}", [n, a.strip()] if a.startswith(" GB82") else [n]) for n in numbers for a in after]
    cases += [(f"To {n}7", []) for n in numbers]
    docs = documents(spark, [text for text, _ in cases])
    found = {r.doc_id: [s.value for s in r.s if s.kind == "iban"] for r in docs.select("doc_id", personal_spans(F.col("text")).alias("s")).collect()}
    assert [found[i] for i in range(len(cases))] == [values for _, values in cases]
    assert mask_personal_data(docs).filter("doc_id = 0").first().text == "To [iban] BIC: COBADEFF"


# --- language model and quality

def test_language_model_counts_and_learns(spark, empty):
    rng = random.Random(3)
    # Two made-up languages: a word tells which words follow.
    words = [[f"{c}{i}" for i in range(30)] for c in "ab"]
    texts = [" ".join(rng.choice(words[i % 2]) for _ in range(80)) for i in range(400)] + [None, "", "NEW\tnever seen", "É É"]
    docs = documents(spark, texts).repartition(2)
    rows = score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t in enumerate(texts) if i % 10 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        tokens = split(texts[r.doc_id])
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 10 == 0, len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert r.score < 0
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(empty, F.lit(True)).count() == 0


def test_word_endings_have_enough_classes():
    words = hashed_words(pa.array([b"a" + bytes([last]) for last in range(33, 256)], pa.binary()))
    classes, _ = history(words, np.array([], np.uint64))
    assert len(set(classes.tolist()) - {0}) >= 32


def test_quality_ranks_held_out_documents(spark, empty):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(["the", "river", "runs", "over", "old", "stones", "and", "sings."]) + rng.choice(["", "", "s"]) for _ in range(60))
    bad = lambda: " ".join(rng.choice(["BUY", "now", "$$$"]) + "!!" for _ in range(60))
    texts = [good() if i % 3 else bad() for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    model = learn_quality(docs, labels, F.col("doc_id") < 200)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}
    nothing = learn_quality(docs, labels.limit(0), F.lit(True))
    assert score_quality(docs, nothing).count() == len(texts) and score_quality(empty, model).count() == 0


# --- joins and searches

def plain_groups(ids, pairs):
    """Links of each id and the smallest id that it reaches."""
    low, links = {i: i for i in ids}, Counter()
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {i: (links[i], low[i]) for i in ids}


def test_linked_documents_equal_all_pairs(spark, empty):
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(500))
    texts = []
    for copies in [1] * 150 + [2] * 20 + [6, 40]:
        base = [word() for _ in range(rng.randrange(60, 200))]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += ["A b", "a  B", "a c", "", "", None, "x " * 3000]
    grams = []
    for t in texts:
        w = (t or "").lower().split()
        grams.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    pairs = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
             if grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])]
    expected = plain_groups(range(len(texts)), pairs)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_links, r.class_id) for r in link_documents(docs.union(docs.limit(9))).collect()}
    wrong = [i for i in expected if got[i] != expected[i]]
    assert len(got) == len(texts) and len(wrong) <= 0.01 * len(texts), wrong
    assert link_documents(empty).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "z") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int, x string")


@pytest.fixture(scope="module")
def embeddings():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 24))
    near = base[:60] + rng.normal(size=(60, 24)) * 0.25
    many = base[:1] + rng.normal(size=(1200, 24)) * 0.1
    rows = np.concatenate([base, near, many, base[:5], base[5:8] * 3]).astype(np.float32).tolist()
    return rows + [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]


def usable(v):
    return bool(v) and None not in v and np.isfinite(v).all()


def test_linked_vectors_equal_all_pairs(spark, embeddings):
    good = [i for i, v in enumerate(embeddings) if usable(v) and any(v) and len(v) == 24]
    x = np.array([embeddings[i] for i in good], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(x @ x.T >= 0.9, 1))
    expected = plain_groups(range(len(embeddings)), [(good[i], good[j]) for i, j in zip(a, b)])
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(vectors(spark, embeddings)).collect()}
    wrong = [i for i in expected if got[i] != expected[i]]
    assert len(got) == len(embeddings) and len(wrong) <= 0.01 * len(embeddings), wrong
    assert link_vectors(vectors(spark, embeddings).limit(0)).count() == 0


def test_top_k_equals_all_scores(spark, embeddings):
    good = [i for i, v in enumerate(embeddings) if usable(v)]
    x = {i: np.floor(np.array(embeddings[i], float) * 256).astype(int) for i in good}
    expected = set()
    for q in good:
        if q % 50 == 0:
            best = sorted((-int(x[q] @ x[i]), i) for i in good if i != q and len(x[i]) == len(x[q]))[:5]
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    got = {tuple(r) for r in top_k(vectors(spark, embeddings), F.col("vec_id") % 50 == 0).collect()}
    assert got == expected


# --- licences

def test_licences_by_sentences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, and so on.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, and so on.")
    cases = {"Released under the MIT License.\nmore": ["MIT"], "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
             "x y. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], bsd: ["BSD-2-Clause"],
             "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
             "A driving licence is no permission.": [], "": []}
    for text, names in cases.items():
        assert [f[0] for f in licenses(text)] == names, text
    found = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, [*cases, None])).collect()}
    assert found == dict(enumerate([*cases.values(), []]))


AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.'
BSD = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
       "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
       "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
       "in the documentation and/or other materials provided with the distribution."]
NAMES = ("3. Neither the name of Example, Inc. nor the names of its contributors may be used to endorse or promote products derived from "
         "this software without specific prior written permission.")
GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
       "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
STANDARD = {
    "MIT": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the '
            '"Software"), to deal in the Software without restriction, subject to the following conditions:',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", AS_IS],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies.", AS_IS],
    "BSD-2-Clause": BSD, "BSD-3-Clause": [*BSD, NAMES],
    "GPL-2.0-or-later": [GNU.format("", 2)], "GPL-3.0-or-later": [GNU.format("", 3)], "LGPL-3.0-or-later": [GNU.format("Lesser ", 3)],
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "AGPL-3.0-or-later": [GNU.format("Affero ", 3)], "LGPL-2.1-or-later": [GNU.format("Lesser ", 2.1)],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages.",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:",
             "1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available "
                "at https://www.eclipse.org/legal/epl-2.0/"],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}


@pytest.mark.parametrize("width", [40, 72, 80, 10_000])
@pytest.mark.parametrize("name", STANDARD)
def test_wrapped_licences_are_named(name, width):
    paragraphs = [textwrap.fill(p, width) for p in STANDARD[name]]
    text = "Copyright (c) 2020 Example\n\n" + "\n\n".join(paragraphs)
    comment = "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */\n"
    for t in (text, text.replace("\n", "\r\n"), comment):
        assert [f[0] for f in licenses(t)] == [name], t
    if name.startswith("BSD"):
        assert [f[0] for f in licenses("\n".join(paragraphs))] == [name]
        assert [f[0] for f in licenses("\n".join(re.sub("^[0-9][.]", "*", p) for p in paragraphs))] == [name]


def test_titles_and_tags_are_named():
    cases = {
        "                     Apache License\n               Version 2.0, January 2004\n            http://www.apache.org/licenses/\n\n"
        "   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n": ["Apache-2.0"],
        "          GNU GENERAL PUBLIC LICENSE\n            Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.": ["GPL-3.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n": ["LGPL-2.1"],
        "Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "See the notes.\nCreative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": ["CC-BY-NC-ND-4.0"],
        "// Copyright 2020 Example\n// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;": ["GPL-2.0", "MIT"],
        "# SPDX-License-Identifier: LGPL-2.1+": ["LGPL-2.1-or-later"], "/* SPDX-License-Identifier: Apache-2.0 */": ["Apache-2.0"],
        "SPDX-License-Identifier:": [], "The GNU General Public License version 3 was much discussed.": []}
    for text, names in cases.items():
        assert [f[0] for f in licenses(text)] == names, text


def test_long_sentences_and_short_lines_are_read():
    long = STANDARD["MIT"][0][:-1] + ", and so on" * 300 + ":"
    assert [f[0] for f in licenses("\n\n".join([long, *STANDARD["MIT"][1:]]))] == ["MIT"]
    assert [f[0] for f in licenses("Some project\nReleased under the MIT License\nNote: licensed under CC BY 4.0")] == ["MIT", "CC-BY-4.0"]


def test_pipeline_keeps_clean_documents(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf01).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    kept = {r.doc_id for r in rows}
    good = {r.doc_id for r in link_documents(docs).filter("doc_id = class_id").collect() if labels.get(r.doc_id) == 1}
    assert len(good - kept) <= 0.05 * len(good)
    assert not [d for d in kept if labels.get(d) == 0]
    digest = lambda t: hashlib.sha256((t or "").encode()).digest()
    texts = Counter(digest(r.text) for r in docs.collect() if r.doc_id in kept)
    assert max(texts.values()) == 1
    assert all(len(r.ids) == r.length for r in rows)
