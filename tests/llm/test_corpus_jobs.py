"""Corpus jobs against brute-force versions and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import textwrap

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from starlog.llm import byte_pairs, chats, languages, licenses, mixing, ngrams, personal_data
from starlog.llm.common import read_table
from starlog.llm.elias_fano import RisingSequence
from starlog.llm.exact_search import exact_top_k, whole_numbers
from starlog.llm.languages import document_languages, language_of, sample_languages
from starlog.llm.licenses import scan_licenses
from starlog.llm.near_duplicates import near_duplicates, one_of_each
from starlog.llm.nearest import near_vectors
from starlog.llm.vectors import usable_vectors
from starlog.session import Workspace
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars int, row_number string, mix string"
LONG = " ".join(f"word{i % 997}" for i in range(30_000))
ODD_TEXTS = [None, "", " \n\t", "a b c d e f g", "A b c d e f g", "a b c d e f g", LONG, LONG + " tail", "é\U0001f600 ' 's  x", "b" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", ["x", None, "y"][i % 3], 0, "own", "own") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[3], (None, "a b c", None, None, None, None, None)], DOCS)


def test_exact_search_equals_brute_force_with_ties(spark):
    draw = np.random.default_rng(3)
    x = np.round(draw.standard_normal((120, 6)), 1)
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [None] * 6), (502, [math.nan] * 6), (None, [1.0] * 6)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    table = whole_numbers(table)
    found = exact_top_k(table, table.where("id % 10 = 0"), 5, Workspace(spark)).collect()
    whole = np.floor(x * 256).astype(int)
    expected = set()
    for q in range(0, 120, 10):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(120), -score)) if j != q][:5]
        expected |= {(q, k + 1, int(j), int(score[j])) for k, j in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert exact_top_k(table.limit(0), table, 5, Workspace(spark)).count() == 0


def test_near_vectors_find_most_and_always_enough(spark):
    x = np.random.default_rng(4).standard_normal((400, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = near_vectors(table, table.where("id < 40"), 10, Workspace(spark)).toPandas()
    assert (found.groupby("query_id").size() == 10).all()
    score = x[:40] @ x.T
    np.fill_diagonal(score, -np.inf)
    top = np.argsort(-score, axis=1)[:, :10]
    hits = sum(len(set(top[q]) & set(g.vec_id)) for q, g in found.groupby("query_id"))
    assert hits >= 0.9 * 400


def brute_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").split("\n") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs):
    found = near_duplicates(docs, Workspace(spark)).collect()
    rows = [(r.doc_id, brute_fingerprint(r.text)) for r in docs.collect()]
    assert sorted((str(r.id), r.fingerprint % 2 ** 64) for r in found) == sorted((str(i), f) for i, f in rows)
    for r in found:
        reach = {r.fingerprint % 2 ** 64}
        while more := {f for _, f in rows if f not in reach and any((f ^ g).bit_count() <= 3 for g in reach)}:
            reach |= more
        assert r.component_id == min((i for i, f in rows if f in reach and i is not None), default=None)
    kept = one_of_each(docs, Workspace(spark))
    assert kept.columns == docs.columns and kept.count() == len({(r.component_id, r.component_id is None and r.fingerprint) for r in found})


def test_byte_pairs_equal_the_library_and_decode(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    found = {r.id: r for r in byte_pairs.encode_texts(docs).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


def test_byte_pairs_of_texts_with_odd_spacing():
    # random strings made up for the test
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = np.random.default_rng(5)
    texts = ["", " ", "a\n b", "a \n b "] + ["".join(draw.choice(list(" \n\tab1'sé,\u3000\x85\x1f"), n)) for n in draw.integers(0, 40, 3000)]
    codec = byte_pairs.Codec(ranks)
    codec.open()
    found = codec.encode(texts)
    assert [x.tolist() for x in found] == [library.encode_ordinary(t) for t in texts]
    assert codec.decode(found) == [t.encode() for t in texts]


def test_ngram_scores_equal_the_formula(spark):
    texts = {1: "a b a b", 2: "A c", 3: None, 4: "b b z"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in ngrams.score_texts(table, F.col("doc_id") < 4, Workspace(spark)).collect()}
    tokens = {i: (t or "").lower().split() + ["."] for i, t in texts.items()}
    training = [t for i in (1, 2, 3) for t in tokens[i]]
    pairs = [p for i in (1, 2, 3) for p in zip(["."] + tokens[i], tokens[i])]
    single = lambda w: (training.count(w) + 1) / (len(training) + len(set(training)) + 1)
    for i, words in tokens.items():
        model = sum(math.log10((pairs.count((b, w)) + ngrams.PRIOR * single(w)) / (training.count(b) + ngrams.PRIOR))
                    for b, w in zip(["."] + words, words))
        assert found[i].base_score == pytest.approx(sum(math.log10(single(w)) for w in words))
        assert found[i].score == pytest.approx(model, abs=len(words) * ngrams.STEP)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in training for w in words))


def test_rare_words_before_others_are_told_apart(spark, monkeypatch):
    rows = [(1, "a b " * 300), (2, "c d " * 200), (3, "e b c " * 50), (4, "a d c b e d"), (5, "x b y d")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for frequent in (ngrams.CONTEXTS, 4, 1):
        monkeypatch.setattr(ngrams, "CONTEXTS", frequent)
        scores.append({r.doc_id: r.score / r.n_tokens for r in ngrams.score_texts(table, F.col("doc_id") < 4, Workspace(spark)).collect()})
    assert scores[1] == pytest.approx(scores[0], abs=ngrams.STEP)
    assert scores[2] == pytest.approx(scores[0], abs=ngrams.STEP)


@pytest.mark.parametrize("size, universe", [(0, 5), (1, 9), (3000, 4000), (3000, 10 ** 12)])
def test_rising_sequence_finds_successors(size, universe):
    draw = np.random.default_rng(size)
    values, wanted = np.sort(draw.integers(0, universe, size)), draw.integers(0, universe, 500)
    coded = RisingSequence(values, universe)
    assert (coded[np.arange(size)] == values).all()
    assert (coded.find(wanted) == np.searchsorted(values, wanted)).all()


@pytest.mark.parametrize("weights", [{"=a": 5, "=b": 3, "=c": 1.7}, {f"={i}": 1 + i % 7 for i in range(30)}])
def test_every_source_stays_within_a_block_of_its_share(spark, weights):
    """Counts documents at every place of the mix, until a source runs out."""
    share = {k: w / sum(weights.values()) for k, w in weights.items()}
    rows = [(i, k[1:], "own") for k, w in share.items() for i in range(round(4000 * w))]
    mix = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string, number string"), Workspace(spark), weights, block_docs=16)
    mixed = mix.orderBy("mix.slot", "mix.place").toPandas()
    assert len(mixed) == len(rows) and (mixed.number == "own").all()
    total = np.arange(1, len(mixed) + 1)
    ends = min(mixed.index[mixed.source == k[1:]][-1] for k in weights)
    assert ends > 3000
    for k, w in share.items():
        count = np.cumsum(mixed.source == k[1:])
        assert np.abs(count - w * total)[:ends].max() < 16


def test_mixing_keeps_every_row(spark, docs):
    mixed = mixing.in_mixed_order(docs, Workspace(spark), 3)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert mixing.mixed(docs.limit(0), Workspace(spark)).count() == 0
    last = mixing.mixed(docs, Workspace(spark), {"=x": 1}).orderBy("mix_.slot", "mix_.place").collect()
    known = [r.source == "x" for r in last]
    assert known == sorted(known, reverse=True)


def test_the_mixed_order_outlasts_encoding(spark):
    rows = [(i, "word " * (i * i % 97), "b" if i % 5 else "a") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r.doc_id for r in mixing.mixed(table, Workspace(spark)).orderBy("mix.slot", "mix.place").collect()]
    docs = Workspace(spark).save(corpus_pipeline.mix_sources(spark, table, ""), "mixed")
    found = Workspace(spark).save(corpus_pipeline.encode(spark, docs, ""), "encoded")
    assert [r.doc_id for r in found.orderBy("position").collect()] == order
    files = found.select("position", "_metadata.file_name", F.col("_metadata.row_index").alias("at")).orderBy("file_name", "at").collect()
    assert [r.position for r in files] == sorted(r.position for r in files) and len({r.file_name for r in files}) > 1


def test_personal_data_is_found_and_redacted(spark):
    # addresses and numbers made up for the test
    rows = [(1, "é ann@mail.example +1 (344) 555-6408 x"), (2, "card 4111 1111 1111 1111, host 10.0.0.7 or 999.1.1.1"), (3, None), (4, "a" * 50_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: [tuple(s) for s in r.certain] for r in personal_data.find_personal_data(table, Workspace(spark)).collect()}
    assert found == {1: [(2, 0, 18), (19, 3, 36)], 2: [(5, 2, 24), (31, 1, 39)], 3: [], 4: []}
    clean = {r.doc_id: r.text for r in personal_data.redacted(table, Workspace(spark)).collect()}
    assert clean[1] == "é [email] [phone] x" and clean[3] is None and clean[4] == rows[3][1]


def test_personal_data_in_other_forms_is_added(spark):
    # addresses and numbers made up for the test
    rows = [(i, f"ann{i}@mail.example and +1 (344) 555-{6000 + i} and 10.0.{i % 256}.7 on 2024-01-05 12:30") for i in range(300)]
    other = {1000: ("ask bob (at) host.example now", "bob (at) host.example"), 1001: ("ask bob(at)host.example.", "bob(at)host.example"),
             1002: ("call (344) 555-6408 x", "(344) 555-6408"), 1003: ("call 1-344-555-6408", "1-344-555-6408"),
             1004: ("on 2024-01-05 12 and 1 250 000 000 or 1,2,3,4", None), 1005: ("see order 482-555-19384 of May", None),
             1006: ("fits part no. 1204-5500-321", None), 1007: ("his number is 482-555-19384 now", "482-555-19384")}
    table = spark.createDataFrame(rows + [(i, text) for i, (text, _) in other.items()], "doc_id long, text string")
    found = {r.id: [other[r.id][0][s.start:s.end] for s in r.spans]
             for r in personal_data.find_personal_data(table, Workspace(spark)).where("id >= 1000").collect()}
    assert found == {i: [hit] if hit else [] for i, (_, hit) in other.items()}


def test_a_rare_kind_of_personal_data_is_added_too(spark, monkeypatch):
    # addresses and numbers made up for the test
    monkeypatch.setattr(personal_data, "TRAINING_SPANS", 80)
    rows = [(i, f"call +1 (344) 555-{1000 + i} on 2024-01-05 12:30") for i in range(1500)] + [(i, f"ann{i}@mail.example") for i in range(2000, 2004)]
    table = spark.createDataFrame(rows + [(3000, "bob (at) host.example")], "doc_id long, text string")
    found = personal_data.find_personal_data(table, Workspace(spark)).where("id = 3000").first()
    assert [tuple(s) for s in found.spans] == [(0, 0, 21)]


def test_languages_of_unseen_documents(spark, data_dir, docs):
    folder = os.path.join(data_dir, "sf0.01")
    truth = read_table(spark, folder, "documents").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    nothing = language_of(sample_languages(docs.limit(0), F.col("lang"), F.col("text"), F.col("doc_id")))
    assert {r.l.lang for r in docs.select(nothing(F.col("text")).alias("l")).collect()} == {"und"}


def test_too_many_labels_are_an_error(spark, docs, monkeypatch):
    monkeypatch.setattr(languages, "LANGUAGES", 1)
    two = docs.where("doc_id in (3, 4, 5)").withColumn("lang", F.col("doc_id").cast("string"))
    with pytest.raises(ValueError, match="languages"):
        sample_languages(two, F.col("lang"), F.col("text"), F.col("doc_id"))


def test_licenses_come_from_the_nearest_directory(spark):
    rows = [("p/LICENSE", "Released under the MIT License."), ("p/a/x.py", "code"), ("p/a/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
            ("p/a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("p/a/b/z.py", None), ("q/x.py", "a license to fail")]
    found = {r.path: (r.license, r.found) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string"), Workspace(spark)).collect()}
    assert found == {"p/LICENSE": ("MIT", "notice"), "p/a/x.py": ("MIT", "directory"), "p/a/y.py": ("Apache-2.0", "notice"),
                     "p/a/b/COPYING": ("GPL-3.0", "notice"), "p/a/b/z.py": ("GPL-3.0", "directory"), "q/x.py": (None, None)}


def _comment(text: str, width: int = 70) -> str:
    return "/*\n" + "\n".join(f" * {line}" for line in textwrap.wrap(text, width)) + "\n */\nint main() { return 0; }\n"


def test_each_license_is_told_from_its_relatives(spark):
    # headers and files as they stand in public source trees
    gnu = ("This {2} is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published by "
           "the Free Software Foundation; either version {1} of the License, or (at your option) any later version. This {2} is distributed in "
           "the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
           "PARTICULAR PURPOSE. See the GNU {0} Public License for more details.")
    bsd = licenses.BSD_TERMS.replace(" 1.", "\n\n1.").replace(" 2.", "\n\n2.")
    files = {
        "GPL-2.0": [_comment(gnu.format("General", "2", "program")), "# SPDX-License-Identifier: GPL-2.0-only\nx = 1",
                    "    GNU GENERAL PUBLIC LICENSE\n       Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc."],
        "GPL-3.0": [_comment(gnu.format("General", "3", "program")), "    GNU GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\n Copyright (C) 2007"],
        "LGPL-2.1": [_comment(gnu.format("Lesser General", "2.1", "library")), "// SPDX-License-Identifier: LGPL-2.1-or-later"],
        "LGPL-3.0": [_comment(gnu.format("Lesser General", "3", "library"))],
        "AGPL-3.0": [_comment(gnu.format("Affero General", "3", "program"))],
        "BSD-2-Clause": [f"Copyright (c) 2020, A. Author\n\n{bsd}\n\n{licenses.BSD_DISCLAIMER.upper()}", _comment(licenses.BSD_TERMS + licenses.BSD_DISCLAIMER)],
        "BSD-3-Clause": [f"Copyright (c) 2020, A. Author\n\n{bsd}\n\n{licenses.BSD_THIRD}\n\n{licenses.BSD_DISCLAIMER.upper()}"],
        "ISC": [_comment("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                         "provided that the above copyright notice and this permission notice appear in all copies."), "ISC License\n\nCopyright 2020"],
        "MIT": ["# SPDX-License-Identifier: MIT\nimport os", "MIT License\n\nCopyright (c) 2020 A. Author\n\n" + licenses.MIT_GRANT],
        "Apache-2.0": [_comment(licenses.APACHE_HEADER + " http://www.apache.org/licenses/LICENSE-2.0")],
        None: ["The licence fee pays for public broadcasting in some countries.", "Permission is needed to redistribute wealth.", "driving license"],
    }
    rows = [(f"{name}/{i}.txt", text, name) for name, texts in files.items() for i, text in enumerate(texts)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string, own string"), Workspace(spark)).collect()}
    assert found == {path: name for path, _, name in rows}


def test_every_template_matches_itself(spark):
    rows = [(f"{i}/x.txt", text) for i, (_, text) in enumerate(licenses.TEMPLATES)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string"), Workspace(spark)).collect()}
    assert found == {f"{i}/x.txt": name for i, (name, _) in enumerate(licenses.TEMPLATES)}


def test_chats_are_repaired_alike_in_parts(spark):
    # turns made up for the test
    roles = ["user", "user", "assistant", "tool", "assistant", "system"]
    rows = [(1, i, roles[i % 6], f"t{i}") for i in range(40)] + [(2, 0, "user", "<|im_end|>"), (2, 0, "user", "<|im_end|>"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole, parts = ({str(k): "".join(g.sort_values("part").text) for k, g in
                     chats.format_chats(table, Workspace(spark), n).toPandas().groupby("conv_id", dropna=False)} for n in (256, 7))
    assert whole == parts
    for text in whole.values():
        opened = [p.split("\n")[0] for p in text.split("<|im_start|>")[1:]]
        turns = opened[1:] if opened[0] == "system" else opened
        assert turns == ["user", "assistant"] * (len(turns) // 2) and text.count("<|im_end|>") == len(opened)


def test_parts_of_chats_are_bounded_and_keep_equal_turns(spark):
    # turns made up for the test
    rows = [(None, 0, "user", "Hi")] * 40 + [(None, None, "assistant", "Yes")] * 40 + [(1, None, "user", f"t{i}") for i in range(30)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chats.format_chats(table, Workspace(spark), 7).toPandas()
    assert found.turns.max() == 7 and found.turns.sum() == len(rows) and len(found) == 12 + 5
    assert "".join(found.text).count("Hi") == 40


def test_digest_of_tokens(spark, data_dir):
    row = byte_pairs.tokenized_documents(spark, os.path.join(data_dir, "sf0.001")).first()
    text = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").where(F.col("doc_id") == row.doc_id).first().text
    assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
