"""Similarity join, pseudonyms, quality rules, licence scan, code search and the pipeline."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lucro.llm import hamming_search, license_scan, pseudonyms, quality_rules, similarity_join
from lucro.llm.components import connected_components


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_classes(rows, words, percent):
    sets, root = {}, {}
    for key, text in rows:
        w = [x.lower() for x in word_list(text)]
        sets[key] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
        root[key] = key

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {key: (len(s), find(key)) for key, s in sets.items()}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_classes_equal_all_pairs(spark, words, percent):
    pick = random.Random(words)
    vocabulary, passage = [f"w{i}" for i in range(400)], [f"p{i}" for i in range(60)]
    rows = []
    for _ in range(12):  # families with edits of every size around the threshold, and a passage that all share
        base = pick.choices(vocabulary, k=pick.randint(1, 150)) + passage
        for edits in range(12):
            text = list(base)
            for _ in range(edits):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
            rows.append((len(rows), " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "One  two"), (1005, "one")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("x"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_classes(frame, words=words, percent=percent).collect()}
    assert found == brute_classes(rows, words, percent)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text), (2, text), (2, text), (None, text), (5, None), (6, None), (7, "other")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(str(r.doc_id) for r in similarity_join.keep_first_of_class(frame).collect())
    assert kept == ["2", "5", "6", "7", "None"]
    assert similarity_join.keep_first_of_class(frame.where("false")).count() == 0


def test_texts_with_one_passage_in_common_are_not_compared(spark, monkeypatch):
    rows = [(i, " ".join([f"w{i}x{k}" for k in range(600)] + [f"p{i // 2}x{k}" for k in range(60)])) for i in range(30)]
    rows += [(100 + i, text.replace("x7 ", "y ")) for i, text in rows[:5]]
    compared, close_enough = [], similarity_join._close_enough
    monkeypatch.setattr(similarity_join, "_close_enough", lambda pairs, *rest: compared.append(pairs.count()) or close_enough(pairs, *rest))
    found = similarity_join.similar_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: i for i in range(30)}, **{100 + i: i for i in range(5)}}
    assert compared[1] == 0


def test_marked_ids_are_found_among_few_others(spark):
    rows = spark.range(-1000, 20000).withColumnRenamed("id", "key").union(spark.sql("select cast(null as long)"))
    ids = spark.range(-1000, 20000, 100)
    some = {r.key for r in similarity_join._marked(rows, "key", ids).collect()}
    others = [r.key for r in similarity_join._marked(rows, "key", ids, "left_anti").collect()]
    assert some >= set(range(-1000, 20000, 100)) and len(some) < 250
    assert len(some) + len(others) == 21001 and not some & set(others)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


# All values below are made up for the tests.
PERSONAL = ["card 4111 1111 1111 1111 or 4111111111111111.", "born 1984-02-29, 31/12/1999", "host 10.0.0.255", "+1 (017) 555-7713 call",
            "to joe.34@mail7.example.com", "key 04dbebab91ab85687d33eeaaf9ac699e1188f962", "123-45-6789 (212) 555-1234", "4111111111111112"]


def test_pseudonyms_hide_link_and_return(spark):
    rows = PERSONAL + ["2023-02-30 is no day, 999.1.1.1 no host", "no values", "", None]
    frame = spark.createDataFrame(list(enumerate(rows)), "n_values int, text string").withColumn("id", F.col("n_values"))
    hidden = pseudonyms.pseudonymise(frame, "a'key\\")
    new = {r.id: r for r in hidden.collect()}

    def shape(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))

    for i in (0, 1, 3, 4, 6):
        assert new[i].text != rows[i] and shape(new[i].text) == shape(rows[i])
    for i in (7, 8, 9, 10, 11):
        assert new[i].text == rows[i]
    spaced, plain = re.findall(r"\d[\d ]+\d", new[0].text)
    assert spaced.replace(" ", "") == plain
    digits = [int(c) for c in plain[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert [new[i].n_values for i in (0, 1, 7, 8, 9, 11)] == [2, 2, 0, 0, 0, 0]
    back = {r.id: r.text for r in pseudonyms.pseudonymise(hidden, "a'key\\", restore=True).collect()}
    assert back == dict(enumerate(rows))


def test_only_valid_account_numbers_are_replaced(spark):
    # All numbers are made up or published examples.
    valid = ["DE89 3704 0044 0532 0130 00 BIC", "GB82WEST12345698765432", "3782 822463 10005", "4111-1111-1111-1111 12/27", "2 4111 1111 1111 1111"]
    other = ["1990 1991 1992 1993", "DE88 3704 0044 0532 0130 00", "4111 1111 1111 1112"]
    frame = spark.createDataFrame(list(enumerate(valid + other)), "id int, text string")
    hidden = pseudonyms.pseudonymise(frame, "k")
    new = [(r.text, r.n_values) for r in hidden.orderBy("id").collect()]
    assert all(text != old and n == 1 for (text, n), old in zip(new, valid))
    assert new[len(valid):] == [(text, 0) for text in other]
    moved = "".join(new[1][0][4:] + new[1][0][:4])
    assert int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    assert [r.text for r in pseudonyms.pseudonymise(hidden, "k", restore=True).orderBy("id").collect()] == valid + other


def test_dates_of_all_forms_are_replaced(spark):
    forms = ["25.12.1999", "1/5/1999", "2001/05/17", "12/25/1999", "2/25/1999", "1.12.2004", "03-04-1987", "2001/5/7", "1999-12-31", "31/12/1999"]
    rows = [f"on {form}." for form in forms] + ["on 31.02.1999.", "on 13/13/1999."]
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(rows * 5)], "id int, text string").withColumn(
        "text", F.expr("if(id < 12, text, replace(text, '19', '20'))"))
    hidden = pseudonyms.pseudonymise(frame, "k")
    before = [r.text for r in frame.orderBy("id").collect()]
    new = [(r.text, r.n_values) for r in hidden.orderBy("id").collect()]
    for i, (old, (text, n)) in enumerate(zip(before, new)):
        assert (text != old, n) == ((True, 1) if i % 12 < 10 else (False, 0))
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", old)
    assert [r.text for r in pseudonyms.pseudonymise(hidden, "k", restore=True).orderBy("id").collect()] == before


def test_text_measures_equal_plain_counts(spark):
    pick = random.Random(2)
    rows = [None, "", " \n\t", "a", "a b c a b c", "x x x x x", "# a\n# a\nb\n\n"] + [
        "".join(pick.choices(["a ", "b ", "c\n", "é#", "\x0b", " dd "], k=pick.randint(0, 200))) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(rows)), "n_words int, text string").withColumn("id", F.col("n_words"))
    for r in quality_rules.text_measures(frame).collect():
        text = rows[r.id] or ""
        w, lines = word_list(text), [x for x in text.split("\n") if word_list(x)]
        seen = Counter(zip(w, w[1:], w[2:]))
        within = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(within))


def test_cutoffs_are_proven_or_absent(spark):
    from math import comb
    assert quality_rules.binomial_tail(3, 200, 0.05) == pytest.approx(sum(comb(200, i) * 0.05**i * 0.95 ** (200 - i) for i in range(4)))
    rows = [("many", i % 1000 == 0 and 40 or 1) for i in range(5000)] + [("few", 1)] * 50
    good = spark.createDataFrame(rows, "lang string, s int").selectExpr(
        "lang", "s as n_symbols", "100 as word_chars", "0 as n_dup_lines", "10 as n_lines", "0 as n_repeat_words", "100 as n_words")
    cutoffs = quality_rules.safe_cutoffs(good, "lang")
    assert cutoffs["many", "symbols"] == 1 and not any(name == "few" for name, _ in cutoffs)


def test_licence_notices(spark):
    ordinary = [f"water runs under the green bridge number {i} of the town" for i in range(200)]
    rows = ordinary + ["text\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
                       "You need a licence to fish here, ask the town.", "", None]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert [found[200 + i].licenses for i in range(5)] == [["MIT"], ["CC-BY-NC-4.0", "proprietary"], [], [], []]
    assert found[202].n_unknown == 1 and not any(found[i].licenses for i in range(200))
    vocabulary = re.compile(license_scan.VOCABULARY)
    assert all(vocabulary.search(n.lower()) for of in license_scan.NOTICES.values() for n in of)


def test_every_ordinary_line_trains_the_licence_model(spark):
    """Lines of paragraphs with a licence's vocabulary are none, also where they have no such word themselves."""
    texts = [f"line {i} of the town\nwater {i}, version 2.0" for i in range(4000)] + ["see the license\nof the file\n\nof the river\n--", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.ordinary_lines(rows, ["of", "of the", "the", "version", "version 2.0"])
    assert {tuple(r.terms): r.n for r in found.collect()} == {("of", "of the", "the"): 4001, ("version", "version 2.0"): 4000}


def test_licence_notices_wrapped_over_lines(spark):
    ordinary = [f"water runs under the green bridge number {i} of the town" for i in range(200)]
    headers = [
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "A book. All rights\nreserved.\n\nThis work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0\nInternational License.",
    ]
    rows = spark.createDataFrame(list(enumerate(ordinary + headers)), "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    assert [found[200 + i].licenses for i in range(3)] == [["GPL-3.0"], ["MPL-2.0"], ["CC-BY-NC-4.0", "proprietary"]]
    assert [(found[200 + i].n_notices, found[200 + i].n_unknown) for i in range(3)] == [(1, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize("width", [5, 64, 150])
def test_nearest_codes_equal_brute_force(spark, width):
    pick = np.random.default_rng(4)
    vectors = np.concatenate([pick.normal(size=(300, width)), np.repeat(pick.normal(size=(1, width)), 60, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (999, None), (None, vectors[0].tolist())]
    codes = spark.createDataFrame(rows, "id long, v array<double>").withColumn("code", hamming_search.sign_code(F.col("v")))
    found = {}
    for r in hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), bits=width, k=7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.distance, r.id)
    bits = vectors > 0
    for q in range(0, 360, 20):
        every = sorted((int((bits[i] != bits[q]).sum()), i) for i in range(360) if i != q)
        assert [found[q][k + 1] for k in range(7)] == every[:7]


def test_nearest_codes_of_far_queries_and_small_tables(spark, monkeypatch):
    """Opposite codes are found though no segment is alike, also after a new cut; fewer than k rows are all returned."""
    monkeypatch.setattr(hamming_search, "MOST_VALUES", 3)
    codes = spark.createDataFrame([(1, [0]), (2, [-1]), (3, []), (4, [1])], "id long, code array<long>")
    found = hamming_search.nearest_codes(codes, codes.where("id < 3")).collect()
    assert sorted((r.query_id, r["rank"], r.id, r.distance) for r in found) == [
        (1, 1, 3, 0), (1, 2, 4, 1), (1, 3, 2, 64), (2, 1, 4, 63), (2, 2, 1, 64), (2, 3, 3, 64)]
    assert hamming_search.nearest_codes(codes.limit(0), codes).count() == 0
    assert hamming_search.nearest_codes(codes, codes.limit(0)).count() == 0


def test_pipeline_on_small_tables(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    out = corpus_pipeline.run(spark, sf_small)
    ids = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert 0.8 * docs.count() <= len(ids) <= docs.count()
    assert out.where("n_tokens <> size(token_ids)").count() == 0


def test_very_long_runs_take_linear_time(spark):
    """One megabyte of what could be the start of a value or of a paragraph, over and over."""
    size = 1_000_000
    texts = ["x@" + "a." * (size // 2), "-" * size, "license" + "\n" * size + "Released under the MIT License", "license" + " " * size + "x",
             "water runs under the bridge"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_values", F.lit(1)).withColumn("_new", F.lit(2))
    hidden = pseudonyms.pseudonymise(rows, "k")
    assert [(r.text, r.n_values, r._values, r._new) for r in hidden.orderBy("doc_id").collect()] == [(text, 0, 1, 2) for text in texts]
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(rows).collect()}
    assert found == {0: [], 1: [], 2: ["MIT"], 3: [], 4: []}


def test_licences_of_one_kind_are_told_apart(spark):
    """Usual file headers, none of them among the notices as such."""
    header = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {0} Public License as published by\n"
              "the Free Software Foundation; either version {1} of the License, or\n(at your option) any later version.")
    cases = {
        header.format("General", "2"): ["GPL-2.0"], header.format("General", "3"): ["GPL-3.0"], header.format("Lesser General", "2.1"): ["LGPL-2.1"],
        header.format("Affero General", "3"): ["AGPL-3.0"], header.format("General", "1"): [],
        "/* SPDX-License-Identifier: MIT */\nint x;": ["MIT"], "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "// SPDX-License-Identifier: LGPL-3.0-only": ["LGPL-3.0"], "# SPDX-License-Identifier: Apache-2.0\n": ["Apache-2.0"],
        "It is distributed under the terms of the GNU Lesser General Public License version 3.": ["LGPL-3.0"],
        "see the GNU General Public License for more details": [],
    }
    ordinary = [f"water runs under the green bridge number {i} of the town" for i in range(200)]
    rows = spark.createDataFrame(list(enumerate([*cases, *ordinary])), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(rows).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases
