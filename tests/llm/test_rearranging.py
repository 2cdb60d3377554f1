"""Fill-in-the-middle, the dataset manifest and line removal, against plain Python versions."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lucro.llm import fill_in_middle, jobs, line_dedup, merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def odd_documents():
    """Made-up documents: shared lines, ties, long texts, markers and missing values."""
    pick = random.Random(4)
    shared = [f"  Shared line number {i} of the site\t" for i in range(6)] + ["ÜBER a line with Ümlauts and more", "short", "", "   "]
    rows = []
    for i in range(700):
        lines = [pick.choice(shared).upper() if pick.random() < 0.2 else pick.choice(shared) if pick.random() < 0.5 else f"line {i} {pick.random()} é中"
                 for _ in range(pick.randint(1, 9))]
        rows.append((i * 3, "\n".join(lines), pick.choice(["en", None]), "hot" if i % 3 else pick.choice(["a", "é", None, "B", "one"]), i))
    rows += [(9001, None, "en", "a", 0), (9002, "", "en", "single", None), (9003, "text <P> marked", None, None, 1), (9004, "<S", "en", "a", 1),
             (9005, "Long words 🙂 " * 40_000, "en", "a", 1), (9006, "x" * 50_000 + "\n" * 3000 + shared[0], "en", "a", 1)]
    pick.shuffle(rows)
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(odd_documents(), SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def plain_middle(doc_id, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    spm = h[3] % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(text), "spm" if spm else "psm", low, high - low, sha(out), sha(text)


def test_middles_equal_plain_slices(spark, folder):
    found = {r[0]: tuple(r[1:]) for r in jobs.fill_in_middle_digests(spark, folder).collect()}
    assert found == {row[0]: plain_middle(row[0], row[1]) for row in odd_documents()}


@pytest.mark.parametrize("unit", ["character", "word"])
def test_cuts_in_small_blocks(unit):
    pick = random.Random(1)
    for size in (0, 1, 5, 40, 400):
        for _ in range(20):
            text = "".join(pick.choices("ab  \né中🙂", k=size))
            units = list(text) if unit == "character" else re.findall(r"^\S+|\s+\S*", text)
            finder = fill_in_middle.CutFinder(np.frombuffer(text.encode(), np.uint8), unit, block_bytes=8)
            assert finder.n_units == len(units)
            assert [finder.points_before(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def test_cuts_at_words(spark):
    rows = spark.createDataFrame([(i, "one two  three\nfour") for i in range(50)] + [(None, None)], "form int, text string")
    made = rows.withColumn("made", fill_in_middle.fill_in_middle(F.col("text"), F.col("form"), unit="word", plain_percent=0))
    for r in made.withColumn("back", fill_in_middle.restore_text(F.col("made.output"), F.col("made.form"))).collect():
        assert r.back == (r.text or "")
        if r.text:
            cut = r.made.prefix_chars + r.made.middle_chars
            assert all(at in (0, 3, 7, 14, 19) for at in (r.made.prefix_chars, cut)) and r.made.n_units == 4
    assert rows.where("false").select(fill_in_middle.fill_in_middle(F.col("text"), F.col("form"))).count() == 0


def plain_proofs(rows):
    def leaf(values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def climb(nodes):
        """The root and each node's siblings."""
        proofs, place, level = [[] for _ in nodes], list(range(len(nodes))), nodes
        while len(level) > 1:
            for i, at in enumerate(place):
                run = at // 16 * 16
                proofs[i].append((level[run:at], level[at + 1:run + 16]))
                place[i] = at // 16
            level = [sha("".join(level[k:k + 16])) for k in range(0, len(level), 16)]
        return level[0], proofs

    sources = defaultdict(list)
    for doc_id, text, lang, source, n_chars in sorted(rows, key=lambda r: r[0]):
        changed = text if text is None or zlib.crc32(str(doc_id).encode()) % 5 else lower(text)
        sources[source].append((doc_id, *(leaf((doc_id, source, lang, n_chars, t)) for t in (text, changed))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([x[1] for x in sources[s]]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    out = {}
    for s, top in zip(order, above):
        for (doc_id, original, changed), proof in zip(sources[s], trees[s][1]):
            folded = changed
            for before, after in proof + top:
                folded = sha("".join([*before, folded, *after]))
            out[doc_id] = (original, trees[s][0], root, sha("".join(x for pair in proof + top for part in pair for x in part)), folded, folded == root)
    return out


def test_proofs_equal_a_tree_in_memory(spark, folder):
    found = {r[0]: tuple(r[1:]) for r in jobs.manifest_proofs(spark, folder).collect()}
    assert found == plain_proofs(odd_documents())
    assert {r[-1] for r in found.values()} == {True, False}


def test_proofs_of_odd_tables(spark):
    rows = [(1, "g", "d1"), (1, "g", "d1"), (None, "g", "d0"), (2, None, "d2")]
    frame = spark.createDataFrame(rows, "proof long, root string, leaf string")
    root, proven = merkle_manifest.prove_rows(frame.withColumn("key", F.col("proof")), "root", "key", "leaf")
    got = proven.withColumn("folded", merkle_manifest.fold_proof(F.col("proof"), F.col("leaf"))).collect()
    assert len(got) == 4 and {r.folded for r in got} == {root} == {sha("d2" + sha("d0d1d1"))}
    root, proven = merkle_manifest.prove_rows(frame.limit(1), "root", "proof", "leaf")
    assert (root, [(r.subroot, r.proof) for r in proven.collect()]) == ("d1", [("d1", [])])
    root, proven = merkle_manifest.prove_rows(frame.where("false"), "root", "proof", "leaf")
    assert root is None and proven.count() == 0


def plain_line_removal(rows):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_shared_lines_go_but_once(spark, folder):
    expected = plain_line_removal([row[:2] for row in odd_documents()])
    found = {r[0]: tuple(r[1:]) for r in jobs.deduplicate_lines(spark, folder).collect()}
    assert found == {i: (n, dropped, sha(text)) for i, (n, dropped, text) in expected.items()}
    assert sum(n for _, n, _ in found.values()) > 500


def test_line_removal_on_odd_tables(spark):
    line = "a line that is long enough"
    rows = [(1, f"{line}\nx", "a"), (1, f"{line}\nx", "b"), (1, f"y\n{line}", "c"), (2, line.upper(), "d"), (None, line, "e"), (None, None, "f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string").withColumn("n_lines", F.lit("x"))
    two = {r.row: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(frame).collect()}
    assert two == {"a": (rows[0][1], 2, 0), "b": (rows[1][1], 2, 0), "c": (rows[2][1], 2, 0), "d": (line.upper(), 1, 0), "e": (line, 1, 0), "f": ("", 1, 0)}
    more = frame.union(spark.createDataFrame([(3, f"{line}\n{line}", "g", "x")], frame.schema))
    three = {r.row: (r.text, r.n_dropped) for r in line_dedup.drop_shared_lines(more).collect()}
    assert three == {"a": ("x", 1), "b": ("x", 1), "c": ("y", 1), "d": ("", 1), "e": (line, 0), "f": ("", 0), "g": (rows_of_last(line), 0)}
    assert line_dedup.drop_shared_lines(frame.where("false")).count() == 0


def rows_of_last(line):
    return f"{line}\n{line}"


def test_real_tables(spark, sf_small):
    table = pq.read_table(os.path.join(sf_small, "documents.parquet")).to_pylist()
    rows = [tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in table]
    assert {r[0]: tuple(r[1:]) for r in jobs.manifest_proofs(spark, sf_small).collect()} == plain_proofs(rows)
    assert {r[0]: tuple(r[1:]) for r in jobs.fill_in_middle_digests(spark, sf_small).collect()} == {r[0]: plain_middle(r[0], r[1]) for r in rows}
