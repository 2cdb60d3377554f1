"""Language identification, BPE, token counts, mixing and the quality classifier."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from lucro.llm import bpe_codec, language_id, source_mixing, text_hashing, token_counts, weak_labels

WORDS = {"en": "the and of with house water green", "de": "der und schön mit haus wasser grün", "es": "el y de con casa agua verdeño"}


def sentence(lang, seed, size=60):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang].split(), k=size))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, sentence(lang, i), lang) for i, lang in enumerate(list(WORDS) * 60)]
    return spark.createDataFrame(rows + [(900, None, "en"), (901, "", "de"), (902, "no label", None)], "doc_id long, text string, lang string")


def test_language_of_unseen_texts_and_odd_rows(spark, labelled):
    model = language_id.train_language_model(labelled, key="doc_id")
    rows = [(i, sentence(lang, i, 500), lang) for i, lang in enumerate(list(WORDS) * 5, 5000)]
    odd = [(1, None, "und"), (2, "", "und"), (3, "12 34 !!", "und"), (3, "12 34 !!", "und")]
    found = (spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
             .withColumn("found", language_id.predict_language(F.col("text"), model)).collect())
    assert [r.found.lang for r in found] == [r.score for r in found]
    assert all(0 <= r.found.score <= 1 for r in found) and len(found) == 19


def test_wrong_language_is_corrected(spark, labelled):
    wrong = spark.createDataFrame([(7000, sentence("de", 7000, 500), "en"), (7001, sentence("es", 7001, 500), None)], labelled.schema)
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, labelled.union(wrong), "").collect()}
    assert (found[7000], found[7001]) == ("de", "es")
    assert all(found[i] == lang for i, lang in enumerate(list(WORDS) * 60))


def test_language_without_labels(spark, labelled):
    model = language_id.train_language_model(labelled.where("false"), key="doc_id")
    assert {r.x.lang for r in labelled.select(language_id.predict_language(F.col("text"), model).alias("x")).collect()} == {"und"}


def test_bpe_trees_equal_the_library():
    source = bpe_codec.read_tokenizer()
    codec, library = bpe_codec.BpeCodec(source, leaf_bytes=16), Tokenizer.from_str(source)
    library.no_truncation()
    library.no_padding()
    pick = random.Random(1)
    parts = ["the", "ing", "a", "b", "'s", "'", "!", "1", "é", "ß", "İ", "Σ", "<|endoftext|>", "<|", "中", "́", " ", "\x85", " ", "\n"]
    texts = ["".join(pick.choices(parts[:pick.choice((3, 5, 18, 20))], k=pick.randint(0, 300))) for _ in range(400)]
    ids = codec.encode([None, *texts])
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == [[], *expected]
    assert codec.decode(ids).to_pylist() == ["", *library.decode_batch(expected, skip_special_tokens=False)]


def test_bpe_encodes_few_stretches_at_once():
    source = bpe_codec.read_tokenizer()
    codec, library, together = bpe_codec.BpeCodec(source), Tokenizer.from_str(source), []

    class Watched:
        def encode_batch_fast(self, words, **options):
            together.append(len(words))
            return library.encode_batch_fast(words, **options)

        def __getattr__(self, name):
            return getattr(library, name)

    codec.tokenizer = Watched()
    words = [f"w{i}" for i in range(5000)] + ["x" * 5000, "w1"]
    library.no_truncation()
    library.no_padding()
    assert codec.encode([" ".join(words), None]).to_pylist() == [library.encode(" ".join(words), add_special_tokens=False).ids, []]
    assert sum(together) == 5000 and max(together) <= 2048


def test_bpe_columns(spark):
    source = bpe_codec.read_tokenizer()
    rows = spark.createDataFrame([(1, "The  cat"), (2, None), (3, ""), (3, "")], "ids int, text string")
    coded = rows.withColumn("c", bpe_codec.bpe_round_trip(F.col("text"), source)).withColumn(
        "again", bpe_codec.bpe_decode(bpe_codec.bpe_encode(F.col("text"), source), source)).collect()
    assert [r.c.decoded for r in coded] == [r.again for r in coded] == ["the</w> cat</w>", "", "", ""]


def test_token_counts_equal_the_library():
    vocabulary = token_counts.read_vocabulary()
    counter = token_counts.UnigramCounter(vocabulary)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *((p, float(s)) for p, s in vocabulary)], unk_id=0))

    def expected(text):
        text = "▁" + text.replace(" ", "▁")
        coded = library.encode(text)  # fuses unknown characters; each of their bytes is a token
        return sum(1 if i else len(text[a:b].encode()) for i, (a, b) in zip(coded.ids, coded.offsets))

    pick = random.Random(3)
    for _ in range(500):
        text = "".join(pick.choices("the aeinß\n  中🙂ingtion", k=pick.randint(1, 80)))
        assert counter.count(text) == expected(text)
    assert counter.count(None) == counter.count("") == 0
    unsplit = "".join(pick.choices("aeinßtionghm中", k=5_000))
    assert counter.count(unsplit) == expected(unsplit)


def test_counting_an_unsplit_text_takes_little_memory():
    counter = token_counts.UnigramCounter(token_counts.read_vocabulary())
    text = "".join(random.Random(6).choices("aeintionghm", k=300_000))
    tracemalloc.start()
    counter.count_unit(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(text)  # the automaton holds a copy of four bytes a character


def test_shingle_sets_equal_sets_of_words():
    texts = ["", None, "a", "A b", " a  b c ", "a b c d a b c", "\x1ca b\x85c d É é", "x " * 5000]
    for size in (1, 3, 5):
        for text, found in zip(texts, text_hashing.shingle_sets(texts, size)):
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            expected = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
            assert len(found) == len(expected)


def test_rates_meet_targets(spark):
    pick = np.random.default_rng(1)
    rows = [(i, int(n), [float(p), float(1 - p)]) for i, (n, p) in enumerate(zip(pick.integers(0, 900, 3000), pick.beta(0.5, 0.3, 3000)))]
    shares = spark.createDataFrame(rows, "id long, n_tokens long, p array<double>")
    for least, weights in ((0.0, {"a": 0.3, "b": 0.7}), (0.0, {"a": 9, "b": 1}), (1.0, {"a": 0.55, "b": 0.45})):
        got = source_mixing.fit_rates(shares, weights, least).collect()
        mixed = sum(np.array(r.p) * r.n_tokens * r.rate for r in got)
        assert min(r.rate for r in got) >= least
        assert mixed[0] / mixed.sum() == pytest.approx(weights["a"] / sum(weights.values()), abs=0.02)
    assert source_mixing.fit_rates(shares.where("false"), {"a": 1, "b": 1}).count() == 0


def test_rare_domains_reach_their_targets(spark):
    pick = np.random.default_rng(1)
    scores = np.exp(1.5 * (pick.normal(size=(3000, 3)) + 1.5 * np.eye(3)[pick.choice(3, 3000, p=[0.17, 0.03, 0.8])]))
    rows = [(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(pick.integers(20, 900, 3000), scores / scores.sum(axis=1, keepdims=True)))]
    shares = spark.createDataFrame(rows, "id long, n_tokens long, p array<double>")
    for least, off in ((0.0, 0.0002), (1.0, 0.005)):
        mixed = sum(np.array(r.p) * r.n_tokens * r.rate for r in source_mixing.fit_rates(shares, {"a": 0.82, "b": 0.1, "c": 0.08}, least).collect())
        assert mixed / mixed.sum() == pytest.approx([0.82, 0.1, 0.08], abs=off)


def test_repeats_follow_rates(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "doc_id long, rate string")
    rates = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 3.0), (None, 5.0)], "id long, rate double")
    assert sorted(r.rate for r in source_mixing.repeated(rows, rates).collect()) == ["b", "c", "c", "c", "d"]


def test_quality_without_labels(spark):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("aeinrst", k=pick.randint(3, 8))) for _ in range(300)]
    good = [". ".join(" ".join(pick.choices(vocabulary, k=8)) for _ in range(12)) for _ in range(150)]
    junk = [" ".join(f"{w}$$$" for w in g.split()) for g in good[:20]] + ["from " * 100] * 5
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + junk + [None, ""])], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in weak_labels.classify_quality(rows).collect()}
    assert len(kept) == 177
    assert sum(kept[i] for i in range(150)) >= 147
    assert sum(kept[i] for i in range(150, 175)) <= 5
    assert weak_labels.classify_quality(rows.where("false")).count() == 0


def test_accuracy_of_heuristics_is_learned():
    pick = np.random.default_rng(6)
    good = pick.random(50_000) < 0.8
    wrong = np.where(good[:, None], [0.3, 0.02, 0.02, 0.02, 0.02, 0.02], 0.3)  # the first is often wrong on good documents
    votes = np.where((pick.random(wrong.shape) < wrong) == good[:, None], 0, 2)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = weak_labels.fit_votes(patterns, counts.astype(float))[place.ravel()] >= 0.5
    assert (found == good).mean() > 0.97


def test_kinds_are_learned_from_labelled_rows(spark):
    """Made-up kinds of texts; labels of rows that don't exist and copies don't count."""
    kinds = {"a": "red blue green", "b": "one two three"}
    texts = [(i, " ".join(random.Random(i).choices(kinds["ab"[i % 2]].split(), k=30)), "x") for i in range(400)] + [(900, None, "x"), (901, "", "x")]
    rows = spark.createDataFrame(texts + texts[:50], "doc_id long, text string, domain string")
    labels = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(200)] + [(5000, "a"), (900, "b"), (3, "other")], "doc_id long, domain string")
    found = source_mixing.domain_shares(rows, labels, ["a", "b"]).collect()
    assert len(found) == 452
    assert all(r.p[r.id % 2] > 0.9 for r in found if r.id < 400)
    assert {r.n_tokens for r in found if r.id >= 900} == {0}
