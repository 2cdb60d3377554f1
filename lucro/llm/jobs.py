"""Training-data jobs over the text tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.llm import (bpe_codec, fill_in_middle, hamming_search, language_id, license_scan, line_dedup, merkle_manifest, pseudonyms,
                       quality_rules, similarity_join, source_mixing, token_counts, weak_labels)


#: Key of the pseudonyms where a job is given none.  Keep your own key secret: it maps pseudonyms back.
PSEUDONYM_KEY = "change-me"

#: Share of the tokens that each kind of document should have in the training mix.
MIX_WEIGHTS = {"good": 0.82, "poor": 0.10, "toxic": 0.08}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = language_id.train_language_model(docs.where(~F.col("held_out")), key="doc_id")
    found = docs.select("doc_id", "held_out", language_id.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    coded = documents(spark, data_dir).select(
        "doc_id", bpe_codec.bpe_round_trip(F.col("text"), bpe_codec.read_tokenizer()).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def pseudonymise_documents(spark: SparkSession, data_dir: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """Text of every document with its personal values replaced, and how many there were."""
    return pseudonyms.pseudonymise(documents(spark, data_dir).select("doc_id", "text"), key)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that each document would take under a unigram tokenizer."""
    counts = token_counts.unigram_token_count(F.col("text"), token_counts.read_vocabulary())
    return documents(spark, data_dir).select("doc_id", counts.alias("n_tokens"))


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document under links of 90 percent similarity between sets of three-word shingles."""
    return similarity_join.similar_classes(documents(spark, data_dir), words=3, percent=90)


def labelled_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` (good, poor or toxic) of the documents that the label table covers."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality is not null and toxic is not null")
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    return labels.select("doc_id", kind.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document should appear for the mix to meet its target weights."""
    docs = documents(spark, data_dir)
    rates = source_mixing.mix(docs, labelled_kinds(spark, data_dir), MIX_WEIGHTS)
    shares = [F.col("p")[k].alias(f"p_{name}") for k, name in enumerate(MIX_WEIGHTS)]
    return rates.select(F.col("id").alias("doc_id"), "n_tokens", *shares, "rate")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules of its language."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    judged = quality_rules.judge_quality(documents(spark, data_dir), good)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that learns from heuristic votes."""
    return weak_labels.classify_quality(documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by Hamming distance of their sign codes, of every one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    bits = vectors.agg(F.max(F.size("embedding"))).first()[0]
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), bits=max(1, bits or 0))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document declares."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    made = documents(spark, data_dir).select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select(
        "doc_id", F.col("made.n_units").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore_text(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in the manifest of all documents, and whether it still holds.

    To show that a change is noticed, a fifth of the documents are checked with
    their text in lower case.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle_manifest.leaf_digest(*values, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = documents(spark, data_dir).select("doc_id", "source", leaf.alias("leaf"), F.when(
        altered, merkle_manifest.leaf_digest(*values, lower)).alias("altered_leaf"))
    root, proven = merkle_manifest.prove_rows(leaves, group="source", key="doc_id", digest="leaf")
    folded = merkle_manifest.fold_proof(F.col("proof"), F.coalesce("altered_leaf", "leaf"))
    return proven.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them went because other documents hold them, and a digest of the text that stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
