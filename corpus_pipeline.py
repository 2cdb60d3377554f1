"""From raw documents to a tokenised training mix.

Each stage takes a session, the documents that the stage before kept and the
folder of the tables, and returns documents again; the last one returns their
tokens.  ``run`` writes every stage's result to the shared folder and reads it
back, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.llm import bpe_codec, jobs, language_id, pseudonyms, similarity_join, source_mixing
from lucro.llm.components import saved


#: Score from which a predicted language replaces the given one.
SURE_OF_LANGUAGE = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without text or without a letter.

    ``lang`` becomes the predicted language where that is sure or none is given.
    """
    model = language_id.train_language_model(docs, key="doc_id")
    found = docs.withColumn("_found", language_id.predict_language(F.col("text"), model))
    return (found.where(F.col("_found.lang") != language_id.UNDETERMINED)
            .withColumn("lang", F.when(F.col("_found.score") >= SURE_OF_LANGUAGE, F.col("_found.lang"))
                                .otherwise(F.coalesce("lang", "_found.lang"))).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (five-word shingles, 80 percent)."""
    return similarity_join.keep_first_of_class(docs)


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses with pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, jobs.PSEUDONYM_KEY, count="_values_found").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the kinds of documents have their target shares; none is dropped."""
    rates = source_mixing.mix(docs, jobs.labelled_kinds(spark, sf_dir), jobs.MIX_WEIGHTS, least=1.0)
    return source_mixing.repeated(docs, rates)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the text that they decode to."""
    coded = docs.withColumn("_coded", bpe_codec.bpe_round_trip(F.col("text"), bpe_codec.read_tokenizer()))
    return coded.select("doc_id", "lang", "source", F.size("_coded.ids").cast("long").alias("n_tokens"),
                        F.col("_coded.ids").alias("token_ids"), F.col("_coded.decoded").alias("decoded"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_values),
    ("source_mixing", mix_to_targets),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
