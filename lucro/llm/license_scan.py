"""Find licence notices in documents.

Paragraphs that use a licence's vocabulary are taken apart into their lines and
the words around each line break, so a notice is found on one line as well as
wrapped over several.  These passages are classified by logistic regression over
the notices' words and word pairs, trained on pieces of the notices below against
all ordinary lines of the corpus.  A class of its own takes what is no known
licence; how sure a prediction must be is set on the ordinary lines, too.
A prediction counts only if the passage also has most of one of the predicted
licence's notices, and less of every other's, so a notice that leaves the version
open is unknown.

Everything runs as DataFrame operations and Spark ML's own stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.llm.components import saved

#: Notices by which works declare their licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD License",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved"],
}
#: GNU licences: their name between "GNU" and "Public License", and their versions.
GNU_LICENSES = {"GPL": ("General", ["2.0", "3.0"]), "LGPL": ("Lesser General", ["2.1", "3.0"]), "AGPL": ("Affero General", ["3.0"])}
for _short, (_name, _versions) in GNU_LICENSES.items():
    for _version in _versions:
        _number = _version.removesuffix(".0")
        NOTICES[f"{_short}-{_version}"] = [
            f"licensed under the GNU {_name} Public License, version {_number}",
            f"under the terms of the GNU {_name} Public License version {_number}",
            f"GNU {_name} Public License as published by the Free Software Foundation, either version {_number} of the License",
        ]
#: Names in machine-readable tags that differ from those above.
TAGS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"], "proprietary": []} | {
    f"{short}-{version}": [f"{short}-{version}{ending}" for ending in ("", "-only", "-or-later")]
    for short, (_, versions) in GNU_LICENSES.items() for version in versions}
for _family, _notices in NOTICES.items():
    _notices += [f"SPDX-License-Identifier: {tag}" for tag in TAGS.get(_family, [_family])]
#: A paragraph without any of these is no licence notice; every notice above has one.
VOCABULARY = r"licen[cs]e|redistribut|permission|rights\W+reserved|copyright"
OTHER = "other"
#: Part of a notice's word pairs that a passage must have.
CONFIRMED = 0.7
#: Lines without a letter or digit end a paragraph.
PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
#: Words taken from either side of a line break; more than the longest notice has.
AROUND_BREAK = 20


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    structs = [F.struct(F.lit(family).alias("family"), F.lit(line).alias("line")) for family, line in rows]
    return spark.range(1).select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _with_words(lines: DataFrame) -> DataFrame:
    """Add ``words`` (lower case, without punctuation at their ends) and ``word_pairs``."""
    words = F.expr(r"filter(split(regexp_replace(lower(line), '[.-](?![a-z0-9])', ' '), '[^a-z0-9.-]+'), w -> w <> '')")
    return lines.withColumn("words", words).withColumn("word_pairs", F.expr(
        "array_distinct(if(size(words) < 2, words, transform(slice(words, 1, size(words) - 1), (w, i) -> concat(w, ' ', words[i + 1]))))"))


def _pieces(notice: str) -> list[str]:
    """A notice and its longer parts, as texts quote them."""
    words = notice.split()
    cuts = [words, words[1:], words[:-1], words[len(words) // 3:], words[:-(len(words) // 3) or None], ["a", *words], [*words, "the"]]
    return [" ".join(cut) for cut in cuts if len(cut) > 1]


def _with_terms(lines: DataFrame, terms: list[str]) -> DataFrame:
    """Add ``terms``: the words and word pairs of a line that are among the given ones."""
    return lines.withColumn("terms", F.array_sort(F.filter(F.array_distinct(F.concat("words", "word_pairs")), lambda t: t.isin(terms))))


def ordinary_lines(texts: DataFrame, terms: list[str], text: str = "text") -> DataFrame:
    """All lines of the paragraphs without a licence's vocabulary, as their ``terms`` and the number ``n`` of lines that have just these."""
    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda p: ~F.lower(p).rlike(VOCABULARY))
    lines = texts.select(F.explode(paragraphs).alias("paragraph")).select(F.explode(F.split("paragraph", "\n")).alias("line"))
    return _with_terms(_with_words(lines.where("line rlike '[A-Za-z0-9]'")), terms).groupBy("terms").agg(F.count("*").alias("n"))


def train_license_model(texts: DataFrame, text: str = "text"):
    """The fitted model, the terms that it knows and the probability from which a prediction counts.

    Every ordinary line of the corpus takes part, both in the model and in that
    probability, which at most one in a thousand of them exceeds.  Lines with the
    same terms are one row of training with their number as its weight.  Together
    they weigh half as much as the notices, however large the corpus is.
    """
    spark, families = texts.sparkSession, [*NOTICES, OTHER]
    notices = _with_words(_table(spark, [(family, piece) for family, of in NOTICES.items() for notice in of for piece in _pieces(notice)]))
    terms = sorted(r.term for r in notices.select(F.explode(F.concat("words", "word_pairs")).alias("term")).distinct().collect())
    ordinary = saved(ordinary_lines(texts, terms, text), "ordinary-lines")
    n_notices, n_ordinary = notices.count(), ordinary.agg(F.sum("n")).first()[0] or 1
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = _with_terms(notices, terms).select("terms", number.alias("label"), F.lit(1.0).alias("weight")).unionByName(ordinary.select(
        "terms", F.lit(float(len(NOTICES))).alias("label"), (F.col("n") * (n_notices / 2 / n_ordinary)).alias("weight")))
    stages = [CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features"),
              LogisticRegression(maxIter=40, regParam=0.001, weightCol="weight", family="multinomial")]
    model = Pipeline(stages=stages).fit(rows)
    known = F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES)))
    exceeded = model.transform(ordinary).agg(F.percentile(F.ceil(known * 1000) / 1000, 0.999, F.col("n"))).first()[0]
    return model, terms, max(0.3, exceeded or 0.0)


def _passages(text: str) -> str:
    """SQL: for each paragraph of ``text`` with a licence's vocabulary, its passages that have some.

    Lines without a letter or digit end a paragraph; marks before a line's first
    letter or digit, as in comments, are left out.
    """
    paragraphs = f"split({text}, r'{PARAGRAPH_END}')"
    lines = rf"transform(split(p, '\n'), l -> rtrim(' \t\r\f', regexp_replace(l, r'^[^\p{{L}}\p{{N}}]+', '')))"
    before = f"substring_index(array_join(slice(ls, greatest(i + 2 - {AROUND_BREAK}, 1), least(i + 1, {AROUND_BREAK})), ' '), ' ', -{AROUND_BREAK})"
    after = f"substring_index(array_join(slice(ls, i + 2, {AROUND_BREAK}), ' '), ' ', {AROUND_BREAK})"
    wrapped = f"transform(slice(ls, 1, size(ls) - 1), (l, i) -> concat_ws(' ', {before}, {after}))"
    some = f"lower(x) rlike r'{VOCABULARY}'"
    return (f"filter(transform(filter({paragraphs}, x -> {some}), p -> "
            f"transform(array({lines}), ls -> array_distinct(filter(concat(ls, {wrapped}), x -> {some})))[0]), x -> size(x) > 0)")


def scan_licenses(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``licenses``, ``n_notices``, ``n_unknown``) of each row.

    ``licenses`` lists the families found, in order; ``n_notices`` counts them in
    each paragraph that declares some, and ``n_unknown`` the paragraphs that use a
    licence's vocabulary without a known notice.  A missing text has none.  Rows that
    share an id and use such vocabulary are reported as one.
    """
    texts = rows.select(F.col(key), F.col(text).alias("text"))
    model, terms, least = train_license_model(texts)
    suspects = F.when(F.lower("text").rlike(VOCABULARY), F.expr(_passages("text")))
    paragraphs = saved(texts.select(key, suspects.alias("paragraphs")), "licence-passages")
    lines = paragraphs.select(key, F.posexplode("paragraphs").alias("at", "lines")).select(
        key, "at", F.xxhash64("lines").alias("paragraph"), F.explode("lines").alias("line"))
    distinct = lines.select("line").distinct()
    shares = vector_to_array("probability")
    families = F.array(*map(F.lit, [*NOTICES, OTHER]))
    predicted = (model.transform(_with_terms(_with_words(distinct).where("size(words) > 0"), terms)).select("line", "word_pairs", shares.alias("p"))
                 .select("line", "word_pairs", F.array_max("p").alias("sure"), families[F.array_position("p", F.array_max("p")).cast("int") - 1].alias("family")))
    notices = _with_words(_table(rows.sparkSession, [(f, n) for f, of in NOTICES.items() for n in of])).select(
        F.col("family").alias("of"), F.col("word_pairs").alias("pairs"))
    likeness = F.size(F.array_intersect("pairs", "word_pairs")) / F.size("pairs")
    confirmed = (predicted.where(F.col("sure") >= least).crossJoin(F.broadcast(notices))
                 .groupBy("line").agg(F.min("family").alias("family"), F.max(F.when(F.col("family") != F.col("of"), likeness)).alias("other"),
                                      F.max(F.when(F.col("family") == F.col("of"), likeness)).alias("likeness"))
                 .where((F.col("likeness") >= CONFIRMED) & (F.col("likeness") > F.col("other"))).select("line", "family"))
    declared = lines.join(confirmed, "line", "left").groupBy(key, "at", "paragraph").agg(F.collect_set("family").alias("families"))
    found = declared.groupBy(key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("families")))).alias("licenses"),
        F.sum(F.size("families").cast("long")).alias("n_notices"),
        F.sum((F.size("families") == 0).cast("long")).alias("n_unknown"))
    none = paragraphs.where("paragraphs is null or size(paragraphs) = 0").select(
        key, F.array().cast("array<string>").alias("licenses"), F.lit(0).cast("long").alias("n_notices"), F.lit(0).cast("long").alias("n_unknown"))
    return found.unionByName(none)
