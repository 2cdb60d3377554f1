"""Quality rules whose cutoffs come with a guarantee on good documents lost.

Each rule rejects documents in which some share is too high: symbols, repeated
lines or repeated phrases.  Its cutoff is set for each stratum (such as a
language) on labelled documents: it is lowered step by step as long as an exact
binomial test shows that no more than the allowed part of good documents would
be rejected.  Rules that can't be shown to be safe stay off.

Everything runs as built-in SQL functions; only the counts for each stratum,
rule and hundredth come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.components import saved

#: Shares that the rules look at, in hundredths of the text.
RULES = {
    "symbols": "100 * n_symbols / greatest(word_chars, 1)",
    "lines": "100 * n_dup_lines / greatest(n_lines, 1)",
    "phrases": "100 * n_repeat_words / greatest(n_words, 1)",
}
BASE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def text_measures(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a missing text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an
    earlier line) and ``n_repeat_words`` (words within a three-word phrase that
    the text has twice or more).  Words are runs of other than ASCII white space.
    """
    keep = [c for c in rows.columns if c not in (
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
    source = rows.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = source.select(
        *keep,
        F.expr(r"filter(split(_text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')").alias("_words"),
        F.expr(r"filter(split(_text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("_lines"),
        F.expr("regexp_count(_text, '[#*$%&|<>]')").cast("long").alias("n_symbols"))
    phrases = split.select(
        *keep, "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("if(size(_words) < 3, array(), transform(slice(_words, 1, size(_words) - 2), "
               "(w, i) -> xxhash64(w, _words[i + 1], _words[i + 2])))").alias("_phrases"))
    # Only texts that repeat a phrase need to know where: equal phrases are neighbours once sorted.
    placed = phrases.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_phrases)) < size(_phrases), sort_array(transform(_phrases, (h, i) -> struct(h, i))), null)"))
    repeated = ("filter(_sorted, (x, k) -> (k > 0 and x.h = _sorted[greatest(k - 1, 0)].h) "
                "or (k < size(_sorted) - 1 and x.h = _sorted[least(k + 1, size(_sorted) - 1)].h))")
    return placed.withColumn("n_repeat_words", F.expr(
        f"if(_sorted is null, 0, size(array_distinct(flatten(transform({repeated}, x -> array(x.i, x.i + 1, x.i + 2))))))"
    ).cast("long")).drop("_phrases", "_sorted")


def binomial_tail(seen: int, trials: int, rate: float) -> float:
    """Probability of at most ``seen`` hits in ``trials`` at the given rate; 1 from the mean upwards."""
    if seen >= trials * rate:
        return 1.0
    term = math.exp(math.lgamma(trials + 1) - math.lgamma(seen + 1) - math.lgamma(trials - seen + 1)
                    + seen * math.log(rate) + (trials - seen) * math.log1p(-rate))
    total = 0.0
    while seen >= 0 and term > total * 1e-12:
        total += term
        term *= seen * (1 - rate) / ((trials - seen + 1) * rate)
        seen -= 1
    return min(total, 1.0)


def safe_cutoffs(good: DataFrame, stratum: str, most_lost: float = 0.03, error: float = 0.05) -> dict[tuple[str, str], int]:
    """The lowest safe cutoff, in hundredths, for each stratum and rule that has one.

    ``good`` has the measures of documents labelled as good.  All rules of a
    stratum together lose more than ``most_lost`` of its good documents in no
    stratum, except with probability ``error``.  That is split evenly over
    strata and rules; cutoffs are tried from the highest down to the first that
    fails, which needs no further correction.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.least(F.ceil(F.expr(e)), F.lit(100)).cast("int").alias("level"))
                                 for r, e in RULES.items()]))
    counts = good.select(F.col(stratum).alias("stratum"), levels.alias("l")).groupBy("stratum", "l.rule", "l.level").count().collect()
    held: dict[tuple[str, str], dict[int, int]] = {}
    for row in counts:
        held.setdefault((row["stratum"], row["rule"]), {})[row["level"]] = row["count"]
    cutoffs = {}
    for which, levels_held in held.items():
        trials, lost = sum(levels_held.values()), 0
        for cutoff in range(100, -1, -1):  # rejects what lies above the cutoff
            lost += levels_held.get(cutoff + 1, 0)
            if binomial_tail(lost, trials, most_lost / len(RULES)) > error / len(held):
                break
            cutoffs[which] = cutoff
    return cutoffs


def apply_rules(measured: DataFrame, cutoffs: dict[tuple[str, str], int], stratum: str) -> DataFrame:
    """Add ``base_failed`` (too short, or mostly repeated) and ``kept`` (neither that nor over a cutoff)."""
    over: Column = F.lit(False)
    for (name, rule), cutoff in sorted(cutoffs.items()):
        over = over | ((F.col(stratum) == name) & (F.expr(RULES[rule]) > cutoff))
    return measured.withColumn("base_failed", F.expr(BASE)).withColumn("kept", ~F.col("base_failed") & ~over)


def judge_quality(rows: DataFrame, good_ids: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Measures and verdict of each row; ``good_ids`` holds the ids (``key``) of documents labelled as good.

    Rows without a stratum form one of their own.
    """
    measured = saved(text_measures(rows.select(key, text, F.coalesce(F.col(stratum), F.lit("")).alias("_stratum")), text).drop(text),
                     "measures")
    good = measured.join(good_ids.select(key).where(f"`{key}` is not null").distinct(), key).where(f"not ({BASE})")
    return apply_rules(measured, safe_cutoffs(good, "_stratum"), "_stratum").drop("_stratum")
