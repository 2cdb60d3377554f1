"""Remove lines that many documents share, such as menus, footers and notices.

Lines are taken apart with their place in the text, normalised and hashed.  The
documents that hold each hash are counted, and lines over the threshold go by
their place, except in one document.

Texts are moved once, at the end; until then a line is its hash and its place.
Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.components import saved

#: Most lines that may be joined by broadcast: those found in more than this fraction of all documents' lines.
MOST_FREQUENT = 10_000
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, A-Z as a-z."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(stripped) == F.length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))


def drop_shared_lines(rows: DataFrame, id: str = "doc_id", text: str = "text", documents: int = 3, characters: int = 20) -> DataFrame:
    """Drop the lines that at least ``documents`` documents hold, except from the one with the largest id.

    Only lines of at least ``characters`` code points count.  Adds ``n_lines``
    (before dropping) and ``n_dropped``, which replace columns of that name; all
    other columns pass through.  A missing or empty text is one empty line, and
    its result is an empty text.  Rows that share an id count as one document.
    Rows without an id count as none and keep all lines.
    """
    kept_columns = [c for c in rows.columns if c not in ("n_lines", "n_dropped")]
    docs = rows.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.struct(F.lit(0), *[c for c in kept_columns if c != text]).alias("row"))
    version = F.xxhash64("text").alias("version")  # tells apart texts that share an id
    every = docs.where("id is not null").select("id", version, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = every.select("id", "version", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= characters)
    lines = saved(keys.select("id", "version", "at", F.unhex(F.md5("key")).alias("line")), "lines")

    shared = saved(lines.groupBy("line").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last")).where(F.col("n") >= documents), "shared-lines")
    # Lines so frequent that one task would get too many of their rows are few, whatever the input's size.
    often = F.col("n") > (shared.agg(F.sum("n")).first()[0] or 0) / MOST_FREQUENT
    places = lines.join(F.broadcast(shared.where(often)), "line").unionByName(lines.join(shared.where(~often), "line")).where("id <> last")
    dropped = places.groupBy("id", "version").agg(F.array_sort(F.collect_set("at")).alias("dropped"))

    joined = docs.withColumn("version", version).join(dropped.hint("shuffle_hash"), ["id", "version"], "left")
    parts = joined.select("row", F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = F.expr("array_join(flatten(transform(concat(dropped, array(size(lines))), (at, k) -> "
                  "slice(lines, if(k = 0, 0, dropped[k - 1] + 1) + 1, at - if(k = 0, 0, dropped[k - 1] + 1)))), '\\n')")
    return parts.select(*[kept.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept_columns],
                        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))
