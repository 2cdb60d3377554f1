"""Text normalisation shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(col: Column | str) -> Column:
    """Trimmed, lower-cased text: how free-text codes and categories are compared."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def json_object_keys_sorted(col: Column | str) -> Column:
    """Top-level keys of a JSON object in ascending order; NULL for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_sort(F.json_object_keys(c))


def is_json_object(col: Column | str) -> Column:
    """TRUE for text that parses as a JSON object, FALSE for arrays, scalars
    and malformed text, and TRUE for SQL NULL (a NULL setting is allowed).

    The key function stops at the object's end.  Text after it shows when the
    text is put into an array, where it must be the only element, and into an
    object, where it must be the only value.
    """
    c = F.col(col) if isinstance(col, str) else col
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    single = F.size(F.json_object_keys(F.concat(F.lit('{"d":'), c, F.lit("}")))) == 1
    return F.when(c.isNull(), F.lit(True)).otherwise(
        F.json_object_keys(c).isNotNull() & F.coalesce(alone & single, F.lit(False)))


#: Compares text without regard to case and accents.
CASE_AND_ACCENT_BLIND = "UNICODE_CI_AI"


def compared(column: str, collation: str | None = None) -> Column:
    """A text column that compares, joins and groups by a collation; exactly without one."""
    return F.collate(F.col(column), collation) if collation else F.col(column)
