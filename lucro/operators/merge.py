"""Keyed table maintenance on immutable snapshots.

Parquet tables have no ``MERGE``; each operator here returns the next
snapshot as a DataFrame, and the caller publishes it as a new version
(:mod:`lucro.sources.publish`).  Every merge is a full outer (or anti) join on
the key, so it shuffles both sides once on the key and never compares all
pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lucro.functions.text import compared
from lucro.operators.keys import first_per_key
from lucro.operators.numbering import next_id, number_rows


def _source_last_wins(source: DataFrame, keys: Sequence[str], order: Sequence[str] | None) -> DataFrame:
    if order:
        return first_per_key(source, keys, order, descending=True)
    return source.dropDuplicates(list(keys))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    id_col: str | None = None,
    source_order: Sequence[str] | None = None,
    set_on_update: dict[str, Column] | None = None,
    set_on_insert: dict[str, Column] | None = None,
    modified_col: str | None = None,
    as_of: Column | None = None,
    insert_order: Sequence[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Insert new keys and update ``update_cols`` of existing ones.

    * A source key that appears twice keeps its last row by ``source_order``.
    * Matching rows take the listed columns from the source, NULL included,
      and keep their id and every other column.
    * New keys get ids above the target's maximum, numbered in
      ``insert_order`` (default: key order).
    * ``modified_col`` is set to ``as_of`` when an updated value changed
      (NULL-safe); otherwise it keeps its old value.
    * With a ``collation``, text keys that it holds equal are one key; an
      existing row keeps its spelling.
    """
    keys = list(keys)
    if collation:
        texts = [k for k in keys if isinstance(target.schema[k].dataType, T.StringType)]
        source = source.withColumns({k: compared(k, collation) for k in texts})
    set_on_update = set_on_update or {}
    set_on_insert = set_on_insert or {}
    src = _source_last_wins(source, keys, source_order)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in src.columns], F.lit(True).alias("_in_s"))
    cond = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    if collation:
        cond = [compared(f"t_{k}", collation) == F.col(f"s_{k}") if k in texts else same for k, same in zip(keys, cond)]
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = F.lit(False)
    for c in update_cols:
        changed = changed | ~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    cols = {}
    for c in target.columns:
        if c in keys:
            cols[c] = F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}").cast(target.schema[c].dataType))
        elif c in update_cols:
            cols[c] = F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        elif c in set_on_update or c in set_on_insert:
            upd = set_on_update.get(c, F.col(f"t_{c}"))
            ins = set_on_insert.get(c, F.col(f"s_{c}") if c in src.columns else F.lit(None))
            cols[c] = F.when(in_t & in_s, upd).when(in_s, ins).otherwise(F.col(f"t_{c}"))
        elif c == modified_col and as_of is not None:
            cols[c] = F.when(in_t & in_s & changed, as_of).when(in_t, F.col(f"t_{c}"))
        elif c in src.columns:
            cols[c] = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        else:
            cols[c] = F.col(f"t_{c}")
    cols = {c: v.cast(target.schema[c].dataType) for c, v in cols.items()}
    merged = joined.select(*[cols[c].alias(c) for c in target.columns], in_t.alias("_in_t"))
    if id_col is None:
        return merged.drop("_in_t")
    existing = merged.where(F.col("_in_t")).drop("_in_t")
    order = list(insert_order or keys)
    new = merged.where(~F.col("_in_t")).drop("_in_t")
    if id_col not in order:
        new = new.drop(id_col)
    numbered = number_rows(new, order, "_n", start=next_id(target, id_col)).drop(id_col)
    new_rows = numbered.withColumnRenamed("_n", id_col)
    return existing.unionByName(new_rows.select(*target.columns))


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str], source_order: Sequence[str]) -> DataFrame:
    """Add one source row (the first by ``source_order``) per key missing from the target.

    Existing keys keep their target row.
    """
    first = first_per_key(source, keys, source_order)
    missing = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(missing.select(*target.columns))


def get_or_create(dim: DataFrame, names: DataFrame, key: str, id_col: str, collation: str | None = None) -> DataFrame:
    """An id for every name: existing ids are kept, missing names get max+1, +2, ... in key order.

    Returns (key, id_col, created).  With a ``collation``, names that it holds
    equal share an id, and the first spelling in binary order stands for them.
    """
    same = compared(key, collation).alias("_same")
    wanted = names.select(same, key).groupBy("_same").agg(F.min(key).alias(key))
    known = dim.select(same, id_col).groupBy("_same").agg(F.min(id_col).cast("long").alias(id_col))
    found = wanted.join(known, "_same").select(key, id_col, F.lit(False).alias("created"))
    missing = wanted.join(known, "_same", "left_anti").select(key)
    created = number_rows(missing, [key], id_col, start=next_id(dim, id_col))
    return found.unionByName(created.select(key, id_col, F.lit(True).alias("created")))


def assign_surrogate_keys(df: DataFrame, key: str, id_col: str = "new_id", start: int = 1000) -> DataFrame:
    """Dense ids ``start + rank`` of the distinct keys in ascending binary order.

    The numbering does not depend on how the input is partitioned.
    """
    distinct = df.select(key).distinct()
    return number_rows(distinct, [key], "_rank").select(key, (F.col("_rank") + F.lit(start)).alias(id_col))


def touch_audit_columns(
    old: DataFrame,
    new: DataFrame,
    key: str,
    value_cols: Sequence[str],
    as_of: Column,
    created_col: str = "created_at",
) -> DataFrame:
    """Created and modified times when ``new`` replaces ``old``.

    created: the old value if the key existed, else ``as_of``.  modified:
    ``as_of`` when any value column differs (NULL-safe) from the old row;
    NULL for unchanged and new rows.  ``changed`` flags modified rows.
    """
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in [*value_cols, created_col]], F.lit(True).alias("_old"))
    joined = new.join(o, key, "left")
    diff = F.lit(False)
    for c in value_cols:
        diff = diff | ~F.col(c).eqNullSafe(F.col(f"o_{c}"))
    changed = F.col("_old").isNotNull() & diff
    return joined.select(
        key,
        F.when(F.col("_old").isNotNull(), F.col(f"o_{created_col}")).otherwise(as_of).alias(created_col),
        F.when(changed, as_of).alias("modified_at"),
        changed.alias("changed"),
    )


def derive_valid_to(history: DataFrame, keys: Sequence[str], start_col: str, end_col: str = "valid_to") -> DataFrame:
    """End each version at the next version's start within its key; the last stays open."""
    w = Window.partitionBy(*keys).orderBy(start_col)
    return history.withColumn(end_col, F.lead(start_col).over(w))


def unpivot_attributes(df: DataFrame, id_cols: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Attribute columns to (id, attribute, value) rows; NULL values give no row."""
    long = df.select(*id_cols, *[F.col(a).cast("string").alias(a) for a in attrs]).unpivot(
        list(id_cols), list(attrs), "attribute", "value"
    )
    return long.where(F.col("value").isNotNull())


def append_with_defaults(rows: DataFrame, schema_cols: Sequence[tuple[str, str]], defaults: dict[str, Column]) -> DataFrame:
    """Shape rows to a table's columns, filling omitted ones with their defaults (else NULL)."""
    cols = []
    for name, dtype in schema_cols:
        if name in rows.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in defaults:
            cols.append(defaults[name].cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return rows.select(*cols)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack extracts of one table by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=False)
    return out
