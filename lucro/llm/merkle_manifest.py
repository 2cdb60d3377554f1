"""Merkle manifest of a dataset: one digest that stands for all rows, and proofs for each row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a last tree.  Sixteen consecutive nodes become one, so a tree of any size is
a few levels high.  Only every second level is written.  A row of such a written
table is a whole subtree: up to 256 nodes of its level in order, from which the
level between is computed again whenever proofs need its nodes, and then
forgotten.

A proof holds the siblings that a leaf meets on its way to the root.  It never
leaves the task that makes it, unless the caller writes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.components import saved
from lucro.operators.numbering import number_rows

FAN_OUT = 16
#: Levels between two written ones.
STORED_EVERY = 2
SUBTREE = FAN_OUT ** STORED_EVERY
#: From the leaf up, the siblings before and after each node.
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 (hexadecimal) of some values: each ``-`` if missing, else its length in bytes, ``:`` and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels() -> list[str]:
    """SQL for the nodes of a subtree at each level from the written one to the next written one.

    A tree has no levels above the one where a single node remains.
    """
    levels = ["nodes.digest"]
    for k in range(STORED_EVERY):
        parents = (f"transform(sequence(0, cast((size(level{k}) - 1) div {FAN_OUT} as int)), "
                   f"r -> sha2(array_join(slice(level{k}, {FAN_OUT} * r + 1, {FAN_OUT}), ''), 256))")
        levels.append(f"if(size > {FAN_OUT ** k}, {parents}, level{k})")
    return levels


def _with_levels(subtrees: DataFrame) -> DataFrame:
    for k, level in enumerate(_levels()):
        subtrees = subtrees.withColumn(f"level{k}", F.expr(level))
    return subtrees


def _stored_levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Write every second level of some trees; also their roots (``tree``, ``digest``).

    ``nodes`` has ``tree``, ``at`` (place in its tree, from 0), ``size`` (of the
    tree), ``digest`` and ``row``; the largest tree has ``most`` nodes.
    """
    stored = []
    while True:
        subtrees = nodes.groupBy("tree", "size", F.expr(f"at div {SUBTREE}").alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
        stored.append(saved(subtrees, "manifest"))
        nodes = _with_levels(stored[-1]).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / SUBTREE).alias("size"),
            F.col(f"level{STORED_EVERY}")[0].alias("digest"), F.lit(0).alias("row"))
        most = -(-most // SUBTREE)
        if most <= 1:
            return stored, saved(nodes.select("tree", "digest"), "manifest-roots")


def _with_proofs(stored: list[DataFrame], above: DataFrame) -> DataFrame:
    """(``tree``, ``digest``, ``row``, ``root``, ``proof``) of every leaf, from the top level down.

    ``above`` has ``tree``, its ``root`` and the root's own ``proof`` in the tree above.
    """
    own = []
    for k in range(STORED_EVERY):
        place = f"cast(i div {FAN_OUT ** k} as int)"
        before = f"slice(level{k}, {place} - {place} % {FAN_OUT} + 1, {place} % {FAN_OUT})"
        after = f"slice(level{k}, {place} + 2, {FAN_OUT - 1} - {place} % {FAN_OUT})"
        own.append(f"if(size > {FAN_OUT ** k}, named_struct('before', array_join({before}, ''), 'after', array_join({after}, '')), null)")
    found = above.select("tree", F.lit(0).cast("long").alias("block"), "root", "proof")
    for subtrees in reversed(stored):
        nodes = _with_levels(subtrees.join(found, ["tree", "block"])).select("tree", "root", F.explode(F.expr(
            f"transform(nodes, (x, i) -> named_struct('at', x.at, 'digest', x.digest, 'row', x.row, "
            f"'proof', concat(array_compact(array({', '.join(own)})), proof)))")).alias("n")).select("tree", "root", "n.*")
        found = nodes.withColumnRenamed("at", "block")
    return found.drop("block")


def prove_rows(rows: DataFrame, group: str, key: str, digest: str) -> tuple[str | None, DataFrame]:
    """The root over all rows, and the rows with ``subroot`` (their group's root) and ``proof``.

    Rows are leaves with the digest in the column ``digest``.  They stand in
    order of ``key`` within their group and groups in order of their value,
    missing values first; rows that share a key stand in order of their digests.
    All columns pass through; ``subroot`` and ``proof`` replace columns of that
    name.  Without rows there is no root.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "proof")]
    leaves = saved(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                               F.struct(*kept).alias("row")), "leaves")
    numbered = number_rows(leaves, ["group", "key", "digest"], "n", start=0)
    # A group is known by the number of its first row from here on, which keeps the groups' order.
    groups = saved(numbered.groupBy("group").agg(F.min("n").alias("tree"), F.count("*").alias("size")), "groups")
    n_groups, most = groups.agg(F.count("*"), F.max("size")).first()
    if not n_groups:
        return None, rows.select(*kept, F.lit("").alias("subroot"), F.lit(None).cast(PROOF).alias("proof"))
    nodes = numbered.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("n") - F.col("tree")).alias("at"), "size", "digest", "row")
    stored, subroots = _stored_levels(nodes, most)

    top = number_rows(subroots, ["tree"], "at", start=0).select(
        F.lit(0).cast("long").alias("tree"), "at", F.lit(n_groups).alias("size"), "digest", F.col("tree").alias("row"))
    top_stored, roots = _stored_levels(top, n_groups)
    root = roots.first()["digest"]
    whole = roots.select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = _with_proofs(top_stored, whole).select(F.col("row").alias("tree"), F.col("digest").alias("root"), "proof")
    return root, _with_proofs(stored, above).select("row.*", F.col("root").alias("subroot"), "proof")


def fold_proof(proof: Column, digest: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings; the true root only if the digest is the leaf's."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
