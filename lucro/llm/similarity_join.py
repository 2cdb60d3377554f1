"""Exact n-gram Jaccard join of all documents, as connected classes.

Two sets whose similarity reaches the threshold must share a token within a
short prefix of each, under any order of the tokens.  The join uses several
orders: the first finds candidates by joining on prefix tokens; only those that
also share prefix tokens under each other order, and that cheap bounds leave
room for, get their texts joined and their sets compared.

Equal sets are folded first.  Near copies then link to the smallest document
that shares their lowest token, and only pairs that are not already connected
are searched for, so a group of thousands of copies costs one comparison a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.bpe_codec import groups
from lucro.llm.components import connected_components, saved
from lucro.llm.text_hashing import mix, shingle_sets

#: Token orders; each is a keyed permutation of the token hashes.
ORDERS = tuple(np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)) for k in (1, 2, 3, 4))
#: A token in this many of the texts looked at together, of about so many bytes, counts as frequent there.
FREQUENT, FREQUENT_IN_BYTES = 3, 1_000_000
#: The most frequent tokens that go last in the first order.  A bound on memory only: any order gives all links.
MOST_FREQUENT = 500_000
#: Texts compared with one that travels with them.
COMPARED_TOGETHER = 200
#: Bits in which ids are marked.  A bound on memory only: the more ids share a bit, the more texts are moved in vain.
MARKS = 1 << 24
SKETCH = ["s0", "s1", "s2", "s3"]
#: Sets of more tokens also have a wider sketch, of this many bits.
LARGE, WIDE_BITS = 256, 4096


def _ranks(tokens: np.ndarray, order: int) -> np.ndarray:
    return mix(tokens ^ ORDERS[order])


def _prefix(tokens: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of lowest rank, of which a similar set must hold one."""
    size = len(tokens) - -(-percent * len(tokens) // 100) + 1
    return tokens if size >= len(tokens) else tokens[np.argpartition(ranks, size - 1)[:size]]


def _describe(texts: list[str | None], words: int) -> dict[str, np.ndarray | pa.Array]:
    """What the join needs to know of each set besides the set."""
    sets = shingle_sets(texts, words)
    sizes = np.array([len(s) for s in sets], np.int64)
    tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner, full = np.repeat(np.arange(len(sets)), sizes), np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]

    def each(reduced: np.ndarray) -> np.ndarray:
        out = np.zeros(len(sets), np.uint64)
        out[full] = reduced
        return out.view(np.int64)

    def reduce(f: np.ufunc, values: np.ndarray) -> np.ndarray:
        return each(f.reduceat(values, starts) if len(full) else values[:0])

    # Bit i tells whether the number of tokens in class i is odd: two sets differ in at least as many tokens as bits.
    def parities(chosen: np.ndarray, width: int) -> np.ndarray:
        place = np.cumsum(chosen) - 1
        of = chosen[owner]
        odd = np.bincount(place[owner[of]] * width + (tokens[of] >> np.uint64(65 - width.bit_length())).astype(np.int64),
                          minlength=width * chosen.sum()) & 1
        return np.packbits(odd.astype(np.uint8).reshape(-1, width), axis=1).view(np.int64)

    bits, large = parities(np.ones(len(sets), bool), 256), sizes > LARGE
    wide = np.concatenate(([0], np.cumsum(large * (WIDE_BITS // 64)))).astype(np.int32)
    lowest = np.stack([reduce(np.minimum, _ranks(tokens, k)) for k in range(len(ORDERS))], axis=1)
    seen, times = np.unique(tokens, return_counts=True)
    often = times >= FREQUENT
    frequent = [[] for _ in sets]
    if sets:
        frequent[0] = [{"token": t, "n": n} for t, n in zip(seen[often].view(np.int64).tolist(), times[often].tolist())]
    return {
        "n": sizes, "d0": reduce(np.add, mix(tokens)), "d1": reduce(np.add, mix(tokens ^ ORDERS[1])),
        **{name: np.ascontiguousarray(bits[:, k]) for k, name in enumerate(SKETCH)},
        "wide": pa.ListArray.from_arrays(pa.array(wide), pa.array(parities(large, WIDE_BITS).ravel())),
        "lowest": pa.array(lowest.tolist(), pa.list_(pa.int64())),
        "frequent": pa.array(frequent, pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())]))),
    }


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two sets leave room for a link."""
    differ = " + ".join(f"bit_count({a}.{s} ^ {b}.{s})" for s in SKETCH)
    return F.expr(f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) "
                  f"and ({differ}) * {100 + percent} <= ({a}.n + {b}.n) * {100 - percent}")


def _marked(rows: DataFrame, id: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose id may be in the column ``id`` of ``ids``; with ``left_anti`` the others, which surely are not.

    Only hashes of the ids are broadcast, as bits.  A join of the rows left over then moves few texts that it does not need.
    """

    def place(key: Column) -> tuple[Column, Column]:
        mark = F.pmod(F.xxhash64(key.cast("long")), F.lit(MARKS))
        return F.shiftright(mark, 6), mark.bitwiseAND(F.lit(63)).cast("int")

    word, bit = place(ids["id"])
    marks = ids.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    word, bit = place(rows[id])
    return rows.join(F.broadcast(marks), (word == marks["_word"]) & (F.bit_get(marks["_bits"], bit) == 1), how)


def _least_shared(a: str, b: str, percent: int) -> Column:
    """How many tokens the prefixes of two sets have in common at least, if the sets link.

    A token of the prefix that ends first, if the other set has it too, is in the other prefix as well.  So that
    prefix can only miss as many tokens as linked sets of these sizes may differ in.
    """
    return F.expr(f"({percent} * ({a}.n + {b}.n) + {99 + percent}) div {100 + percent} + 1 "
                  f"- ({percent} * greatest({a}.n, {b}.n) + 99) div 100")


def _close_enough(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose wide sketches leave room for a link, and that share a prefix token under every further order."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in groups(batch["text"]):
                sets = shingle_sets(group, words)
                found = {f"p{k}": pa.array([_prefix(x, _ranks(x, k), percent).view(np.int64) for x in sets], pa.list_(pa.int64()))
                         for k in range(1, len(ORDERS))}
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(at, len(group)), **found})
                at += len(group)

    def with_both(rows: DataFrame, of: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(of.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return rows

    differ = "aggregate(zip_with(wide_a, wide_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    room = f"size(wide_a) = 0 or size(wide_b) = 0 or {differ} * {100 + percent} <= (n_a + n_b) * {100 - percent}"
    pairs = saved(with_both(pairs, classes, "n", "wide").where(room).select("a", "b"), "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    orders = [f"p{k}" for k in range(1, len(ORDERS))]
    found = saved(_marked(texts, "id", ids).join(ids, "id").select("id", "text").mapInArrow(
        prefixes, "id long, " + ", ".join(f"{c} array<long>" for c in orders)), "prefixes")
    shares = " and ".join(f"arrays_overlap({c}_a, {c}_b)" for c in orders)
    return saved(with_both(pairs, found.dropDuplicates(["id"]), *orders).where(shares).select("a", "b"), "candidates")


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough.

    A text ``a`` travels once with up to ``COMPARED_TOGETHER`` of its partners, not with each.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, lead_set = None, None
        for batch in batches:
            at, found = 0, []
            ids, leads = batch["id"].to_pylist(), batch["a"].to_pylist()
            for group in groups(batch["text"]):
                for tokens in shingle_sets(group, words):
                    if leads[at] == ids[at]:
                        lead, lead_set = ids[at], tokens
                    elif lead == leads[at]:
                        shared = len(np.intersect1d(lead_set, tokens, True))
                        if 100 * shared >= percent * (len(lead_set) + len(tokens) - shared):
                            found.append((lead, ids[at]))
                    at += 1
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]},
                                             pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts"))
    dealt = pairs.join(sizes, "a").select("a", F.expr("pmod(xxhash64(b), parts)").alias("part"), F.col("b").alias("id"))
    leads = sizes.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("a").alias("id"))
    needed = dealt.unionByName(leads)
    together = needed.join(_marked(texts, "id", needed), "id").select("a", "part", "id", "text")
    ordered = together.repartition("a", "part").sortWithinPartitions("a", "part", F.col("id") != F.col("a"))
    return saved(ordered.select("a", "id", "text").mapInArrow(compare, "a long, b long"), "links")


def similar_classes(rows: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row (``id``, ``n_shingles``, ``component_id``) for each input row.

    Two texts link when the distinct ``words``-word shingles they share are at
    least ``percent`` percent of all that either has.  ``component_id`` is the
    smallest id that links lead to.  Words are compared with A-Z as a-z; a text
    with fewer words is one shingle.  A missing or empty text links with
    nothing.  Rows that share an id count as one document; rows without an id
    take the class of an equal text, or none.
    """
    texts = rows.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in groups(batch["text"], FREQUENT_IN_BYTES):
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(at, len(group)), **_describe(group, words)})
                at += len(group)

    described = saved(texts.mapInArrow(
        describe, "id long, n long, d0 long, d1 long, s0 long, s1 long, s2 long, s3 long, wide array<long>, lowest array<long>, "
                  "frequent array<struct<token: long, n: long>>"), "sets")
    classes = saved(described.where("n > 0 and id is not null").groupBy("n", "d0", "d1").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in (*SKETCH, "wide", "lowest")]), "classes")

    # Near copies: each class against the smallest one with the same lowest token, in each order.
    lows = classes.select("id", "n", *SKETCH, F.posexplode("lowest").alias("order", "token"))
    first = lows.groupBy("order", "token").agg(F.min(F.struct("id", "n", *SKETCH)).alias("p"), F.count("*").alias("m")).where("m > 1")
    near = (lows.alias("q").join(first, ["order", "token"]).where("q.id > p.id").where(_may_link("p", "q", percent))
            .select(F.col("p.id").alias("a"), F.col("q.id").alias("b")).distinct())
    links = _linked(_close_enough(near, classes, texts, words, percent), texts, words, percent)
    joined = connected_components(links)

    # All other pairs: those of different components that share a prefix token in the first order.
    top = (described.select(F.explode("frequent").alias("f")).groupBy("f.token").agg(F.sum("f.n").alias("n"))
           .orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).select("token").toArrow())
    frequent = np.sort(top["token"].to_numpy().view(np.uint64))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in groups(batch["text"]):
                found = []
                for tokens in shingle_sets(group, words):
                    ranks = _ranks(tokens, 0) >> np.uint64(1)
                    if len(frequent):
                        place = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
                        ranks |= (frequent[place] == tokens).astype(np.uint64) << np.uint64(63)
                    found.append(_prefix(tokens, ranks, percent).view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(at, len(group)), "tokens": pa.array(found, pa.list_(pa.int64()))})
                at += len(group)

    known = classes.join(joined, F.col("id") == F.col("node"), "left").select(
        "id", "n", *SKETCH, F.coalesce("component", "id").alias("component"))
    shared = (texts.mapInArrow(prefixes, "id long, tokens array<long>").join(known.select("id", "component"), "id")
              .select("id", "component", F.explode("tokens").alias("token")))
    bucket = "over (partition by token)"
    shared = shared.selectExpr("id", "component", "token", f"min(component) {bucket} as low", f"max(component) {bucket} as high")
    shared = saved(shared.where("low < high").select("id", "token"), "prefixes").join(known, "id")
    pairs = (shared.alias("p").join(shared.alias("q"), "token").where("p.id < q.id and p.component <> q.component")
             .where(_may_link("p", "q", percent))
             .select(F.col("p.id").alias("a"), F.col("q.id").alias("b"), _least_shared("p", "q", percent).alias("least"))
             .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("least").alias("least")).where("shared >= least").select("a", "b"))
    links = links.union(_linked(_close_enough(pairs, classes, texts, words, percent), texts, words, percent))
    joined = connected_components(links)

    named = classes.join(joined, F.col("id") == F.col("node"), "left").select(
        "n", "d0", "d1", F.coalesce("component", "id").alias("component_id"))
    return described.join(named, ["n", "d0", "d1"], "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def keep_first_of_class(rows: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows without near duplicates: of each class the one with the smallest id stays.

    Texts without words and rows without an id have no duplicates and stay.  Of
    rows that share the kept id, one stays.
    """
    classes = similar_classes(rows, id, text, words, percent)
    ids = saved(classes.where(f"`{id}` is not null").groupBy(F.col(id).alias("_id")).agg(
        F.count("*").alias("_times"), F.min("component_id").alias("_first")).where("_times > 1 or _first <> _id"), "duplicates")
    marks = ids.select(F.col("_id").alias("id"))
    some = _marked(rows, id, marks)
    marked = some.join(ids, some[id] == ids["_id"], "left")
    once = marked.where("_times is null").select(*[some[c] for c in rows.columns])
    repeated = marked.where("_times > 1 and _first = _id").select(*[some[c] for c in rows.columns])
    return _marked(rows, id, marks, "left_anti").unionByName(once).unionByName(repeated.dropDuplicates([id]))
