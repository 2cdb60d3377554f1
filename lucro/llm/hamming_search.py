"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments.  Each segment has a table from its value to the
codes that hold it, and all tables are spread over the cluster by segment and
value.  A search looks up every value within a radius of the query's own and
raises that radius until the k-th best distance is proven: codes that differ by
more than ``r`` bits in each segment differ by at least ``segments * (r + 1)``.

Each radius is one join for the queries that are still open.  A query carries
its k-th best distance so far, so that later joins keep only better codes.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.components import saved

WORD = 64
#: Most values of a segment that a query looks up at one radius; beyond it, the code is cut into narrow segments.
MOST_VALUES = 4_096
#: Bits of a narrow segment; it has no more values than that at any radius.
NARROW = 12


def sign_code(vector: Column) -> Column:
    """Code of a vector as 64-bit words: bit i is set where value i is positive.

    Missing values count as not positive; a missing vector has no code, and an empty one has no word.
    """
    signs = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i % WORD)).otherwise(
        F.lit(0).cast("long")))
    words = F.filter(F.transform(signs, lambda x, i: F.when(i % WORD == 0, i + 1)), lambda start: start.isNotNull())
    return F.transform(words, lambda start: F.aggregate(F.slice(signs, start, WORD), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


def _cuts(bits: int, width: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: as few as ``width`` allows, of almost equal width."""
    count = -(-bits // width)
    edges = [bits * s // count for s in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment_value(first: int, width: int) -> Column:
    """Bits ``first`` to ``first + width`` of the columns ``w0``, ``w1`` and so on."""
    word, shift = divmod(first, WORD)
    value = F.shiftrightunsigned(f"w{word}", shift)
    if shift + width > WORD:
        value = value.bitwiseOR(F.shiftleft(f"w{word + 1}", WORD - shift))
    return value.bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _segments(codes: DataFrame, cuts: list[tuple[int, int]], radii: range = range(1)) -> DataFrame:
    """One row for each segment of a code and each value that differs from it by a number of bits in ``radii``."""
    def flips(width: int) -> Column:
        masks = [sum(1 << b for b in flipped) for r in radii for flipped in combinations(range(width), r)]
        return F.expr(f"array({','.join(f'{m}L' for m in masks)})") if masks else F.expr("cast(array() as array<long>)")

    masks = {width: flips(width) for _, width in cuts}
    cut = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), _segment_value(*c).alias("value"), F.lit(c[1]).alias("width"))
                              for s, c in enumerate(cuts)]))
    found = codes.withColumn("cut", cut)
    if radii == range(1):
        return found.select("*", "cut.segment", "cut.value").drop("cut")
    chosen = F.coalesce(*[F.when(F.col("cut.width") == width, m) for width, m in masks.items()])
    return (found.withColumn("mask", F.explode(chosen))
            .select("*", "cut.segment", F.col("cut.value").bitwiseXOR(F.col("mask")).alias("value")).drop("cut", "mask"))


def nearest_codes(rows: DataFrame, queries: DataFrame, bits: int = WORD, k: int = 10) -> DataFrame:
    """(``query_id``, ``rank``, ``id``, ``distance``): the ``k`` nearest rows of each query.

    Both inputs have ``id`` and ``code``, an array of 64-bit words of which the
    first ``bits`` bits count; words that a code lacks are zero.  Rows without
    id or code are left out, and a query isn't its own neighbour.  Ties go to
    the smallest id.  Rows with equal codes are folded to their ``k + 1``
    smallest ids first, since no answer can hold more of them.
    """
    words = [f"w{i}" for i in range(-(-bits // WORD))]
    rows, queries = (x.where("id is not null and code is not null").select(
        F.col("id").cast("long"), *[F.coalesce(F.get("code", F.lit(i)), F.lit(0)).alias(w) for i, w in enumerate(words)]).distinct()
        for x in (rows, queries))
    # Two steps, so that the copies of one common code are spread over tasks before they meet.
    rank, code = f"row_number() over (partition by {{}} order by id) <= {k + 1}", ", ".join(words)
    few = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))).selectExpr("*", rank.format(f"{code}, part") + " as few").where("few")
    rows = saved(few.drop("few").selectExpr("*", rank.format(code) + " as few").where("few").select("id", *words), "codes")
    queries = saved(queries.withColumnRenamed("id", "query_id"), "queries")

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    apart = sum((F.bit_count(F.col(f"held.{w}").bitwiseXOR(F.col(f"asked.{w}"))) for w in words), F.lit(0))
    best = rows.sparkSession.createDataFrame([], "query_id long, id long, distance int")
    cuts = _cuts(bits, max(4, int(log2(rows.count() + 1)) - 2))
    radius, proven = 0, 0
    while True:
        width = max(w for _, w in cuts)
        radii = range(radius, radius + 1)
        if comb(width, radius) > MOST_VALUES:
            # Nothing is known of the new segments yet: look up all radii that the old ones had proven, and one more.
            cuts = _cuts(bits, NARROW)
            radius = proven // len(cuts)
            radii, width = range(radius + 1), NARROW
        if radius > width:
            break
        reached = best.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("bound"))
        still = (queries.join(reached, "query_id", "left").where(f"n is null or n < {k} or bound >= {proven}")
                 .select("query_id", *words, F.when(F.col("n") >= k, F.col("bound")).otherwise(bits).alias("bound")))
        if still.isEmpty():
            break
        lookups = _segments(still.repartition(tasks, "query_id"), cuts, radii)
        # Spark takes the lookups for as few as the queries, and would broadcast them.
        met = lookups.alias("asked").join(_segments(rows, cuts).alias("held").hint("merge"), ["segment", "value"])
        met = met.select("query_id", "id", apart.alias("distance"), "bound").where("id <> query_id and distance <= bound").drop("bound")
        # A code met in several segments has one dense rank.
        ranked = best.union(met).selectExpr("*", "dense_rank() over (partition by query_id order by distance, id) as rank")
        best = saved(ranked.where(F.col("rank") <= k).select("query_id", "id", "distance").distinct(), "nearest")
        radius += 1
        proven = len(cuts) * radius
    return best.selectExpr("query_id", "row_number() over (partition by query_id order by distance, id) as rank", "id", "distance")
