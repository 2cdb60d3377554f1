"""Versioned publishing of tables, load logging and database loads.

Parquet has no transactions, so a table is a folder of immutable versions
plus a publication log:

    <root>/versions/<version>/...     data written by one run
    <root>/_published/                one row per publication

A version may replace only some partitions of the table (see :func:`publish`); its
row in the log then says which earlier versions hold the others.  A run writes its version completely first and only then appends its row to
the publication log; readers take the newest logged version.  A run that
fails, or whose new version is empty, publishes nothing, so readers keep
seeing the previous version.  Both writes go through Spark's committers, so
this works on any file system Spark writes to.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lucro.session import scratch_path


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str) -> str:
    return os.path.join(root, "versions", version)


def _published_log(root: str) -> str:
    return os.path.join(root, "_published")


#: ``earlier`` lists older versions that readers still need, each with the values of ``part`` that later ones replaced.
PUBLICATION = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("part", T.StringType()), T.StructField("earlier", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])
#: A table is written whole again rather than read from more versions than this.
MOST_VERSIONS_READ = 16


def _latest_publication(spark: SparkSession, root: str) -> Row | None:
    return read_appended(spark, _published_log(root), PUBLICATION).orderBy(F.desc("version")).first()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version of a table, or None when nothing is published."""
    latest = _latest_publication(spark, root)
    return latest and latest.version


def can_replace_parts(spark: SparkSession, root: str) -> bool:
    """Whether the next version may replace partitions only, or has to hold the whole table."""
    latest = _latest_publication(spark, root)
    return latest is not None and len(latest.earlier or {}) + 1 < MOST_VERSIONS_READ


def part_value(column: str) -> Column:
    """A partition column's value as publications note it."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


BATCH_LOG = T.StructType([T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """The attempt that counts for each finished batch."""
    return read_appended(spark, os.path.join(root, "_finished"), BATCH_LOG).groupBy("batch").agg(F.min("attempt").alias("attempt"))


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished batches under ``root``."""
    return [r.batch for r in _finished(spark, root).select("batch").collect()]


def write_batch(df: DataFrame, root: str, batch: int) -> bool:
    """Write the rows of a numbered batch under ``root`` unless an earlier attempt finished it.

    For work that may be replayed with the same rows, such as a streaming
    micro-batch after a restart.  Every attempt writes to a folder of its own
    and is logged once all its files are in place; readers see logged attempts
    only, so one that died at any point leaves nothing visible.
    """
    spark = df.sparkSession
    if not _finished(spark, root).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = new_version()
    df.write.parquet(os.path.join(root, f"batch={batch}", f"attempt={attempt}"))
    spark.createDataFrame([(batch, attempt)], BATCH_LOG).coalesce(1).write.mode("append").parquet(os.path.join(root, "_finished"))
    return True


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType | None = None, last_only: bool = False, only: Sequence[int] | None = None
) -> DataFrame:
    """Rows of all finished batches under ``root``, the last one or those numbered in ``only``, with their ``batch`` number."""
    finished = _finished(spark, root).orderBy(F.desc("batch"))
    if only is not None:
        finished = finished.where(F.col("batch").isin(list(only)))
    folders = [os.path.join(root, f"batch={r.batch}", f"attempt={r.attempt}") for r in (finished.limit(1) if last_only else finished).collect()]
    if not folders:
        return spark.createDataFrame([], T.StructType([*(schema or T.StructType()).fields, BATCH_LOG["batch"]]))
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, *BATCH_LOG.fields]))
    return reader.parquet(*folders).withColumn("batch", F.col("batch").cast("long")).drop("attempt")


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended to a folder so far; none if nothing has written there yet."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


RUN_LOG = T.StructType([T.StructField("run", T.StringType())])


def write_run(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Append the tables of one run under ``root``: readers see all of them once the last is written, or none."""
    run = new_version()
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(root, name, run))
    spark.createDataFrame([(run,)], RUN_LOG).coalesce(1).write.mode("append").parquet(os.path.join(root, "_runs"))


def read_runs(spark: SparkSession, root: str, table: str, schema: T.StructType | str) -> DataFrame:
    """Rows of a table from all finished runs under ``root``."""
    runs = read_appended(spark, os.path.join(root, "_runs"), RUN_LOG).collect()
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, table, r.run) for r in runs])


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Rows written to the shared folder and read back, for results that several outputs are made of."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_published(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """What readers of the table see now; None when nothing was ever published."""
    latest = _latest_publication(spark, root)
    if latest is None:
        return None
    seen = None
    for version, replaced in sorted({**(latest.earlier or {}), latest.version: []}.items()):
        # The oldest version is a whole one; a later one that only removes rows has no file to take a schema from.
        reader = spark.read if schema is None else spark.read.schema(schema)
        rows = reader.parquet(version_path(root, version))
        schema = schema or rows.schema
        if replaced:
            rows = rows.where(~part_value(latest.part).isin(replaced))
        seen = rows if seen is None else seen.unionByName(rows)
    return seen


def publish(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    keep_on_empty: bool = True,
    counted: str = "true",
    version: str | None = None,
    replaces: tuple[str, Sequence[str]] | None = None,
    gathered: bool = False,
) -> tuple[str | None, int]:
    """Write ``df`` as a new version of the table at ``root`` and publish it.

    Returns (version, rows); only rows for which the condition ``counted``
    holds count.  ``version`` names the version (see :func:`new_version`).  With ``keep_on_empty`` an empty result is
    not published and the published version stays as it was (version None).
    Rows are counted while writing, with an observation, not by a second job.
    With ``partition_by``, rows are gathered by those columns first, unless they come
    ``gathered``: a folder then has few files, of even size, however many tasks made its rows.

    ``replaces`` names a partition column and some of its values (as
    :func:`part_value` gives them): ``df`` then replaces only the rows with those
    values, and readers take all others from the versions that hold them now.
    """
    spark = df.sparkSession
    version = version or new_version()
    path = version_path(root, version)
    part, earlier = None, None
    if replaces:
        part, values = replaces
        latest = _latest_publication(spark, root)
        earlier = {v: sorted({*gone, *values}) for v, gone in {**(latest.earlier or {}), latest.version: []}.items()}
    obs = Observation("publish")
    if partition_by and not gathered:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.observe(obs, F.count_if(F.expr(counted)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    if rows == 0 and keep_on_empty:
        return None, 0
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marker = spark.createDataFrame([(version, rows, now, part, earlier)], PUBLICATION)
    marker.coalesce(1).write.mode("append").parquet(_published_log(root))
    return version, rows


LOG_SCHEMA = T.StructType([
    T.StructField("module", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

LOG_STATUSES = ("iniciado", "ok", "error")


def append_log(spark: SparkSession, log_path: str, rows: list[tuple]) -> None:
    """Append load-log rows (module, target, step, status, rows, ms, message)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    data = [(*r, now) for r in rows]
    for r in data:
        if r[3] not in LOG_STATUSES:
            raise ValueError(f"unknown load status {r[3]!r}")
    spark.createDataFrame(data, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def audited(
    spark: SparkSession,
    log_path: str,
    module: str,
    target_table: str,
    step: str,
    action: Callable[[], int],
) -> int:
    """Run one load step and log it: 'ok' with the rows written, or 'error' with
    the message (rows NULL), after which the error is raised again."""
    start = time.perf_counter()
    try:
        rows = action()
    except Exception as err:
        ms = int((time.perf_counter() - start) * 1000)
        message = str(err).strip() or type(err).__name__
        append_log(spark, log_path, [(module, target_table, step, "error", None, ms, message)])
        raise
    ms = int((time.perf_counter() - start) * 1000)
    append_log(spark, log_path, [(module, target_table, step, "ok", int(rows), ms, None)])
    return rows


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a relational table in parallel ranges of a numeric key (or whole when no key)."""
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Replace a database table's rows with ``df`` in batched inserts.

    ``truncate`` keeps the table definition (and its constraints) and empties
    it before the insert, as the reporting database expects.  An empty ``df``
    leaves the table as it is.
    """
    if df.isEmpty():
        return
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("truncate", "true")
    df.write.jdbc(url, table, mode="overwrite", properties=props)

