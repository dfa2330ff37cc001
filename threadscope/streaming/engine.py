"""Plumbing shared by the streaming jobs.

Sources are Parquet file streams: new files landing in a table's folder
become new micro-batches, in arrival order. Sinks are either Spark's
file sink (exactly once through its own commit log) for append-only
results, or a change log written by `foreachBatch` for results that are
updated in place; the current table is then the newest row per key in
the log. A replayed batch rewrites identical rows under the same batch
id, so readers lose nothing and count nothing twice.

Every query keeps its progress and state in a checkpoint folder, so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from threadscope.sources.tables import read_written


def exact_glob(base_dir: str, table: str) -> str:
    """A glob matching only `<base_dir>/<table>.parquet` (file or folder).

    The file stream source needs a folder or a glob; a one-letter
    character class keeps the match exact.
    """
    return os.path.join(base_dir, f"{table[:-1]}[{table[-1]}].parquet")


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files under `path` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class Running:
    """A streaming job at work: its queries and, from `result()`, its table as of now."""

    queries: tuple[StreamingQuery, ...]
    result: Callable[[], DataFrame]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def outcome(queries: Sequence[StreamingQuery], result: Callable[[], DataFrame], once: bool) -> DataFrame | Running:
    """The result table of a job that has caught up, or the handle of one that goes on."""
    return result() if once else Running(tuple(queries), result)


def appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a file sink has written so far."""
    rows = read_written(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint; with `once`, process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def change_log_writer(path: str, keys: Sequence[str] | None = None, snapshot_every: int = 0,
                      order: str = "batch_id") -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending a batch's rows under `batch_id=<id>/`.

    With `keys` and `snapshot_every`, every that many batches the current
    table (newest `order` per key) is also written as a snapshot, so
    readers skip older batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(path))
        if keys and snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            write_snapshot(batch.sparkSession, path, keys, batch_id, order)

    return write


def _snapshots(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, path: str, upto: int | None = None) -> tuple[int, str] | None:
    marks = read_written(spark, os.path.join(_snapshots(path), "commits"), "upto bigint, folder string")
    if marks is None:
        return None
    if upto is not None:
        marks = marks.where(F.col("upto") <= F.lit(upto))
    row = marks.orderBy(F.col("upto").desc(), F.col("folder")).first()
    return (row["upto"], row["folder"]) if row else None


def write_snapshot(spark: SparkSession, path: str, keys: Sequence[str], upto: int,
                   order: str = "batch_id") -> None:
    """Write the current table as of batch `upto` to a new folder, then its commit row.

    A replayed batch writes another, identical snapshot beside the first.
    """
    current = current_from_changes(spark, path, keys, upto=upto, order=order)
    folder = f"upto={upto}-{uuid.uuid4().hex[:12]}"
    current.write.parquet(os.path.join(_snapshots(path), folder))
    spark.createDataFrame([(upto, folder)], "upto bigint, folder string").write.mode("append") \
        .parquet(os.path.join(_snapshots(path), "commits"))


def current_from_changes(spark: SparkSession, path: str, keys: Sequence[str],
                         schema: StructType | str | None = None, upto: int | None = None,
                         order: str = "batch_id") -> DataFrame:
    """The newest row per key, by `order`: the latest snapshot plus the batches after it.

    Batches are folders (`batch_id=<id>`), so the batch filter prunes
    whole folders and a read never scans the log from its start once a
    snapshot exists.
    """
    log = read_written(spark, path)
    if log is None:
        if schema is None:
            raise FileNotFoundError(f"no change log at {path}")
        return spark.createDataFrame([], schema)
    base = _latest_snapshot(spark, path, upto)
    if upto is not None:
        log = log.where(F.col("batch_id") <= F.lit(upto))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    if base is not None:
        upto_base, folder = base
        snap = (spark.read.parquet(os.path.join(_snapshots(path), folder))
                .withColumn("batch_id", F.lit(upto_base).cast("bigint")))
        log = snap.select(*keys, *values, "batch_id").unionByName(
            log.where(F.col("batch_id") > F.lit(upto_base)).select(*keys, *values, "batch_id"))
    packed = F.struct(*[F.col(c) for c in values])
    return (log.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
