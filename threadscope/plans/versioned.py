"""Tables kept current by upserts, stored as change sets with periodic snapshots.

A commit writes only its own batch, then a log row that makes it count, so
a stopped job keeps every finished commit and leaves no half-applied one.
Readers take the newest snapshot and the change sets after it. The rule
that picks each key's row must not depend on order or repeats.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession

from threadscope.sources.tables import read_written

SNAPSHOT_EVERY = 16
#: Commits written at the same time, so that small ones don't leave a cluster idle.
AT_ONCE = 8
_log_lock = Lock()
_LOG = "number long, folder string, snapshot boolean, labels array<string>"

Latest = Callable[[DataFrame], DataFrame]


def commits(spark: SparkSession, state: str) -> list[Row]:
    """The log of a table in order: one row per commit or snapshot."""
    log = read_written(spark, os.path.join(state, "log"), _LOG)
    return [] if log is None else log.orderBy("number", "snapshot", "folder").collect()


def current(spark: SparkSession, state: str, latest: Latest) -> DataFrame | None:
    """The table as of the last commit, or None before the first."""
    log = commits(spark, state)
    if not log:
        return None
    start = max((i for i, row in enumerate(log) if row["snapshot"]), default=0)
    return latest(spark.read.parquet(*[os.path.join(state, row["folder"]) for row in log[start:]]))


def _add(rows: DataFrame, state: str, number: int, snapshot: bool, labels: Sequence[str] = (),
         beside: dict[str, DataFrame] | None = None) -> None:
    name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    folder = f"{'snapshots' if snapshot else 'changes'}/{name}"
    rows.write.parquet(os.path.join(state, folder))
    for kind, table in (beside or {}).items():
        table.write.parquet(os.path.join(state, kind, name))
    entry = rows.sparkSession.createDataFrame([(number, folder, snapshot, list(labels))], _LOG).coalesce(1)
    with _log_lock:  # jobs that append to one folder at the same time delete each other's unfinished files
        entry.write.mode("append").parquet(os.path.join(state, "log"))


def commit(batch: DataFrame, state: str, latest: Latest, labels: Sequence[str] = ()) -> None:
    """Apply a batch."""
    commit_each(batch.sparkSession, [labels], lambda _: (batch, {}), state, latest)


def commit_each(spark: SparkSession, groups: Sequence[Sequence[str]],
                read: Callable[[Sequence[str]], tuple[DataFrame, dict[str, DataFrame]]],
                state: str, latest: Latest) -> None:
    """Apply one batch per group of labels, each by a commit of its own, AT_ONCE at a time.

    `read` gives a group's batch and the side tables that are written and
    count with it. Every commit counts as soon as it is done, whatever
    becomes of the others. A snapshot, if one is due, follows the last.
    """
    log = commits(spark, state)
    before = log[-1]["number"] if log else 0

    def apply(number: int, labels: Sequence[str]) -> None:
        batch, beside = read(labels)
        _add(latest(batch), state, number, False, labels, beside)

    last = before + len(groups)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(apply, range(before + 1, last + 1), groups))
    if last // SNAPSHOT_EVERY > before // SNAPSHOT_EVERY:
        _add(current(spark, state, latest), state, last, True)


def read_beside(spark: SparkSession, state: str, kind: str) -> DataFrame | None:
    """A side table of all commits that count."""
    names = [row["folder"].split("/")[1] for row in commits(spark, state) if not row["snapshot"]]
    return spark.read.parquet(*[os.path.join(state, kind, n) for n in names]) if names else None
