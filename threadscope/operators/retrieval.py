"""The items with the greatest inner products, without scoring every pair.

Items are ordered by the length of their factors. No item can score more
than the product of its length and the asker's, so a search that goes down
this order stops as soon as that bound is below the asker's k-th best.

Items are taken in pieces of bounded size, each sent to the tasks that hold
the askers. Most askers are done after the first piece; only the others
meet the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.affinity import dense_index
from threadscope.session import checkpoint

#: Numbers in one piece of item factors, and items scored between two looks at the bound.
PIECE, STEP = 1 << 22, 512
#: Askers handled together.
ASKERS = 1024

_SCHEMA = "asker string, vector array<double>, take int, items array<long>, scores array<double>, open boolean"


def _lists(rows: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The first `counts` values of each row as lists."""
    flat = rows[np.arange(rows.shape[1]) < counts[:, None]]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(flat, kind))


def _search(askers: DataFrame, ids: np.ndarray, factors: np.ndarray, rest: float) -> DataFrame:
    """Improves the askers' best items with one piece; `rest` is the greatest length after it."""
    lengths = np.linalg.norm(factors, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ASKERS):
                part = batch.slice(at, ASKERS)
                take = part.column(2).to_numpy()
                n, k = len(part), int(take.max())
                vectors = part.column(1).flatten().to_numpy().reshape(n, -1)
                size = np.linalg.norm(vectors, axis=1)
                items, scores = np.full((n, k), -1, np.int64), np.full((n, k), -np.inf)
                held = np.diff(part.column(3).offsets.to_numpy())
                filled = np.arange(k) < held[:, None]
                items[filled], scores[filled] = (part.column(i).flatten().to_numpy() for i in (3, 4))
                for low in range(0, len(ids), STEP):
                    # A little slack, as both sides of the bound are rounded.
                    reach = np.flatnonzero(size * lengths[low] * (1 + 1e-9) >= scores[np.arange(n), take - 1])
                    if not len(reach):
                        break
                    both = np.concatenate([scores[reach], vectors[reach] @ factors[low:low + STEP].T], 1)
                    named = np.concatenate([items[reach], np.broadcast_to(ids[low:low + STEP], (len(reach), len(ids[low:low + STEP])))], 1)
                    best = np.lexsort((named, -both), axis=1)[:, :k]
                    scores[reach], items[reach] = np.take_along_axis(both, best, 1), np.take_along_axis(named, best, 1)
                counts = np.minimum((items >= 0).sum(1), take)
                more = size * rest * (1 + 1e-9) >= scores[np.arange(n), take - 1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], _lists(items, counts, pa.int64()), _lists(scores, counts, pa.float64()),
                     pa.array(more & (rest >= 0))], ["asker", "vector", "take", "items", "scores", "open"])

    return askers.mapInArrow(run, _SCHEMA)


def top_products(askers: DataFrame, items: DataFrame) -> DataFrame:
    """(asker, rank, item, score) from askers (asker, vector, take) and items (item, vector).

    Each asker gets its `take` items (all, if there are fewer) with the
    greatest inner product of both vectors, ranked from 0; equal scores go
    by the smaller item. Askers with take < 1 get none.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    ordered = dense_index(items.select(F.col("item").cast("long").alias("item"), F.col("vector").cast("array<double>").alias("vector"))
                          .withColumn("length", length), [F.col("length").desc(), F.col("item")], "place")
    first = ordered.where("place = 0").first()
    waiting = (askers.where("take >= 1")
               .select(F.col("asker").cast("string").alias("asker"), F.col("vector").cast("array<double>").alias("vector"),
                       F.col("take").cast("int").alias("take"), F.array().cast("array<long>").alias("items"),
                       F.array().cast("array<double>").alias("scores"), F.lit(True).alias("open")))
    done, at, size = [waiting.limit(0)], 0, PIECE // max(1, len(first.vector)) if first else 0
    while first:
        piece = ordered.where((F.col("place") >= at) & (F.col("place") <= at + size)).orderBy("place").collect()
        piece, after = piece[:size], piece[size:]
        rest = after[0].length if after else -1.0
        found = _search(waiting, np.array([r.item for r in piece]), np.array([r.vector for r in piece]), rest)
        if not after:
            done.append(found)
            break
        found = checkpoint(found)
        done.append(found.where(~F.col("open")))
        waiting, at = found.where("open"), at + size
        if waiting.isEmpty():
            break
    return (reduce(DataFrame.unionByName, done)
            .select("asker", F.posexplode(F.arrays_zip("items", "scores")).alias("rank", "x"))
            .select("asker", "rank", F.col("x.items").alias("item"), F.col("x.scores").alias("score")))
