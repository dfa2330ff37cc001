"""Ranked lexical search of all documents for a set of query texts, over a length-stratified index.

A term is a run of letters and digits (every non-ASCII character counts as
one), A to Z lower-cased. With N documents that hold a term, L terms in
them, df of them holding a term t and n terms in a document,

    weight  w = floor(1000 * ln((2N + 2) / (2df + 1)))
    length  m = 50 + 50 * n * N div L
    score     = sum over the query's terms of w * (10**9 * tf div (1000 * tf + 20 * m))

A term's share depends on a document only through m and tf. So documents
of equal m form a stratum, whose postings are ordered by term and tf: a
share is worked out once per tf, and the share of a term's greatest tf
bounds what any document of the stratum can get from it. Tasks visit the
strata with the highest bounds first and leave out those that cannot reach
a query's best k so far.

Only terms of the queries are indexed. Queries are taken in blocks of
bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.llm.texts import LOWER, Words, buffer_of, check_hashes, runs, span_hashes
from threadscope.operators.joins import seat
from threadscope.session import checkpoint

#: Query text taken at once, in bytes.
BLOCK_BYTES = 1 << 24
#: Documents of a stratum, queries, and postings handled together at most.
STRATUM, QUERIES, POSTINGS = 1024, 256, 1 << 22

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOUND = "item_id long, doc_id long, score long"


def terms_of(texts: list[str | None]) -> list[list[bytes]]:
    """The distinct terms of each text."""
    data, offsets = buffer_of(pa.array(texts, pa.string()))
    data = LOWER[data]
    words, raw = Words(data, offsets, _LETTERS), data.tobytes()
    found = [raw[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist())]
    return [sorted(set(found[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]


def index(docs: DataFrame, terms: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, terms, tfs): each document's length and how often it holds the given terms, by their number."""
    ends = np.cumsum([len(t) for t in terms])
    whole, starts = np.frombuffer(b"".join(terms), np.uint8), ends - [len(t) for t in terms]
    keys = span_hashes(whole, starts, ends)
    order = np.argsort(keys)
    keys, checks = keys[order], check_hashes(whole, starts, ends)[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffer_of(batch.column(1))
            for first, last in runs(offsets):
                part = LOWER[data[offsets[first]:offsets[last]]]
                words = Words(part, offsets[first:last + 1] - offsets[first], _LETTERS)
                spans = part, words.starts, words.ends
                hashes = span_hashes(*spans)
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = np.flatnonzero((keys[at] == hashes) & (checks[at] == check_hashes(*spans)))
                cells, counts = np.unique(words.texts()[hit] * len(keys) + order[at[hit]], return_counts=True)
                bounds = pa.array(np.searchsorted(cells, np.arange(last - first + 1) * len(keys)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(words.counts),
                     pa.ListArray.from_arrays(bounds, pa.array(cells % len(keys), pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], ["id", "n", "terms", "tfs"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "id long, n long, terms array<int>, tfs array<int>")


class Stratum:
    """Postings of documents with equal m, ordered by term and tf, with each one's share of a score."""

    def __init__(self, m: int, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, weights: np.ndarray):
        order = np.lexsort((tf, term))
        self.ids, self.doc, term, tf = ids, doc[order], term[order], tf[order].astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])]))
        share = weights[term[new]] * (1_000_000_000 * tf[new] // (1000 * tf[new] + 20 * m))
        self.share = np.repeat(share, np.diff(np.append(new, len(term))))
        self.first = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.where(np.diff(self.first) > 0, self.share[self.first[1:] - 1], 0)

    def scores(self, pair_item: np.ndarray, pair_term: np.ndarray, n_items: int) -> np.ndarray:
        """(n_items, documents) scores; sums stay far below 2**53, so they are exact."""
        start, count = self.first[pair_term], np.diff(self.first)[pair_term]
        at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        cell = np.repeat(pair_item * len(self.ids), count) + self.doc[at]
        return np.bincount(cell, self.share[at], n_items * len(self.ids)).astype(np.int64).reshape(n_items, -1)


class Best:
    """The k best (score, id) of every query, equal scores by ascending id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.floor = k, np.ones(n_items, np.int64)
        self.item = self.score = self.id = np.zeros(0, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        item, score, ids = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        keep = order[rank < self.k]
        self.floor[item[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.item, self.score, self.id = item[rank < self.k], score[keep], ids[keep]


def _visit(strata: list[Stratum], best: Best, pair_item: np.ndarray, pair_term: np.ndarray) -> None:
    """Scores the strata, those with the highest bounds first, for the queries that they can still serve."""
    n_items = len(best.floor)
    bounds = np.stack([np.bincount(pair_item, s.most[pair_term], n_items) for s in strata])
    for at in np.argsort(-bounds.sum(1), kind="stable"):
        open_items = np.flatnonzero(bounds[at] >= best.floor)
        for low in range(0, len(open_items), QUERIES):
            items = open_items[low:low + QUERIES]
            place = np.full(n_items, -1)
            place[items] = np.arange(len(items))
            chosen = place[pair_item] >= 0
            scores = strata[at].scores(place[pair_item[chosen]], pair_term[chosen], len(items))
            x, y = np.nonzero(scores >= best.floor[items, None])
            if len(x):
                best.add(items[x], scores[x, y], strata[at].ids[y])


def _search_block(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int, id_col: str,
                  text_col: str) -> DataFrame | None:
    """(item_id, doc_id, score): each task's best documents for one block of queries."""
    terms = sorted({t for _, held in items for t in held})
    if not terms:
        return None
    rows = checkpoint(index(docs, terms, id_col, text_col))
    n_docs, n_terms = rows.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_docs:
        return None
    # One number per query term, of which a block has a bounded number.
    found = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(t, 0) + 1)))
                        for t in range(len(terms))], np.int64)
    number = {t: i for i, t in enumerate(terms)}
    names = pa.array([name for name, _ in items], pa.int64())
    pair_item = np.repeat(np.arange(len(items)), [len(held) for _, held in items])
    pair_term = np.array([number[t] for _, held in items for t in held], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, strata, size = Best(len(items), k), [], 0
        for batch in batches:
            m, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            counts = np.diff(batch.column(2).offsets.to_numpy())
            doc, starts = np.repeat(np.arange(len(m)), counts), np.concatenate([[0], np.cumsum(counts)])
            term, tf = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            low = 0
            while low < len(m):  # rows come sorted by m
                high = min(int(np.searchsorted(m, m[low], "right")), low + STRATUM)
                part = slice(starts[low], starts[high])
                strata.append(Stratum(int(m[low]), ids[low:high], doc[part] - low, term[part], tf[part], weights))
                size, low = size + starts[high] - starts[low], high
                if size > POSTINGS or len(strata) > STRATUM:
                    _visit(strata, best, pair_item, pair_term)
                    strata, size = [], 0
        if strata:
            _visit(strata, best, pair_item, pair_term)
        if len(best.item):
            yield pa.RecordBatch.from_arrays([names.take(pa.array(best.item)), pa.array(best.id), pa.array(best.score)],
                                             ["item_id", "doc_id", "score"])

    # A length shared by many documents is dealt over tasks by their ids.
    length = F.expr(f"50 + cast(cast(n as decimal(20, 0)) * 50 * {n_docs} div {n_terms} as bigint)")
    dealt = (rows.where(F.col("id").isNotNull() & (F.size("terms") > 0))
             .select(length.alias("m"), "id", "terms", "tfs")
             .repartitionByRange(F.col("m"), F.xxhash64("id")).sortWithinPartitions("m"))
    return dealt.mapInArrow(search, _FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): each query's k best documents with a score above 0, ranked from 1.

    Equal scores rank by ascending document id. Ids are integers; rows of
    `items` that repeat an id are one query with the terms of all. Null
    texts have no terms. Documents without an id count in the statistics
    but are not returned, and rows repeating an id are returned each.
    """
    queries = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // BLOCK_BYTES + 1, []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        held: dict[int | None, set[bytes]] = {}
        for row, terms in zip(rows, terms_of([r.text for r in rows])):
            held.setdefault(row.item_id, set()).update(terms)
        part = _search_block(docs, [(i, sorted(t)) for i, t in held.items()], k, id_col, text_col)
        if part is not None:
            found.append(part)
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # Tasks' results first meet in groups, so that no query's meet in one task as they are.
    best = [F.col("score").desc(), F.col("doc_id")]
    seats = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = reduce(DataFrame.unionByName, found).withColumn("_seat", seat("doc_id", seats=seats))
    for keys in (["item_id", "_seat"], ["item_id"]):
        merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= k)
    return merged.select("item_id", "rank", "doc_id", "score")
