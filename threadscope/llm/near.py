"""Near-duplicate groups: MinHash bands find candidates, odd sketches sift them, full sets decide.

A document's set holds its distinct word shingles (ASCII letters lower-cased).
Documents are linked when the Jaccard similarity of their sets reaches the
threshold, and a group is a connected component of links.

1. Documents with equal sets are merged, so copies cost one row each.
2. Bands of MinHash values put likely pairs into common buckets. At a
   similarity of 0.8 the chance that no band agrees is below 1e-7.
3. An odd sketch folds a document's minimum-hash samples into a parity
   bitmap. The XOR of two bitmaps has at most as many ones as the samples
   differ in, so for samples that are whole sets a pair above that bound is
   excluded for certain; sampled sets get a margin of five deviations.
4. Each bucket is first linked to its smallest id only. That settles most
   of a large group with as many pairs as rows. Where a bucket's other rows
   still belong to several components, they are compared across components,
   in blocks of bounded size inside tasks; only pairs the sketches let
   through leave a task.
5. Every link is confirmed on the two full sets. They are built where a
   pair's texts meet, as texts take less room than their sets on the way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.llm.components import components
from threadscope.llm.skew import join_groups, keep_ids
from threadscope.llm.texts import LOWER, Words, buffer_of, mix, runs
from threadscope.operators.joins import join_spread
from threadscope.session import checkpoint

BANDS, BAND_ROWS = 32, 4
SKETCH_BITS = 1024
#: Expected samples in a sketch at most; smaller sets are sampled whole.
SAMPLE = 512
#: Rows of a bucket compared in one block.
BLOCK = 1024
#: Pairs of one document that share a copy of its row, about.
COPY_PAIRS = 256

_draw = np.random.Generator(np.random.PCG64(7))
_FLIP = _draw.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_TURN = _draw.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)

_DIGEST = [T.StructField("n_shingles", T.LongType()), T.StructField("set_hash", T.StringType()),
           T.StructField("sketches", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; shorter texts are one shingle, wordless ones none."""
    data, offsets = buffer_of(column)
    for first, last in runs(offsets):
        part = LOWER[data[offsets[first]:offsets[last]]]
        words = Words(part, offsets[first:last + 1] - offsets[first])
        h = words.hashes(part)
        joined = np.zeros(max(len(h) - width + 1, 0), np.uint64)
        for j in range(width):
            joined = mix(joined + h[j:j + len(joined)])
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1])
            elif b > a:
                yield np.array([int.from_bytes(hashlib.blake2b(h[a:b].tobytes(), digest_size=8).digest(), "little")],
                               np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FLIP), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 4096):
        np.minimum(least, ((x[None, at:at + 4096] ^ _FLIP[:, None]) * _TURN[:, None]).min(1), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64))
    return keys.view(np.int64)


def level(size: np.ndarray | int) -> np.ndarray:
    """Halvings after which a set of this size gives SAMPLE samples at most."""
    return np.ceil(np.log2(np.maximum(np.asarray(size), SAMPLE) / SAMPLE)).astype(np.int64)


def odd_sketches(shingles: np.ndarray) -> bytes:
    """Parity bitmaps of the smallest hashes, at the set's own level and the next one.

    Similar sets differ by one level at most, so two documents always have one in common.
    """
    own, out = int(level(len(shingles))), b""
    for halvings in (own, own + 1):
        sample = shingles[:np.searchsorted(shingles, np.uint64((1 << (64 - halvings)) - 1), "right")]
        bits = np.bincount((mix(sample) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
        out += np.packbits(bits.astype(np.uint8)).tobytes()
    return out


def may_link(size_a, sketches_a, size_b, sketches_b, percent: int) -> np.ndarray:
    """False only where two sets cannot reach the similarity (see the module's point 3); inputs broadcast.

    Sketches come as uint64 arrays whose last two axes are (level, word).
    """
    la, lb = level(size_a), level(size_b)
    at = np.maximum(la, lb)
    near = np.abs(la - lb) <= 1
    a, b = (np.where((at > own)[..., None], s[..., 1, :], s[..., 0, :])
            for own, s in ((la, sketches_a), (lb, sketches_b)))
    odd = np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)
    # Similarity s bounds the symmetric difference of sets by (1 - s) / (1 + s) of their sizes' sum.
    most = (np.asarray(size_a) + size_b) * (100 - percent) / (100 + percent) / 2.0 ** at
    return near & (odd <= most + np.where(at > 0, 5 * np.sqrt(most) + 5, 0))


def _bitmaps(column: pa.Array) -> np.ndarray:
    data, _ = buffer_of(column)
    return data.view(np.uint64).reshape(len(column), 2, SKETCH_BITS // 64)


def digests(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, n_shingles, set_hash, sketches, bands) of every whole text."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest(), odd_sketches(s), band_keys(s))
                    if len(s) else (0, None, None, None) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.array(values, kind) for values, kind in zip(
                    zip(*rows) if rows else ([],) * 4,
                    (pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int64()))))],
                ["id", *(f.name for f in _DIGEST)])

    return source.mapInArrow(run, T.StructType([source.schema["id"], *_DIGEST]))


def _found(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """One of the `rows` for each of the `ids`; only these rows move."""
    return keep_ids(rows, checkpoint(ids.distinct()), "id").dropDuplicates(["id"])


def _joined(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored (a, b) pairs, a < b, with the other columns of both documents' `rows`, the new names ending in _a and _b.

    Each document's row goes to the `a` of its pairs, whose own row sorts first
    there. One `a` may be the hub of a very large group, so its pairs are dealt
    by `b` to several copies of its row.
    """
    hubs = checkpoint(pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COPY_PAIRS).cast("int").alias("_copies")))
    ways = checkpoint(
        join_spread(pairs, hubs, "a", "b")
        .select("a", F.pmod(F.xxhash64("b"), F.col("_copies")).cast("int").alias("_copy"), F.col("b").alias("id"))
        .unionByName(hubs.select("a", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy"),
                                 F.col("a").alias("id"))))
    here = Window.partitionBy("a", "_copy").orderBy("id")
    values = [c for c in rows.columns if c != "id"]
    return (_found(rows, ways.select("id")).join(ways, "id")
            .select("a", F.col("id").alias("b"), *[F.first(c).over(here).alias(f"{c}_a") for c in values],
                    *[F.col(c).alias(f"{c}_b") for c in values])
            .where(F.col("a") != F.col("b")))


def _sifted(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs that their sketches do not exclude."""
    pairs = _joined(checkpoint(pairs), sketches.select("id", "n_shingles", "sketches")).select(
        "a", "b", "n_shingles_a", "sketches_a", "n_shingles_b", "sketches_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            sizes = [x.column(i).to_numpy() for i in (2, 4)]
            if len(x):
                keep = may_link(sizes[0], _bitmaps(x.column(3)), sizes[1], _bitmaps(x.column(5)), percent)
                yield x.select(["a", "b"]).filter(pa.array(keep))

    return pairs.mapInArrow(run, T.StructType([pairs.schema["a"], pairs.schema["b"]]))


def _confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets reach the similarity; only their sets are built."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pairs = _joined(checkpoint(pairs), texts).select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            keep = []
            for a, b in zip(shingle_sets(x.column(2), width), shingle_sets(x.column(3), width)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield x.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, T.StructType([pairs.schema["a"], pairs.schema["b"]]))


def _across(buckets: DataFrame, labels: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components in one bucket that the sketches let through, each once.

    Documents that share several buckets are paired in the first of them.
    `buckets` come without their smallest ids, whose pairs are known by then.
    """
    rows = checkpoint(buckets.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")))
    mixed = (rows.groupBy("key").agg(F.min("label").alias("_low"), F.max("label").alias("_high"),
                                     F.count(F.lit(1)).alias("_n"))
             .where(F.col("_low") < F.col("_high")).select("key", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_m")))
    cell = F.pmod(F.xxhash64("id"), F.col("_m")).cast("int")
    rows = checkpoint(rows.join(mixed, "key"))
    dealt = (rows.withColumn("_cell", cell)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)))
             .join(_found(sketches, rows.select("id")), "id")
             .select("key", F.least("_cell", "_other").alias("i"), F.greatest("_cell", "_other").alias("j"),
                     "id", "label", "_cell", "n_shingles", "sketches", "bands"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        key, i, j = (block.column(c)[0].as_py() for c in ("key", "i", "j"))
        ids, labels, cells, sizes = (block.column(c).to_numpy() for c in ("id", "label", "_cell", "n_shingles"))
        maps, found = _bitmaps(block.column("sketches")), []
        bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        for at in range(0, len(ids), 32):  # sketches are gathered per pair, so few rows at a time
            s = slice(at, at + 32)
            apart = (ids[s, None] < ids[None]) & (labels[s, None] != labels[None])
            if i != j:  # pairs within a cell meet in the cell's own block
                apart &= cells[s, None] != cells[None]
            x, y = np.nonzero(apart)
            if len(x):
                keep = may_link(sizes[s][x], maps[s][x], sizes[y], maps[y], percent)
                x, y = x[keep] + at, y[keep]
                shared = (bands[x] == bands[y]).argmax(1)
                here = bands[x, shared] == key
                found.append((ids[x[here]], ids[y[here]]))
        a, b = (np.concatenate(f) for f in zip(*found)) if found else (ids[:0], ids[:0])
        return pa.table({"a": a, "b": b})

    kind = sketches.schema["id"].dataType
    return dealt.groupBy("key", "i", "j").applyInArrow(
        compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept): the near-duplicate group of every row.

    `component_id` is the smallest id reachable over links of at least
    `percent` similarity; that document is kept. Ids are integers and taken
    as unique: rows repeating an id share a verdict. Texts without words
    (null, empty, white space) and rows without an id link with nothing and stay.
    """
    every = checkpoint(digests(docs, id_col, text_col, shingle_words))
    known = every.where(F.col("id").isNotNull() & F.col("set_hash").isNotNull())
    same = checkpoint(known.groupBy("set_hash").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_rows")))
    firsts = known.join(same.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    sketches = known.select("id", "n_shingles", "sketches", "bands")

    keyed = firsts.select("id", F.explode("bands").alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    buckets = checkpoint(keyed.join(shared, "key"))
    confirm = docs, id_col, text_col, shingle_words, percent
    others = buckets.where(F.col("id") != F.col("first_id"))
    stars = others.select(F.col("first_id").alias("a"), F.col("id").alias("b")).distinct()
    links = checkpoint(_confirmed(_sifted(stars, sketches, percent), *confirm))
    labels = components(links, "a", "b")
    more = checkpoint(_confirmed(_across(others.select("key", "id"), labels, sketches, percent), *confirm))
    labels = components(more.unionByName(labels.select(F.col("label").alias("a"), F.col("id").alias("b"))), "a", "b")

    groups = checkpoint(same.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
                        .select("set_hash", "_rows", F.coalesce("label", "first_id").alias("component_id"))
                        .where((F.col("_rows") > 1) | F.col("label").isNotNull()))
    rows = every.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_hash")).alias("set_hash"))
    component = F.coalesce("component_id", "id")
    return join_groups(rows, groups, "set_hash", "_rows").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns unchanged."""
    gone = checkpoint(near_groups(docs, id_col, **options).where(~F.col("kept")).select(id_col).distinct())
    return keep_ids(docs, gone, id_col, "left_anti").select(*docs.columns)
