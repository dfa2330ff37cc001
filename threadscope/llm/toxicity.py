"""Toxic text detection with a small convolutional network trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its
beginnings, so inflected forms of a known stem are recognised. Filters of
several widths slide over the word vectors of a whole text, each filter
keeps its largest response, and a logistic layer turns those into a score.

Training reads every usable labelled text. Each task trains a copy of the
network on its own texts; the copies' changes are then averaged and the next
round starts from there, so only weights, never texts, reach Spark's driver.
Embeddings start from how unevenly each feature is spread over the classes,
which a few passes then refine.
Scores depend on the text alone. For decisions there is also a threshold
per language, calibrated on labelled texts kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.llm.skew import keep_ids
from threadscope.llm.storage import stored
from threadscope.llm.texts import Words, buffer_of, mix, prime_sums, runs, span_hashes
from threadscope.session import checkpoint

BUCKETS = 1 << 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Bytes of a word's beginnings that are features beside the word itself.
PREFIXES = (3, 4, 5, 6)
#: Passes over the texts, their first learning rate, and the texts of one step.
EPOCHS, RATE, STEP = 12, 0.5, 64
#: Passes a task makes between two averagings.
PASSES = 6
#: Number of texts to which larger feature counts are scaled.
EVIDENCE_TEXTS = 8000
#: Texts a task trains on, about.
TASK_TEXTS = 4096
#: Bytes of text whose words a task holds at once.
HELD_BYTES = 8 << 20
#: Changes of weights travel as multiples of 1 / UNIT, whose sums don't depend on their order.
UNIT = 1 << 24

# Digits, letters and bytes of multi-byte characters make up words; the rest of ASCII separates them.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32


class Tokens:
    """The words of consecutive texts, as distinct feature rows and each word's row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = _LETTERS[data]
        words, sums = Words(data, offsets), prime_sums(data)
        _, first, self.row = np.unique(span_hashes(data, words.starts, words.ends, sums),
                                       return_index=True, return_inverse=True)
        starts, ends = words.starts[first], words.ends[first]
        parts = [span_hashes(data, starts, ends, sums)]
        parts += [mix(span_hashes(data, starts, np.minimum(starts + n, ends), sums) + np.uint64(n)) for n in PREFIXES]
        self.features = (np.stack(parts, 1) % np.uint64(BUCKETS)).astype(np.int32)
        self.first = words.first
        self.bytes = len(data)


def tokens_of(column: pa.Array) -> Iterator[Tokens]:
    """Tokens of runs of whole texts, lower-cased; null texts are empty."""
    data, offsets = buffer_of(pc.utf8_lower(column.cast(pa.large_string())))
    for first, last in runs(offsets):
        yield Tokens(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])


@dataclass
class ConvolutionalClassifier:
    """Weights of the network, and the threshold of each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, evidence: np.ndarray, seed: int = 0) -> ConvolutionalClassifier:
        """A network whose first dimension holds the evidence of each feature."""
        draw = np.random.default_rng(seed)
        embeddings = draw.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
        embeddings[:, 0] = evidence
        filters = [draw.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0] = 1 / len(f)
        return cls(embeddings, filters, [np.full(FILTERS, -0.5, np.float32) for _ in WIDTHS],
                   np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -2.0)

    def weights(self) -> np.ndarray:
        """All weights as rows of DIMENSIONS numbers: the embeddings, then the rest."""
        rest = np.concatenate([np.ravel(x) for x in (*self.filters, *self.biases, self.output, self.offset)])
        return np.concatenate([self.embeddings, np.resize(np.append(rest, np.zeros(-len(rest) % DIMENSIONS)),
                                                          (-(-len(rest) // DIMENSIONS), DIMENSIONS))])

    def changed(self, rows: np.ndarray, change: np.ndarray) -> ConvolutionalClassifier:
        """A network whose `rows` of `weights` differ from this one's by `change`."""
        weights = self.weights()
        weights[rows] += change
        rest, parts = weights[BUCKETS:].ravel(), []
        for like in (*self.filters, *self.biases, self.output):
            parts.append(rest[:like.size].reshape(like.shape).astype(np.float32))
            rest = rest[like.size:]
        n = len(WIDTHS)
        return ConvolutionalClassifier(weights[:BUCKETS].astype(np.float32), parts[:n], parts[n:2 * n], parts[-1],
                                       float(rest[0]), self.thresholds)

    def pooled(self, tokens: Tokens, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(texts x filters largest responses, the word places they came from if asked for, else -1)."""
        n = len(tokens.first) - 1
        words = self.embeddings[tokens.features].sum(1)
        best = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        where = np.full(best.shape, -1)
        filled = np.flatnonzero(np.diff(tokens.first))
        if not len(filled):
            return best, where
        edges = tokens.first[filled]
        for k, (weights, bias) in enumerate(zip(self.filters, self.biases)):
            response = (words @ weights[0] + bias)[tokens.row]
            for j in range(1, len(weights)):
                part = (words @ weights[j])[tokens.row[j:]]
                # A window reaching past its text sees nothing there.
                for i in range(j):
                    past = edges[1:] - 1 - i
                    part[past[past >= 0]] = 0
                response[:len(part)] += part
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            top = best[filled, columns] = np.maximum.reduceat(response, edges)
            if places:
                hit = response == np.repeat(top, np.diff(tokens.first)[filled], axis=0)
                at = np.where(hit, np.arange(len(hit))[:, None], len(hit))
                where[filled, columns] = np.minimum.reduceat(at, edges)
        return np.maximum(best, 0), where

    def scores(self, tokens: Tokens) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(tokens)[0].astype(np.float64) @ self.output + self.offset)))

    def learn(self, tokens: Tokens, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent; only the words that won the pooling change."""
        best, where = self.pooled(tokens, places=True)
        error = (1 / (1 + np.exp(-(best @ self.output + self.offset))) - labels) / len(labels)
        back = error[:, None] * self.output * (best > 0)
        self.output -= rate * (best.T @ error + 1e-4 * self.output)
        self.offset -= rate * float(error.sum())
        last = np.repeat(tokens.first[1:, None], best.shape[1], 1)
        for k, weights in enumerate(self.filters):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            g = back[:, columns]
            self.biases[k] -= rate * g.sum(0)
            change = np.zeros_like(weights)
            for j in range(len(weights)):
                at = where[:, columns] + j
                text, filt = np.nonzero((g != 0) & (at < last[:, columns]) & (at >= j))
                features, amount = tokens.features[tokens.row[at[text, filt]]], g[text, filt]
                np.add.at(change[j].T, filt, amount[:, None] * self.embeddings[features].sum(1))
                np.subtract.at(self.embeddings, features, rate * (amount[:, None] * weights[j].T[filt])[:, None])
            weights -= rate * change


Part = tuple[Tokens, np.ndarray]


def _parts(texts: pa.Array, labels: np.ndarray) -> Iterator[Part]:
    """The texts of each step of training, with their labels."""
    for at in range(0, len(texts), STEP):
        done = at
        for tokens in tokens_of(texts.slice(at, STEP)):
            n = len(tokens.first) - 1
            yield tokens, labels[done:done + n].astype(np.float32)
            done += n


def _count(parts: Iterable[Part]) -> np.ndarray:
    """How many clean and how many toxic texts hold each feature; the last column counts all texts."""
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    for tokens, labels in parts:
        for i, label in enumerate(labels.astype(int)):
            rows = np.unique(tokens.row[tokens.first[i]:tokens.first[i + 1]])
            seen[label, np.unique(tokens.features[rows])] += 1
            seen[label, -1] += 1
    return seen


def _evidence(seen: np.ndarray) -> np.ndarray:
    """How many deviations each feature's count in toxic texts is from an even spread, scaled and clipped.

    Counts are taken per EVIDENCE_TEXTS texts: over ever more texts the least unevenness would count as evidence.
    """
    texts = max(seen[:, -1].sum(), 1)
    share = seen[1, -1] / texts
    seen = seen * min(EVIDENCE_TEXTS / texts, 1)
    count = seen[:, :-1].sum(0)
    deviation = (seen[1, :-1] - share * count) / np.sqrt(share * (1 - share) * count + 1)
    return (np.clip(deviation, -8, 8) / 8).astype(np.float32)


def _practise(model: ConvolutionalClassifier, parts: list[Part], epochs: Iterable[int], draw: np.random.Generator) -> None:
    for epoch in epochs:
        for i in draw.permutation(len(parts)):
            model.learn(*parts[i], RATE * (1 - epoch / EPOCHS))


def fit(texts: list[str | None], labels: np.ndarray, languages: list[str | None], seed: int = 0) -> ConvolutionalClassifier:
    """Trains on four fifths of some texts at hand and calibrates the language thresholds on the rest."""
    draw = np.random.default_rng(seed)
    held, used = np.split(draw.permutation(len(texts)), [len(texts) // 5])
    column = pa.array(texts, pa.large_string())
    training = list(_parts(column.take(pa.array(used)), labels[used]))
    model = ConvolutionalClassifier.start(_evidence(_count(training)), seed)
    _practise(model, training, range(EPOCHS), draw)
    if len(held):
        scores = np.concatenate([model.scores(t) for t, _ in _parts(column.take(pa.array(held)), labels[held])])
        spoken = np.array([languages[i] or "" for i in held])
        for language in sorted(set(spoken.tolist())):
            mine = spoken == language
            toxic = labels[held][mine].astype(float)
            model.thresholds[language] = _threshold(scores[mine], scores[mine], 1 - toxic, toxic)
    return model


def _threshold(low: np.ndarray, high: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between scores that gives the best F1; 0.5 without both classes.

    Each entry stands for `clean` and `toxic` texts that score from `low` to `high`.
    """
    if not clean.any() or not toxic.any():
        return 0.5
    order = np.argsort(-low, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum((clean + toxic)[order]) + hits[-1])
    best = int(np.argmax(f1))
    below = high[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((low[order[best]] + below) / 2)


def _feature_counts(texts: DataFrame) -> np.ndarray:
    """`_count` of all texts, added up by feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sum((_count(_parts(b.column(0), b.column(1).to_numpy())) for b in batches), np.zeros((2, 1), np.int64))
        found = np.flatnonzero(seen.any(0)) if seen.shape[1] > 1 else np.zeros(0, int)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (found, *seen[:, found])], ["row", "clean", "toxic"])

    table = (texts.select("text", "label").mapInArrow(run, "row long, clean long, toxic long")
             .groupBy("row").agg(F.sum("clean"), F.sum("toxic")).toArrow())
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    seen[:, table[0].to_numpy()] = [table[1].to_numpy(), table[2].to_numpy()]
    return seen


def _round(texts: DataFrame, model: ConvolutionalClassifier, epochs: range) -> ConvolutionalClassifier:
    """The network after every task trained it on its own texts; a weight changes by the mean of the tasks that changed it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, draw = shared.value.changed(np.zeros(0, int), np.zeros((0, DIMENSIONS))), np.random.default_rng(epochs.start)
        parts, held = [], 0
        for batch in batches:
            for part in _parts(batch.column(0), batch.column(1).to_numpy()):
                parts.append(part)
                held += part[0].bytes
                if held >= HELD_BYTES:
                    _practise(mine, parts, epochs, draw)
                    parts, held = [], 0
        _practise(mine, parts, epochs, draw)
        change = np.rint((mine.weights() - shared.value.weights()) * UNIT).astype(np.int32)
        rows = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *map(pa.array, change[rows].T)], ["row", *columns])

    columns = [f"change_{i}" for i in range(DIMENSIONS)]
    table = (texts.select("text", "label").mapInArrow(run, ", ".join(f"{c} int" for c in ["row", *columns]))
             .groupBy("row").agg(F.count(F.lit(1)), *[F.sum(c) for c in columns]).toArrow())
    rows, tasks, *sums = (c.to_numpy() for c in table.columns)
    shared.unpersist()
    return model.changed(rows, np.stack(sums, 1) / (tasks[:, None] * UNIT))


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample: int | None = None, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic") -> ConvolutionalClassifier:
    """Trains on all labelled documents for which `usable` holds.

    A fifth of them, told by a hash of the id, calibrates the language
    thresholds instead. Null labels are left out. Without labelled texts
    every score is low. For a quick trial, `sample` limits the texts of each
    class; scores then still follow the share of toxic texts among all labels.
    """
    known = labels.where(usable & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    stands_for = [1.0, 1.0]
    if sample is not None:
        sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        stands_for = [max(sizes.get(label, 0) / sample, 1.0) for label in (0, 1)]
        first = [known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(sample) for label in (0, 1)]
        known = first[0].unionByName(first[1])
    known = stored(known, "labels")
    tasks = -(-known.count() // TASK_TEXTS) or 1
    texts = docs.select(id_col, F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("")).alias("lang"))
    texts = checkpoint(keep_ids(texts, stored(known.select(id_col).distinct(), "ids"), id_col).join(known, id_col)
                       .withColumns({"order": F.xxhash64(id_col), "held": F.xxhash64(id_col, F.lit("held")) % 5 == 0})
                       .repartition(tasks, id_col).sortWithinPartitions("order", id_col, "text")
                       .select("text", "lang", "label", "held"))
    training = texts.where(~F.col("held"))
    model = ConvolutionalClassifier.start(_evidence(_feature_counts(training)))
    for epoch in range(0, EPOCHS, PASSES):
        model = _round(training, model, range(epoch, epoch + PASSES))
    model.offset += float(np.log(stands_for[1] / stands_for[0]))
    # Counts of texts by narrow ranges of scores are few, however many texts there are.
    ranges = (score(texts.where("held"), model).groupBy("lang", F.floor(F.col("score") * 10_000))
              .agg(F.min("score").alias("low"), F.max("score").alias("high"),
                   (F.sum(1 - F.col("label")) * stands_for[0]).alias("clean"), (F.sum("label") * stands_for[1]).alias("toxic"))
              .toPandas())
    model.thresholds = {language: _threshold(*(found[c].to_numpy() for c in ("low", "high", "clean", "toxic")))
                        for language, found in ranges.groupby("lang")}
    return model


def score(docs: DataFrame, model: ConvolutionalClassifier, text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Adds `score` (0 to 1) from each whole text, and `flagged` by the language's threshold.

    Null and empty texts score as texts without toxic words. Languages
    unknown to the model use 0.5. Existing columns of these names are replaced.
    """
    docs = docs.drop("score", "flagged")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [shared.value.scores(t) for t in tokens_of(batch.column(batch.schema.get_field_index(text_col)))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))],
                                                 [*batch.schema.names, "score"])

    scored = docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
    limits = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair]) if model.thresholds else None
    limit = F.lit(0.5) if limits is None else F.coalesce(limits[F.coalesce(lang_col, F.lit(""))], F.lit(0.5))
    return scored.withColumn("flagged", F.col("score") >= limit)
