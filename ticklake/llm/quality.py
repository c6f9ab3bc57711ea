"""Score the quality of texts with word vectors from random indexing and a small network.

Random indexing gives each word a sparse random vector and adds up those of its
neighbours over the whole corpus, in one pass and without training.  Words are hashed to a
fixed number of rows, so the table of vectors has one size however large the corpus is.  A
document is described by the mean and the spread of its words' vectors and by how much
neighbouring words differ; a two-layer network trained on labelled documents turns that
into a score, and a temperature fitted on documents kept apart makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.words import AS_IS, Words, words

ROWS = 1 << 15
SIZE = 32
NEIGHBOURS = 2
# Most words whose vectors are held at once, and after how many a text's end closes a slice:
# each word takes about a kilobyte while it is described.
SLICE = 1 << 17
ENOUGH = 1 << 14

# Bytes by class: letters and all beyond ASCII, digits, the rest.  Words break where it changes.
CLASSES = np.full(256, 2, dtype=np.uint8)
CLASSES[ord("0") : ord("9") + 1] = 1
CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 0


def _add_contexts(group: Words, table: np.ndarray, seen: np.ndarray) -> None:
    """Add to each word's row the random vectors of its neighbours in the same text."""
    rows = (group.keys >> np.uint64(49)).astype(np.int64)
    seen += np.bincount(rows, minlength=ROWS)
    text = np.repeat(np.arange(len(group.bounds) - 1), np.diff(group.bounds))
    for begin in range(0, len(rows), SLICE // 2):
        end = min(begin + SLICE // 2, len(rows))
        cells, signs = [], []
        for step in range(1, NEIGHBOURS + 1):
            left = np.arange(begin, min(end, len(rows) - step))
            left = left[text[left] == text[left + step]]
            for word, other in ((left, left + step), (left + step, left)):
                # Two entries of the neighbour's random vector: place and sign from its key.
                for bits in (0, 8):
                    place = group.keys[other] >> np.uint64(bits)
                    cells.append(rows[word] * SIZE + (place & np.uint64(SIZE - 1)).astype(np.int64))
                    signs.append(1.0 - 2.0 * ((place >> np.uint64(7)) & np.uint64(1)))
        table += np.bincount(np.concatenate(cells), np.concatenate(signs), ROWS * SIZE).astype(np.int64)


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Vectors of all words of the corpus, one per hashed row, of length one or zero."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = np.zeros(ROWS * SIZE, dtype=np.int64), np.zeros(ROWS, dtype=np.int64)
        for batch in batches:
            for group in words(batch.column(0), AS_IS, CLASSES):
                _add_contexts(group, table, seen)
        met = np.flatnonzero(seen)
        columns = [met, seen[met], *table.reshape(ROWS, SIZE)[met].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], ["row", "seen", *(f"v{i}" for i in range(SIZE))])

    fields = ["row", "seen", *(f"v{i}" for i in range(SIZE))]
    parts = docs.select(text_column).mapInArrow(index, ", ".join(f"{name} bigint" for name in fields))
    sums = parts.groupBy("row").agg(*(F.sum(name).alias(name) for name in fields[1:])).toArrow()
    table, seen = np.zeros((ROWS, SIZE)), np.zeros(ROWS)
    at = sums["row"].to_numpy()
    seen[at] = sums["seen"].to_numpy()
    table[at] = np.stack([sums[name].to_numpy() for name in fields[2:]], axis=1)
    # What all words have in common says nothing about one of them.
    table /= np.maximum(seen, 1)[:, None]
    table[at] -= (table * seen[:, None]).sum(axis=0) / max(seen.sum(), 1)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of the words, cut where a text ends; within a text only at multiples of ``SLICE``."""
    begin, size = 0, int(bounds[-1])
    while begin < size:
        end = min((begin // SLICE + 1) * SLICE, size)
        after = np.searchsorted(bounds, begin + ENOUGH)
        if after < len(bounds):
            end = min(end, int(bounds[after]))
        yield begin, end
        begin = end


def describe(column, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and spread of its word vectors, mean step between neighbours, length."""
    out = np.zeros((len(column), 3 * SIZE + 1), dtype=np.float32)
    for group in words(column, AS_IS, CLASSES):
        rows, bounds = (group.keys >> np.uint64(49)).astype(np.int64), group.bounds
        sums = np.zeros((len(bounds) - 1, 3 * SIZE))
        for begin, end in _slices(bounds):
            first = int(np.searchsorted(bounds, begin, "right")) - 1
            held = vectors[rows[begin : min(end + 1, len(rows))]]
            step = np.zeros((end - begin, SIZE), dtype=np.float32)
            step[: len(held) - 1] = np.abs(held[1:] - held[:-1])[: end - begin]
            last = bounds[1:][(bounds[1:] > begin) & (bounds[1:] <= end)] - 1 - begin
            step[last] = 0  # the next word belongs to another text
            held = held[: end - begin]
            starts = np.clip(bounds[:-1], begin, end)
            own = np.flatnonzero((np.clip(bounds[1:], begin, end) > starts))
            own = own[own >= first]
            sums[own] += np.add.reduceat(np.hstack([held, held * held, step]), starts[own] - begin, axis=0)
        counts = np.diff(bounds)[:, None]
        mean = sums / np.maximum(counts, 1)
        spread = np.sqrt(np.maximum(mean[:, SIZE : 2 * SIZE] - mean[:, :SIZE] ** 2, 0))
        out[group.first : group.first + len(counts)] = np.hstack([mean[:, :SIZE], spread, mean[:, 2 * SIZE :], np.log1p(counts)])
    return out


@dataclass
class QualityModel:
    """Word vectors and a two-layer network with a calibrated temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def logits(self, described: np.ndarray) -> np.ndarray:
        first, bias, second, base = self.layers
        return np.maximum((described - self.centre) / self.scale @ first + bias, 0) @ second + base

    def score(self, column) -> np.ndarray:
        """The probability that each text is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.logits(describe(column, self.vectors)) / self.temperature, -40, 40)))


def _train(inputs: np.ndarray, wanted: np.ndarray, hidden: int, epochs: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Adam on the log loss of a network with one hidden layer."""
    share = np.clip(wanted.mean(), 0.01, 0.99)
    weights = [rng.normal(0, (2 / inputs.shape[1]) ** 0.5, (inputs.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.array(np.log(share / (1 - share)))]
    slow, fast, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(inputs)), max(1, len(inputs) // 128)):
            x, step = inputs[batch], step + 1
            active = np.maximum(x @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -40, 40))) - wanted[batch]) / len(batch)
            back = np.outer(error, weights[2]) * (active > 0)
            for i, slope in enumerate((x.T @ back + 1e-4 * weights[0], back.sum(axis=0), active.T @ error + 1e-4 * weights[2], error.sum())):
                slow[i] = 0.9 * slow[i] + 0.1 * slope
                fast[i] = 0.999 * fast[i] + 0.001 * slope**2
                weights[i] = weights[i] - 3e-3 * (slow[i] / (1 - 0.9**step)) / (np.sqrt(fast[i] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    trainable: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    most_labelled: int = 20_000,
    hidden: int = 32,
    epochs: int = 30,
) -> QualityModel:
    """Fit on all texts for the word vectors and on labelled ones for the network.

    ``labels`` has the id and a 0/1 label, 1 for good; other labels and those of unknown
    documents are left out, and an id with both labels counts as 0.  ``trainable`` is a
    condition on the id that a label must meet.  At most ``most_labelled`` labels are
    used, picked by a hash of the id.  Without labels of both kinds every score is the
    share of good ones, or 0.5 without any.
    """
    vectors = word_vectors(docs, text_column)
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull() & (F.lit(True) if trainable is None else trainable))
    known = known.groupBy(F.col(id_column).alias("_id")).agg(F.min(label_column).cast("double").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(most_labelled)
    labelled = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(known), "_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = describe(batch.column(2), vectors)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(described), pa.list_(pa.float32()))], ["id", "label", "described"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = labelled.select("_id", "_label", "_text").mapInArrow(features, f"id {kind}, label double, described array<float>").toArrow().sort_by("id")
    wanted = rows["label"].to_numpy()
    width = 3 * SIZE + 1
    if len(set(wanted)) < 2:
        share = min(max(float(wanted.mean()) if len(wanted) else 0.5, 1e-6), 1 - 1e-6)
        still = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
        return QualityModel(vectors, np.zeros(width), np.ones(width), still, 1.0)
    inputs = np.stack(rows["described"].to_numpy()).astype(np.float64)
    centre, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    rng = np.random.default_rng(7)
    order = rng.permutation(len(wanted))
    apart, used = order[: len(order) // 5], order[len(order) // 5 :]
    model = QualityModel(vectors, centre, scale, _train((inputs[used] - centre) / scale, wanted[used], hidden, epochs, rng), 1.0)
    if len(apart):
        logits, truth = model.logits(inputs[apart]), wanted[apart]
        choices = np.geomspace(0.25, 8, 61)
        model.temperature = float(choices[np.argmin([np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean() for t in choices])])
    return model


def with_quality_score(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """Add each text's score, from 0 to 1; null and empty texts are scored like any other."""
    names = [name for name in docs.columns if name != score_column]
    place = names.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(place)), pa.float64())], [*names, score_column])

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema if field.name != score_column]
    return docs.select(*names).mapInArrow(score, ", ".join([*fields, f"`{score_column}` double"]))
