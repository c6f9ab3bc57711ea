"""Find benchmark items in documents, also with other numbers, names or units.

Texts are brought into template form: numbers, names and units become typed placeholders
and punctuation and letter case go.  Windows of template words are hash-joined with those of the
benchmark.  A document leaks an item if it holds most of the item's windows and fills the
item's slots consistently: one value in the item stands for one value in the document.
Names show only by their capitals, so texts are also compared in small letters, with names
as plain words; that finds copies in other letter case.
The benchmark is taken in blocks of bounded size, each sent to all executors.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.quality import CLASSES
from ticklake.llm.words import LOWER, shingles, text_buffer, words

# Benchmark items sent to the executors at once.
BLOCK_ITEMS = 20_000
# Words of a window that must be no placeholders.
LEAST_LITERAL = 3

# Opening words by which an item without such a window is looked up.
OPENING = 4
# Here every sign is a word of its own.
SIGNS = np.where(CLASSES == 2, 256 + np.arange(256), CLASSES)

# Unit words, recognised after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds lb lbs ml l litre litres liter liters gallon gallons cup cups"
    " second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees"
).split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _keys_of(listed: list[str]) -> np.ndarray:
    return np.sort(next(words(pa.array([" ".join(listed)]), LOWER, CLASSES)).keys)


@dataclass
class Templates:
    """Template words of consecutive texts, their original keys and their windows."""

    first: int
    bounds: np.ndarray
    template: np.ndarray
    literal: np.ndarray
    windows: np.ndarray  # one key per window, at its first word; 0 where a window is too vague
    window_bounds: np.ndarray


def templates(column, width: int) -> Iterator[Templates]:
    """Template form of each text.  A text with fewer than ``width`` words has no window."""
    data, _ = text_buffer(column)
    units = _keys_of(UNITS)
    for group in words(column, LOWER, CLASSES):
        opening = data[group.starts] if len(group.starts) else np.zeros(0, np.uint8)
        sign = CLASSES[opening] == 2
        before = np.concatenate([[0], np.cumsum(~sign)])
        bounds = before[group.bounds]
        # A sentence starts at the text's beginning, on a new line and after a closing mark.
        ends = sign & np.isin(data[np.maximum(group.ends - 1, 0)] if len(group.ends) else opening, np.frombuffer(b".!?:\"", np.uint8))
        opens = np.concatenate([[True], ends[:-1]]) if len(ends) else ends
        opens = opens | (data[np.maximum(group.starts - 1, 0)] == 10) if len(ends) else opens
        opens[group.bounds[:-1][group.bounds[:-1] < len(opens)]] = True
        keep = ~sign
        keys, opening, opens = group.keys[keep], opening[keep], opens[keep]
        number = CLASSES[opening] == 1
        name = (opening >= ord("A")) & (opening <= ord("Z")) & ~opens
        unit = np.concatenate([[False], number[:-1]]) & np.isin(keys, units) if len(keys) else number
        template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, keys)))
        runs, run_bounds = shingles(template, bounds, width)
        counts = np.diff(bounds)
        windows = np.zeros(len(keys), dtype=np.uint64)
        full = np.arange(len(keys)) + width <= np.repeat(bounds[1:], counts)
        single = np.zeros(len(keys), dtype=bool)
        single[bounds[:-1][(counts > 0) & (counts < width)]] = True
        windows[full | single] = runs
        literal = np.concatenate([[0], np.cumsum(template > UNIT)])
        plain = literal[np.minimum(np.arange(len(keys)) + width, len(keys))] - literal[:-1]
        windows[single | ~full | (plain < LEAST_LITERAL)] = 0
        yield Templates(group.first, bounds, template, keys, windows, run_bounds)


@dataclass
class Index:
    """Benchmark windows in key order, with their item and first word."""

    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    template: list[np.ndarray]
    literal: list[np.ndarray]
    sizes: np.ndarray


def _index(column, width: int) -> Index:
    keys, items, places, template, literal, sizes = [], [], [], [], [], []
    for group in templates(column, width):
        for text in range(len(group.bounds) - 1):
            own = slice(group.bounds[text], group.bounds[text + 1])
            at = np.flatnonzero(group.windows[own])
            keys.append(group.windows[own][at])
            items.append(np.full(len(at), len(sizes)))
            places.append(at)
            template.append(group.template[own])
            literal.append(group.literal[own])
            sizes.append(len(at))
    keys, items, places = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (keys, items, places))
    order = np.argsort(keys, kind="stable")
    return Index(keys[order], items[order].astype(np.int64), places[order].astype(np.int64), template, literal, np.array(sizes))


@dataclass
class Benchmark:
    """Items as they are and in small letters, and those to be found whole only."""

    ids: list
    as_written: Index
    small: Index
    whole: dict[int, dict[int, list[tuple[int, np.ndarray]]]]  # by number of opening words, then by their key


def _small_letters(column) -> pa.Array:
    try:
        return pc.utf8_lower(column)
    except pa.ArrowInvalid:
        # Some text is not valid UTF-8.
        return pa.array([None if text is None else text.decode("utf-8", "replace").lower() for text in column.cast(pa.binary()).to_pylist()], pa.string())


def _benchmark(rows: list, width: int) -> Benchmark:
    column = pa.array([row["text"] for row in rows], pa.string())
    small = _small_letters(column)
    forms = _index(column, width), _index(small, width)
    whole: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for group in words(small, LOWER, SIGNS):
        for text in range(len(group.bounds) - 1):
            item, own = group.first + text, group.keys[group.bounds[text] : group.bounds[text + 1]]
            if len(own) and not any(form.sizes[item] for form in forms):
                opening = min(len(own), OPENING)
                whole[opening][int(shingles(own[:opening], np.array([0, opening]), opening)[0][0])].append((item, own))
    return Benchmark([row["item_id"] for row in rows], *forms, {opening: dict(keys) for opening, keys in whole.items()})


def _whole_items(column, benchmark: Benchmark) -> Iterator[tuple[int, int]]:
    """Text and item, where the text holds all words and signs of the item in a row."""
    for group in words(column, LOWER, SIGNS) if benchmark.whole else ():
        for opening, listed in benchmark.whole.items():
            runs, bounds = shingles(group.keys, group.bounds, opening)
            for run in np.flatnonzero(np.isin(runs, np.array(list(listed), dtype=np.uint64))):
                text = int(np.searchsorted(bounds, run, "right")) - 1
                at = group.bounds[text] + run - bounds[text]
                for item, own in listed[int(runs[run])]:
                    if np.array_equal(group.keys[at : min(at + len(own), group.bounds[text + 1])], own):
                        yield group.first + text, item


def _consistent(pairs: list[tuple[int, int]], index: Index, item: int, group: Templates, width: int) -> int:
    """How many of an item's windows are met with one value of the text per value of the item."""
    slots: dict[int, Counter] = defaultdict(Counter)
    for place, at in pairs:
        for step in range(width):
            if index.template[item][place + step] <= UNIT:
                slots[int(index.literal[item][place + step])][int(group.literal[at + step])] += 1
    chosen = {value: met.most_common(1)[0][0] for value, met in slots.items()}
    return len({
        place for place, at in pairs
        if all(index.template[item][place + s] > UNIT or chosen[int(index.literal[item][place + s])] == int(group.literal[at + s]) for s in range(width))
    })


def _template_leaks(column, index: Index, width: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Text, item and number of windows met, for each item whose windows a text holds."""
    for group in templates(column, width):
        left, right = (np.searchsorted(index.keys, group.windows, side) for side in ("left", "right"))
        met = np.flatnonzero((right > left) & (group.windows > 0))
        texts = np.searchsorted(group.bounds, met, "right") - 1
        shared: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for at, text in zip(met, texts):
            for i in range(left[at], right[at]):
                shared[int(text), int(index.items[i])].append((int(index.places[i]), int(at)))
        for (text, item), pairs in shared.items():
            if 100 * len({place for place, _ in pairs}) >= percent * index.sizes[item]:
                number = _consistent(pairs, index, item, group, width)
                if 100 * number >= percent * index.sizes[item]:
                    yield group.first + text, item, number


def find_leaks(column, benchmark: Benchmark, width: int, percent: int) -> list[tuple[int, int, int, float]]:
    """Text, item, number and share of windows met, for each item that a text of the column leaks."""
    small = _small_letters(column)
    found = {(text, item): (1, 1.0) for text, item in _whole_items(small, benchmark)}
    for texts, index in ((column, benchmark.as_written), (small, benchmark.small)):
        for text, item, number in _template_leaks(texts, index, width, percent):
            share = float(number / index.sizes[item])
            if share > found.get((text, item), (0, 0.0))[1]:
                found[text, item] = number, share
    return [(*pair, *met) for pair, met in found.items()]


def _blocks(benchmark: DataFrame, width: int) -> Iterator[Benchmark]:
    """The benchmark's distinct texts in blocks, each read with one job."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    count = -(-items.count() // BLOCK_ITEMS)
    for block in range(count):
        yield _benchmark(items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).orderBy("item_id", "text").collect(), width)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item (``item_id``, ``text``) that it leaks.

    ``percent`` of the item's windows of ``width`` template words must occur in the
    document with consistent slots; ``n_windows`` counts them and ``share`` gives their
    part of all.  An item shorter than a window, or without one that has enough plain words,
    must occur whole, with all its words and signs, and counts as one window.
    """
    kind, item_kind = (t.simpleString() for t in (docs.schema[id_column].dataType, benchmark.schema["item_id"].dataType))
    schema = f"doc_id {kind}, item_id {item_kind}, n_windows bigint, share double"
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def search(items: Benchmark):
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = find_leaks(batch.column(1), items, width, percent)
                texts, leaked, numbers, shares = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(texts, pa.int64())),
                    "item_id": pa.array([items.ids[i] for i in leaked]) if leaked else pa.array([], pa.int64()),
                    "n_windows": pa.array(numbers, pa.int64()),
                    "share": pa.array(shares, pa.float64()),
                })

        return leaks

    parts = [rows.mapInArrow(search(index), schema) for index in _blocks(benchmark, width)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the documents that leak no benchmark item, with all their columns."""
    place = docs.columns.index(text_column)

    def search(items: Benchmark):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[text for text, *_ in find_leaks(batch.column(place), items, width, percent)]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for index in _blocks(benchmark, width):
        docs = docs.mapInArrow(search(index), docs.schema)
    return docs
