"""Fill-in-the-middle examples: cut a text in three and put the middle last.

A model trained on them learns to write what belongs between a prefix and a suffix.
Cuts are counted in characters but taken in UTF-8 bytes.  Only multibyte characters make
the two differ, so an index of those alone converts between them: a binary search finds
how many lie before a cut, and stretches of ASCII need no table at all.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ticklake.llm.words import text_buffer

MARKERS = ("<P>", "<S>", "<M>")
ADDED = ("infill_text", "infill_form", "unit_count", "prefix_chars", "middle_chars")
# Output texts are handed back in batches of about this size.
OUTPUT_BYTES = 1 << 24


@dataclass
class MultibyteIndex:
    """Where the multibyte characters of a text are, and the bytes beyond one each has."""

    at_byte: np.ndarray
    at_char: np.ndarray
    excess: np.ndarray  # running total before each of them, and the total at the end

    @classmethod
    def of(cls, data: np.ndarray) -> MultibyteIndex:
        at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[at_byte]
        excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        return cls(at_byte, at_byte - excess[:-1], excess)

    def chars(self, byte_cuts: np.ndarray) -> np.ndarray:
        """Characters before each cut; a cut lies between two characters."""
        return byte_cuts - self.excess[np.searchsorted(self.at_byte, byte_cuts)]

    def bytes(self, char_cuts: np.ndarray) -> np.ndarray:
        """Bytes before each cut."""
        return char_cuts + self.excess[np.searchsorted(self.at_char, char_cuts)]


def unit_ends(data: np.ndarray, index: MultibyteIndex, unit: str) -> np.ndarray | int:
    """Byte positions at which the text's lines end, or its number of characters."""
    if unit == "character":
        return int(index.chars(np.array([len(data)]))[0])
    ends = np.flatnonzero(data == 10) + 1
    return ends if not len(data) or data[-1] == 10 else np.append(ends, len(data))


def draws(seed: int, key: object) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on the seed and the row's key only."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])


def _check(markers: tuple[str, str, str]) -> None:
    """Markers must stay recognisable whatever text stands next to them."""
    firsts = {m[:1] for m in markers}
    if "" in firsts or any(m[i] in firsts for m in markers for i in range(1, len(m))) or sum(b.startswith(a) for a in markers for b in markers) > len(markers):
        raise ValueError("a marker's first character must not occur later in any marker, and none may begin another")


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    markers: tuple[str, str, str] = MARKERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents with ``infill_text``, their text cut after whole ``unit`` pieces and reordered.

    ``unit`` is ``line`` (with its line feed) or ``character``.  The id and ``seed`` alone
    decide the cuts, so a rerun gives the same examples; rows with equal ids are cut at
    the same draws.  ``infill_form`` says how to read the result:

    * ``psm``: prefix, suffix, middle, each after its marker;
    * ``spm``: suffix, prefix, middle, for ``suffix_first_percent`` of the rows;
    * ``plain``: the text as it is, for empty texts, texts that contain a marker, and all
      but ``percent`` of the rows.

    ``unit_count`` counts the text's pieces; ``prefix_chars`` and ``middle_chars`` are
    null for plain rows.  A null text counts as empty.  The other columns stay; an input
    column named like an added one is replaced.
    """
    if unit not in ("line", "character"):
        raise ValueError("unit must be 'line' or 'character'")
    _check(markers)
    signs = [m.encode() for m in markers]
    before, after, between = signs
    kept = [name for name in docs.columns if name not in ADDED]
    types = [StringType(), StringType(), LongType(), LongType(), LongType()]
    schema = StructType([docs.schema[name] for name in kept] + [StructField(name, kind) for name, kind in zip(ADDED, types)])

    def example(key: object, data: np.ndarray) -> tuple:
        index = MultibyteIndex.of(data)
        ends = unit_ends(data, index, unit)
        count = ends if unit == "character" else len(ends)
        one, two, chosen, order = draws(seed, key)
        text = data.tobytes()
        if not text or chosen % 100 >= percent or any(sign in text for sign in signs):
            return text, "plain", count, None, None
        cuts = np.sort([one % (count + 1), two % (count + 1)])
        cuts = index.bytes(cuts) if unit == "character" else np.concatenate([[0], ends])[cuts]
        chars = index.chars(cuts)
        prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
        if order % 100 < suffix_first_percent:
            form, parts = "spm", (after, suffix, before, prefix, between, middle)
        else:
            form, parts = "psm", (before, prefix, after, suffix, between, middle)
        return b"".join(parts), form, count, int(chars[0]), int(chars[1] - chars[0])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(batch.schema.get_field_index(text_column)))
            keys = batch.column(batch.schema.get_field_index(id_column))
            others = batch.select(kept)
            first, size, rows = 0, 0, []
            for i in range(len(batch)):
                rows.append(example(keys[i].as_py(), data[offsets[i] : offsets[i + 1]]))
                size += len(rows[-1][0])
                if size >= OUTPUT_BYTES or i + 1 == len(batch):
                    texts, *rest = zip(*rows)
                    added = [pa.array(texts, pa.binary()).cast(pa.string()), *(pa.array(x, t) for x, t in zip(rest, (pa.string(), pa.int64(), pa.int64(), pa.int64())))]
                    yield pa.RecordBatch.from_arrays([*others.slice(first, len(rows)).columns, *added], names=[*kept, *ADDED])
                    first, size, rows = i + 1, 0, []

    return docs.mapInArrow(transform, schema)


def restored_text(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, put together again from ``infill_text`` and ``infill_form``."""
    before, after, between = (F.lit(m) for m in markers)
    part = lambda whole, sign, number: F.split_part(whole, sign, F.lit(number))
    head, middle = part(text, between, 1), part(text, between, 2)
    psm = F.concat(part(part(head, after, 1), before, 2), middle, part(head, after, 2))
    spm = F.concat(part(head, before, 2), middle, part(part(head, before, 1), after, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
