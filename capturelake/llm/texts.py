"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: ASCII white space: space and tab to carriage return.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

#: Texts are hashed in slices of about this many bytes, so memory follows the slice, not the batch.
SLICE_BYTES = 1 << 20

#: Results are handed to Spark each time about this many bytes of text are done.
PART_BYTES = 4 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_steps = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def column(name: str) -> Column:
    """The column called exactly ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(rows: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``rows`` has that name."""
    taken = {c.lower() for c in rows.columns}
    while base.lower() in taken:
        base += "_"
    return base


def release_memory() -> None:
    """Give what a finished task no longer uses back to the system, as Spark keeps the process for later tasks."""
    _steps[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_texts(rows: DataFrame, text: str, name: str, result: DataType,
              prepare: Callable[[], Callable[[pa.Array], pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """Add a column ``name`` with what a function finds in each value of column ``text``.

    ``prepare`` runs once per task and returns the function from an Arrow array of texts to
    an Arrow array of results.  ``keep`` lists the columns to return beside the result (all by
    default); an input column called ``name`` is replaced.  Nothing is shuffled.
    """
    keep = [c for c in (rows.columns if keep is None else keep) if c != name]
    at = keep.index(text) if text in keep and rows.schema[text].dataType.simpleString() == "string" else len(keep)
    source = rows.select(*[column(c).alias(f"c{i}") for i, c in enumerate(keep)],
                         *([column(text).cast("string").alias(f"c{at}")] if at == len(keep) else []))
    fields = [StructField(f"c{i}", source.schema[i].dataType) for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for part in _parts(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], function(part.column(at))],
                                                 names=[*(f"c{i}" for i in range(len(keep))), "result"])
        function = part = batch = None
        release_memory()

    return source.mapInArrow(run, StructType([*fields, StructField("result", result)])).toDF(*keep, name)


def _parts(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``PART_BYTES`` of text each."""
    run = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(start, stop - start)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and ends (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, from 0 to ``n``."""
    if len(_steps[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(n + 1, base, np.uint64)
            factors[0] = 1
            _steps[k] = np.multiply.accumulate(factors)
    return _steps


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words:
    """Finds the words of texts and hashes each to 64 bits.

    A word is a longest run of bytes outside ``separators``; with ``fold_case``, A-Z count as a-z.
    """

    def __init__(self, separators: bytes, fold_case: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.weights = np.random.Generator(np.random.PCG64(7)).integers(1, _MASK, 256, np.uint64)
        if fold_case:
            self.weights[65:91] = self.weights[97:123]

    def hashes(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of the texts between ``bounds``, and how many words precede each bound."""
        inside = self.inside[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins, ends = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
        first[begins], last[ends] = inside[begins], inside[ends]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        forward, back = _powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.weights[data] * forward[:len(data)], out=sums[1:])
        return mix((sums[last] - sums[first]) * back[first]), np.searchsorted(first, bounds)

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts of about ``SLICE_BYTES``: the first text's index, word hashes, and word bounds."""
        data, bounds = text_buffers(texts)
        row = 0
        while row < len(bounds) - 1:
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
            part = data[bounds[row]:bounds[stop]]
            if len(part) <= 2 * SLICE_BYTES:
                yield row, *self.hashes(part, bounds[row:stop + 1] - bounds[row])
            else:
                found = np.concatenate([self.hashes(p, np.array([0, len(p)]))[0] for p in self._pieces(part)])
                yield row, found, np.array([0, len(found)])
            row = stop

    def _pieces(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """One long text in pieces that end between words."""
        start = 0
        while start < len(data):
            stop = min(start + SLICE_BYTES, len(data))
            while stop < len(data) and self.inside[data[stop]]:
                gaps = np.flatnonzero(~self.inside[data[stop:stop + SLICE_BYTES]])
                stop = stop + int(gaps[0]) if len(gaps) else min(stop + SLICE_BYTES, len(data))
            yield data[start:stop]
            start = stop


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow array of lists that cuts ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


class Ragged:
    """Many short arrays in a row, of which any can be taken by number."""

    def __init__(self, kind: type):
        self.values, self.bounds = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays with these numbers in a row, and where each begins and ends."""
        start, size = self.bounds[numbers], self.bounds[numbers + 1] - self.bounds[numbers]
        ends = np.concatenate([[0], np.cumsum(size)])
        found = np.empty(ends[-1], self.values.dtype)
        # Places take eight bytes a value, so only some are held at a time.
        cuts = np.unique([*np.searchsorted(ends, np.arange(0, ends[-1], 1 << 18)), len(numbers)]).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            found[ends[a]:ends[b]] = self.values[np.arange(ends[a], ends[b]) + np.repeat(start[a:b] - ends[a:b], size[a:b])]
        return found, ends

    def only(self, numbers: np.ndarray) -> Ragged:
        """The arrays with these numbers by themselves."""
        found = Ragged(self.values.dtype)
        found.values, found.bounds = self.take(numbers)
        return found


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
