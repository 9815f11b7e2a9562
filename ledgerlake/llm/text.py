"""Vectorised reading of text columns inside Arrow tasks.

Texts stay UTF-8 bytes in Arrow's own buffers; words and shingles are found and hashed for
many documents at once with numpy, so the cost per byte does not depend on the number of
documents. Hashes are 64 bits wide and equal on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes that separate words: space and the controls from tab to carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
#: Bytes of text that are hashed at once; bounds the memory of a task.
SLICE_BYTES = 1 << 19
#: Rows of a batch between Spark and a task's Python process, as texts are long rows.
BATCH_ROWS = 1000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWER = np.uint64(0xD1342543DE82EF95)


def limit_batches(spark: SparkSession) -> None:
    """Let Arrow batches of this session hold at most BATCH_ROWS rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    x = values + _STEP
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry than
    texts). A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, starts, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most ``limit`` bytes together, or one longer text."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _POWER)
    out[0] = 1
    return np.cumprod(out)


def lower_ascii() -> np.ndarray:
    """Byte table that maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_starts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of every word's first byte, and each text's range in that list."""
    is_word = np.ones(256, bool)
    is_word[list(WHITE_SPACE)] = False
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    begins[heads] = inside[heads]
    positions = np.flatnonzero(begins)
    return positions, np.searchsorted(positions, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with A-Z lower-cased, and each text's range in that list."""
    positions, bounds = word_starts(data, starts)
    if not len(positions):
        return np.empty(0, np.uint64), bounds
    values = mix(lower_ascii().astype(np.uint64))
    values[list(WHITE_SPACE)] = 0
    spans = np.diff(positions, append=len(data))
    place = np.arange(positions[0], len(data)) - np.repeat(positions, spans)
    weighted = values[data[positions[0] :]]
    weighted *= _powers(int(spans.max()))[place]
    return mix(np.add.reduceat(weighted, positions - positions[0])), bounds


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` consecutive words, repeats included, and each text's
    range in that list. A text of fewer words gives its whole sequence as one shingle, a
    text without words none."""
    counts = np.diff(bounds)
    lengths = np.where(counts >= size, counts - size + 1, counts > 0)
    out_bounds = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(out_bounds[-1], np.uint64)
    if len(words) >= size:
        folded = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            folded *= _POWER
            folded += words[k : k + len(folded)]
        long = np.flatnonzero(counts >= size)
        offsets = np.repeat(bounds[:-1][long] - out_bounds[:-1][long], lengths[long])
        target = np.flatnonzero(np.repeat(counts >= size, lengths))
        out[target] = mix(folded[target + offsets])
    for count in range(1, size):
        short = np.flatnonzero(counts == count)
        folded = np.full(len(short), np.uint64(count))
        for k in range(count):
            folded *= _POWER
            folded += words[bounds[:-1][short] + k]
        out[out_bounds[:-1][short]] = mix(mix(folded))
    return out, out_bounds
