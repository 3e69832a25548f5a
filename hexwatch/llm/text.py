"""Texts as numpy arrays: bytes, words and 64-bit string hashes of Arrow columns.

Functions here work on the texts of one Arrow batch laid end to end, so a task
spends its time in vectorised loops and not in one Python call per word.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Texts are taken in pieces of about so many bytes; a longer text is one piece.
PIECE_BYTES = 1 << 18

_STEP = 0x9E3779B97F4A7C15


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value for each byte.
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
#: ASCII capitals to small letters, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space and the control characters from tab to carriage return end a word.
IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse, modulo 2**64."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class StringHashes:
    """64-bit hashes of any substrings of one byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data) + 1).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair; equal strings get equal hashes anywhere."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def sliding(self, width: int) -> np.ndarray:
        """Unmixed hash of the ``width`` bytes from each position that has as many."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return (self._sums[width:] - self._sums[:n]) * self._inverse[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 borders between them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[borders[0] : borders[-1]] if body else np.zeros(0, np.uint8)
    return data, borders - borders[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


class Words:
    """Where the words of some texts begin and end, and to which text each belongs.

    ``start``, ``end`` and ``row`` have one entry a word; ``first`` gives the
    n + 1 borders between the texts' words. ``is_gap`` says of each byte
    whether it ends a word.
    """

    def __init__(self, data: np.ndarray, borders: np.ndarray, is_gap: np.ndarray = IS_GAP):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~is_gap[data]
        border = np.zeros(len(data) + 1, dtype=bool)
        border[borders] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        self.first = np.searchsorted(self.start, borders)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(borders) - 1), self.count)


def row_sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two borders."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[borders[1:]] - sums[borders[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: the key occurs more than once, and an equal key came before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    again, often = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order] = same[:-1]
    often[order] = same[:-1] | same[1:]
    return often, again
