"""Vectorised scanning of text columns inside Arrow tasks.

``text_slices`` cuts an Arrow batch into runs of rows with a bounded number of bytes, so the
working memory of a task does not depend on how many long texts share a batch.  ``Words`` finds
the words (maximal runs of bytes other than ASCII white space) of such a run at once and gives
each a 64-bit hash; equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Working arrays take up to about 70 bytes for each byte of a slice.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
BLANKS = b" \t\n\x0b\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for i below n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def among(members: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive rows as (first row, UTF-8 values); null counts as the empty text."""
    values, first, size = [], 0, 0
    column = column.cast(pa.binary()) if not pa.types.is_binary(column.type) else column
    for row, value in enumerate(column):
        value = value.as_py() or b""
        if values and size + len(value) > limit:
            yield first, values
            values, first, size = [], row, 0
        values.append(value)
        size += len(value) + 1
    if values:
        yield first, values


#: From this length on, texts of two letters in a certain order share the sums that other hashes are made of.
LONG = 256


def rehash_long(hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``hashes`` of the byte ranges, with a digest of the bytes in place of each long one's."""
    for i in np.flatnonzero(end - start >= LONG).tolist():
        hashes[i] = int.from_bytes(blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


class Words:
    """The words of some texts, with the text each belongs to; ``separators``, a line feed among them, stand between words.

    ``data``  the texts' bytes, each text followed by a line feed
    ``bounds``  where each text starts in ``data``, and the end of the last
    ``start``, ``end``  byte range of each word, ``per_text``  words before each text
    """

    def __init__(self, values: list[bytes], lower: bool = False, separators: bytes = BLANKS):
        self.data = np.frombuffer(b"\n".join(values) + b"\n", np.uint8)
        if lower:
            self.data = _LOWER_BYTES[self.data]
        self.bounds = np.concatenate([[0], np.cumsum([len(v) + 1 for v in values])])
        inside = ~among(separators)[self.data]
        self.inside = inside
        edge = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
        self.start, self.end = edge[0::2], edge[1::2]
        self.per_text = np.searchsorted(self.start, self.bounds)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges of ``data``."""
        up, down = _power_tables(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=self._sums[1:])
        hashes = mix((self._sums[end] - self._sums[start]) * down[start] + (end - start).astype(np.uint64))
        return rehash_long(hashes, self.data, start, end)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.per_text))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every window of ``width`` neighbouring hashes; order counts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9FB21C651E98DF25) + hashes[i:i + n]
    return mix(total)
