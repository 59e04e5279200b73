"""Range variant of asymmetric numeral systems for arrays of token ids.

All blocks of a segment share one frequency table.  A block is coded on its own by ``LANES``
interleaved states, so blocks can be decoded in parallel from their recorded starts, and each has
a checksum of the ids it holds.  Numpy advances all lanes of all blocks of a group together.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BITS = 18
LANES = 128
BLOCK = 1 << 15
GROUP = 32
LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(BITS)


class Segment(NamedTuple):
    """Coded ids: the frequency table, where each block starts in ``payload``, and each block's checksum."""

    symbols: bytes
    frequencies: bytes
    payload: bytes
    starts: list[int]
    checksums: list[int]
    n_ids: int


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to 2 ** BITS, close in proportion to ``counts``."""
    total = 1 << BITS
    if len(counts) > total // 2:
        raise ValueError(f"{len(counts)} different ids do not fit a table of {total} slots")
    f = 1 + np.floor(counts * ((total - len(counts)) / counts.sum())).astype(np.int64)
    f[np.argmax(f)] += total - f.sum()
    return f


def encode(ids: np.ndarray) -> Segment:
    """Code unsigned 32-bit ids; no ids give a segment without blocks."""
    if not len(ids):
        return Segment(b"", b"", b"", [], [], 0)
    symbols, which, counts = np.unique(ids, return_inverse=True, return_counts=True)
    frequency = scaled(counts)
    table = frequency.astype(np.uint64)
    below = np.cumsum(table) - table
    starts, checksums, parts, at = [], [], [], 0
    for first in range(0, len(ids), BLOCK * GROUP):
        part = which[first:first + BLOCK * GROUP]
        blocks = -(-len(part) // BLOCK)
        padded = np.full(blocks * BLOCK, np.argmax(frequency), np.int64)
        padded[:len(part)] = part
        for body in _encode_group(padded.reshape(blocks, -1, LANES), table, below):
            starts.append(at)
            parts.append(body)
            at += len(body)
        checksums += [zlib.crc32(ids[i:i + BLOCK].astype("<u4")) for i in range(first, first + len(part), BLOCK)]
    return Segment(zlib.compress(np.diff(symbols.astype("<i8"), prepend=0).astype("<u4").tobytes(), 1),
                   zlib.compress(frequency.astype("<u4").tobytes(), 1), b"".join(parts), starts, checksums, len(ids))


def _encode_group(which: np.ndarray, table: np.ndarray, below: np.ndarray) -> list[bytes]:
    blocks, steps, lanes = which.shape
    state = np.full((blocks, lanes), LOW)
    words, owners = [], []
    for t in range(steps - 1, -1, -1):
        f, c = table[which[:, t]], below[which[:, t]]
        full = state >= f << np.uint64(63 - BITS)
        words.append(state[full].astype(np.uint32))
        owners.append(np.nonzero(full)[0].astype(np.uint8))
        state = np.where(full, state >> _WORD, state)
        q = state // f
        state = (q << _BITS) + (state - q * f) + c
    words, owners = np.concatenate(words[::-1]), np.concatenate(owners[::-1])
    words = words[np.argsort(owners, kind="stable")]
    ends = np.cumsum(np.bincount(owners, minlength=blocks))
    return [state[b].astype("<u8").tobytes() + words[e - n:e].astype("<u4").tobytes()
            for b, (e, n) in enumerate(zip(ends, np.diff(ends, prepend=0)))]


def decode(segment: Segment, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks from ``first`` up to, without, ``last``; fails if a checksum differs."""
    last = len(segment.starts) if last is None else min(last, len(segment.starts))
    if first >= last:
        return np.zeros(0, np.uint32)
    symbols = np.cumsum(np.frombuffer(zlib.decompress(segment.symbols), "<u4").astype(np.int64)).astype(np.uint32)
    table = np.frombuffer(zlib.decompress(segment.frequencies), "<u4").astype(np.uint64)
    below = np.cumsum(table) - table
    slots = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))
    bounds = [*segment.starts, len(segment.payload)]
    result = []
    for a in range(first, last, GROUP):
        b = min(a + GROUP, last)
        which = _decode_group([segment.payload[bounds[i]:bounds[i + 1]] for i in range(a, b)], table, below, slots)
        result.append(symbols[which.reshape(-1)])
    ids = np.concatenate(result)[:min(segment.n_ids, last * BLOCK) - first * BLOCK]
    for i in range(first, last):
        if zlib.crc32(ids[(i - first) * BLOCK:(i - first + 1) * BLOCK].astype("<u4")) != segment.checksums[i]:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return ids


def _decode_group(bodies: list[bytes], table: np.ndarray, below: np.ndarray, slots: np.ndarray) -> np.ndarray:
    head = 8 * LANES
    state = np.stack([np.frombuffer(x[:head], "<u8") for x in bodies])
    words = np.concatenate([*(np.frombuffer(x[head:], "<u4") for x in bodies), np.zeros(1, np.uint32)]).astype(np.uint64)
    sizes = np.array([len(x) // 4 - 2 * LANES for x in bodies])
    at = np.cumsum(sizes) - sizes
    steps = BLOCK // LANES
    out = np.empty((len(bodies), steps, LANES), np.uint32)
    mask = np.uint64((1 << BITS) - 1)
    for t in range(steps):
        slot = state & mask
        s = slots[slot]
        out[:, t] = s
        state = table[s] * (state >> _BITS) + slot - below[s]
        short = state < LOW
        taken = np.cumsum(short, axis=1)
        place = np.minimum(taken + (at[:, None] - 1), len(words) - 1)
        state = np.where(short, state << _WORD | words[place], state)
        at = at + taken[:, -1]
    return out
