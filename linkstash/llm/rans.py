"""Range asymmetric numeral system with a static frequency table, vectorised over lanes.

The symbols of a block are dealt to interleaved lanes, each with a state of its own, so every
step codes one symbol per lane at once. The states at some steps are kept as checkpoints:
decoding can start at any of them, so parts of a block can be read alone or in parallel.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 4096
CHECKPOINT_STEPS = 128


@dataclass
class Table:
    """Symbols in use, ascending, and their frequencies, which add up to ``2 ** bits``."""

    symbols: np.ndarray
    frequencies: np.ndarray
    bits: int = field(init=False)

    def __post_init__(self):
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.starts = (np.cumsum(self.frequencies) - self.frequencies).astype(np.uint64)
        self.places = np.zeros(int(self.symbols.max(initial=0)) + 1, np.int32)
        self.places[self.symbols] = np.arange(len(self.symbols))
        self.slots = np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.frequencies)
        self.frequencies = self.frequencies.astype(np.uint64)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Table:
        """Scale the counts of symbols 0, 1, ... so that each one that occurs keeps a share."""
        symbols = np.flatnonzero(counts)
        total = 1 << max(16, len(symbols).bit_length() + 2)
        shares = np.maximum(1, counts[symbols] * (total / counts.sum())).astype(np.int64)
        while surplus := int(shares.sum()) - total:
            largest = np.argsort(-shares, kind="stable")[:max(1, len(shares) // 8)]
            room = np.maximum(shares[largest] // 2, 0) if surplus > 0 else np.full(len(largest), -surplus)
            take = np.minimum(room, np.maximum(0, abs(surplus) - (np.cumsum(room) - room)))
            shares[largest] -= take if surplus > 0 else -take
        return cls(symbols, shares)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.stack([np.diff(self.symbols, prepend=0), self.frequencies]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        steps, frequencies = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1).astype(np.int64)
        return cls(np.cumsum(steps), frequencies)


@dataclass
class Block:
    """A coded run of symbols. Checkpoint ``i`` holds the states before step ``i * every``,
    ``offsets[i]`` the words that are read before it; the first one starts the block."""

    size: int
    words: np.ndarray
    offsets: np.ndarray
    states: np.ndarray
    every: int = CHECKPOINT_STEPS


def encode(ids: np.ndarray, table: Table, lanes: int = LANES, every: int = CHECKPOINT_STEPS) -> Block:
    """Code ``ids``, all of which must be in the table; short blocks use fewer lanes."""
    lanes = int(min(lanes, max(1, len(ids) // every)))
    place = table.places[ids]
    frequency, start = table.frequencies[place], table.starts[place]
    state, bits = np.full(lanes, LOW), np.uint64(table.bits)
    limit = frequency << (np.uint64(63) - bits)
    out, written, marks = [], 0, []
    steps = -(-len(ids) // lanes)
    for step in reversed(range(steps)):
        span = slice(step * lanes, (step + 1) * lanes)
        f = frequency[span]
        x = state[:len(f)]
        full = x >= limit[span]
        out.append(x[full].astype(np.uint32))
        written += len(out[-1])
        x = np.where(full, x >> WORD, x)
        quotient = x // f
        state[:len(f)] = (quotient << bits) + (x - quotient * f) + start[span]
        if step % every == 0:
            marks.append((written, state.copy()))
    marks = marks[::-1] or [(0, state)]
    words = np.concatenate(out[::-1]) if out else np.empty(0, np.uint32)
    return Block(len(ids), words, np.array([written - w for w, _ in marks]), np.stack([s for _, s in marks]), every)


def decode(block: Block, table: Table, first: int = 0, stop: int | None = None) -> np.ndarray:
    """Symbols ``first:stop`` of a block, read from the nearest checkpoint before them."""
    stop = block.size if stop is None else min(stop, block.size)
    lanes = block.states.shape[1]
    mark = min(first // (lanes * block.every), len(block.offsets) - 1)
    at, state, bits = int(block.offsets[mark]), block.states[mark].astype(np.uint64), np.uint64(table.bits)
    begin = mark * block.every * lanes
    places = np.empty(max(0, stop - begin), np.int32)
    for step in range(begin, stop, lanes):
        x = state[:min(lanes, block.size - step)]
        slot = x & np.uint64((1 << table.bits) - 1)
        place = table.slots[slot]
        places[step - begin:step - begin + len(x)] = place[:stop - step]
        x = table.frequencies[place] * (x >> bits) + slot - table.starts[place]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << WORD | block.words[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    return table.symbols[places[first - begin:]]
