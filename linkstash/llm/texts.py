"""Helpers that Python stages share for reading text columns from Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Maps A-Z to a-z and leaves every other byte alone.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; null reads as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def strings(column: pa.Array) -> Iterator[str]:
    """Each text as a string, one at a time; null reads as empty."""
    for value in column:
        yield value.as_py() or ""


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``width`` words joined by spaces, a bounded number at a time.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer words is one
    shingle; a text without words has none.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(width, len(words))
    starts = np.concatenate([[0], ends[:len(words) - width] + 1]).tolist()
    stops = ends[width - 1:].tolist()
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE], stops[at:at + HASHES_AT_ONCE])
        yield np.array([xxhash.xxh64_intdigest(line[i:j], HASH_SEED) for i, j in spans], "<u8")
