"""Document fingerprints by consistent weighted sampling.

A document is a set of word shingles weighted by how often each occurs. Every sample of the
fingerprint picks one shingle and a quantised weight such that two documents pick the same with
a probability equal to their generalised Jaccard similarity, the sum of the smaller weights over
the sum of the larger ones. So the share of equal samples estimates that similarity.

The random numbers of a shingle (two gamma ones and a uniform one for each sample) are derived from
its whole hash and the number of the sample, so they are its own in texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkstash.llm.texts import ASCII_LOWER, utf8
from linkstash.session import ship_package

SAMPLES = 64
SHINGLE_WORDS = 5
#: Hexadecimal digits that name the shingle and weight of one sample.
DIGITS = 4
TERMS_AT_ONCE = 2048
#: Lower-cases A-Z and turns ASCII white space into spaces.
SPACED_LOWER = bytes(32 if 9 <= c <= 13 else c for c in ASCII_LOWER)


class Sampler:
    """Draws the samples of weighted terms given by their 64-bit hashes."""

    def __init__(self, samples: int, seed: int = 1):
        draws = np.random.Generator(np.random.PCG64(seed))
        self.factors, self.shifts = draws.integers(0, 1 << 64, (2, samples, 1), np.uint64)
        self.factors |= np.uint64(1)

    @staticmethod
    def _ranks(places: np.ndarray, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithms that the chosen term has the smallest of, and the quantised weights.

        Three exponential numbers give the two gamma ones ``c`` and ``r`` and the uniform ``beta``
        such that a term of weight 1 has the logarithm of the first of them as its rank.
        """
        mixed = (places ^ places >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        first = _exponential(places >> np.uint64(12), 52)
        c = first + _exponential(mixed >> np.uint64(32), 32)
        z = np.log(c / first)
        r = z + _exponential(mixed & np.uint64(0xFFFFFFFF), 32)
        beta = 1 - z / r
        steps = np.floor(log_weights / r + beta)
        return np.log(c) - r * (steps - beta + 1), steps

    def sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit number for each sample, from distinct terms in ascending order."""
        every = np.arange(len(self.factors))
        place, single = np.full(len(every), np.iinfo(np.uint64).max), np.full(len(every), -1)
        for part in _parts(np.flatnonzero(weights == 1)):
            places = terms[part] * self.factors + self.shifts
            chosen = places.argmin(axis=1)
            lowest = places[every, chosen]
            single = np.where((lowest < place) | (single < 0), part[chosen], single)
            place = np.minimum(place, lowest)
        ranks = np.where(single < 0, np.inf, np.log(_exponential(place >> np.uint64(12), 52)))
        best, steps = single, np.zeros(len(every))
        for part in _parts(np.flatnonzero(weights > 1)):
            found, quantised = self._ranks(terms[part] * self.factors + self.shifts, np.log(weights[part]))
            chosen = found.argmin(axis=1)
            lower = found[every, chosen] < ranks
            best, steps = np.where(lower, part[chosen], best), np.where(lower, quantised[every, chosen], steps)
            ranks = np.where(lower, found[every, chosen], ranks)
        steps = steps.astype(np.int64).astype(np.uint64)
        return (terms[best] ^ steps * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)


def _exponential(bits: np.ndarray, width: int) -> np.ndarray:
    """Exponentially distributed numbers, in ascending order of the uniform ones of ``width`` bits."""
    return -np.log1p(-(bits + 0.5) * 0.5 ** width)


def _parts(terms: np.ndarray) -> Iterator[np.ndarray]:
    return (terms[i:i + TERMS_AT_ONCE] for i in range(0, len(terms), TERMS_AT_ONCE))


class ShingleHasher:
    """Hashes all runs of ``width`` words of a text at once, as polynomials over their bytes.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer words is one
    shingle, one without words is one empty shingle.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, width: int):
        self.width = width
        self.powers, self.inverses = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, text: bytes) -> np.ndarray:
        line = np.frombuffer(text.translate(SPACED_LOWER), np.uint8)
        gap = line == 32
        line = line[~gap | np.append(False, ~gap[:-1])[:len(gap)]]  # one space behind each word
        if len(line) and line[-1] != 32:
            line = np.append(line, np.uint8(32))
        ends = np.flatnonzero(line == 32)
        if not len(ends):
            return np.zeros(1, np.uint64)
        if len(line) >= len(self.powers):
            size = max(2 * len(self.powers), len(line) + 1)
            for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(line * self.powers[:len(line)], dtype=np.uint64))
        width = min(self.width, len(ends))
        starts = np.append(0, ends[:len(ends) - width] + 1)
        hashes = (sums[ends[width - 1:]] - sums[starts]) * self.inverses[starts]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ hashes >> np.uint64(32)


def text_fingerprint(text: bytes, sampler: Sampler, hasher: ShingleHasher) -> str:
    """``DIGITS`` hexadecimal digits for each sample."""
    hashes = np.sort(hasher(text))
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    samples = sampler.sample(hashes[first], np.diff(first, append=len(hashes)))
    return (samples >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def fingerprint(spark: SparkSession, text: Column, samples: int = SAMPLES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a string; a null text counts as empty."""
    ship_package(spark)

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler, hasher = Sampler(samples), ShingleHasher(shingle_words)
        for column in batches:
            yield pa.array([text_fingerprint(t, sampler, hasher) for t in utf8(column)], pa.string())

    return F.arrow_udf(fingerprints, "string")(text)


def likeness(spark: SparkSession, left: Column, right: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1; null if either is null."""
    ship_package(spark)

    def shares(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            both = [(a.as_py(), b.as_py()) for a, b in zip(*pair)]
            yield pa.array([None if None in ab else _equal_share(*ab) for ab in both], pa.float64())

    return F.arrow_udf(shares, "double")(left, right)


def _equal_share(left: str, right: str) -> float:
    a, b = (np.frombuffer(x.encode(), f"S{DIGITS}") for x in (left, right))
    return float((a == b).mean())
