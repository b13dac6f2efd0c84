"""Whitening of embeddings from an exact characteristic polynomial.

Vector entries are rounded down to whole steps, so that all sums over the vectors are exact
integers whatever order Spark adds them in. The scatter matrix, n times the sum of products minus
the product of sums, is n squared times the covariance. Its characteristic polynomial is found
modulo many primes, a task each, by reduction to Hessenberg form, and put together with the
Chinese remainder theorem. All its roots are real, so the number of roots above any point is the
number of sign changes after a shift to that point. Halving intervals by that count gives the
eigenvalues to any precision, also close or equal ones. Inverse iteration in the null space of
the matrix less an eigenvalue, in fixed-point numbers of many bits, gives the components.

What reaches the driver is bounded by the number of dimensions, never by that of vectors.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from linkstash.session import cut_lineage, ship_package

#: Binary digits behind the point of eigenvalues, and guard digits of the null-space iteration.
ROOT_BITS = 64
GUARD_BITS = 192
LOW = (1 << 60) - 1


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` vectors with ``sums`` per dimension; the scatter matrix has the
    given ``trace``, and its largest ``eigenvalues`` belong to the unit vectors ``components``."""

    n: int
    sums: list[int]
    trace: int
    eigenvalues: list[float]
    components: list[list[float]]


def in_steps(vector: Column, steps: int = 256) -> Column:
    """Entries rounded down to whole multiples of ``1 / steps``, as long numbers of steps.

    Null if the vector is null or holds a null or non-finite entry.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * steps)))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _exact(vectors: np.ndarray, bound: int) -> np.ndarray:
    """The numbers in a type that holds results up to ``bound``: long, or else Python's integers."""
    return vectors if bound < 1 << 63 else vectors.astype(object)


def _largest(vectors: np.ndarray) -> int:
    return max(abs(int(vectors.max())), abs(int(vectors.min())))


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of a task's vectors, with a 1 added to each, cut into three parts of 60 bits."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column(0))
            ones = np.ones((len(vectors), 1), np.int64)
            bound = len(vectors) * max(1, _largest(vectors)) ** 2
            exact = np.hstack([vectors, ones])
            # Floating point numbers are exact up to 2 ** 53, and multiply fastest.
            exact = exact.astype(float) if bound < 1 << 53 else _exact(exact, bound)
            products = exact.T @ exact
            total = total + (products if products.dtype == object else products.astype(np.int64).astype(object))
    if np.ndim(total):
        yield pa.record_batch([pa.array([[part for v in total.ravel() for part in (v & LOW, v >> 60 & LOW, v >> 120)]],
                                        pa.list_(pa.int64()))], ["products"])


def scatter_matrix(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """``(n, sums, scatter)`` of a table whose only column holds vectors of long numbers."""
    ship_package(vectors.sparkSession)
    parts = vectors.mapInArrow(_sum_products, "products array<long>")
    added = parts.select(F.posexplode("products").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    values = [int(r.value) for r in added.orderBy("place").collect()]  # three numbers per pair of dimensions
    if not values:
        return 0, [], np.zeros((0, 0), object)
    products = np.array([low + (middle << 60) + (high << 120) for low, middle, high in zip(*[iter(values)] * 3)], object)
    products = products.reshape(isqrt(len(products)), -1)
    n, sums = products[-1, -1], products[-1, :-1]
    return n, list(sums), products[:-1, :-1] * n - np.outer(sums, sums)


def characteristic_residues(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of ``det(x I - matrix)`` modulo a prime under 2 ** 31, the constant one first."""
    h = (matrix % prime).astype(np.int64)
    d = len(h)
    for j in range(d - 2):
        below = np.flatnonzero(h[j + 1:, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factors = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, prime) % prime
        h[j + 2:] = (h[j + 2:] - factors[:, None] * h[j + 1] % prime) % prime
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * factors % prime).sum(axis=1)) % prime
    # Row k is the polynomial of the leading k x k block.
    polys = np.zeros((d + 1, d + 1), np.int64)
    polys[0, 0] = 1
    for k in range(d):
        row = (np.roll(polys[k], 1) - h[k, k] * polys[k]) % prime
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % prime
            if not product:
                break
            row = (row - int(h[i, k]) * product % prime * polys[i]) % prime
        polys[k + 1] = row
    return polys[d].tolist()


def _primes(bits: int) -> list[int]:
    """The largest primes under 2 ** 31 whose product has more than ``bits`` bits."""
    small = np.array([p for p in range(3, 46341, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))])
    primes, candidate = [], (1 << 31) - 1
    while 30 * len(primes) <= bits:
        if (candidate % small).all():
            primes.append(candidate)
        candidate -= 2
    return primes


def _residues(batches: Iterator[pa.RecordBatch], matrix: np.ndarray, primes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [characteristic_residues(matrix, primes[i]) for i in batch.column(0).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "residues"])


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x I - matrix)``, the constant one first, of a scatter matrix."""
    d = len(matrix)
    # No coefficient exceeds that of (x + mean eigenvalue) ** d, as no eigenvalue is negative.
    primes = _primes(d * (int(np.trace(matrix)) // d + 2).bit_length() + 1)

    ship_package(spark)
    found = spark.range(len(primes)).mapInArrow(partial(_residues, matrix=matrix, primes=primes),
                                                "id long, residues array<long>").collect()
    coefficients, modulus = [0] * (d + 1), 1
    for place, values in found:
        prime = primes[place]
        inverse = pow(modulus, -1, prime)
        coefficients = [c + modulus * ((v - c) * inverse % prime) for c, v in zip(coefficients, values)]
        modulus *= prime
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``point``."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[int]:
    """The largest positive roots, repeated ones each time, times 2 ** ROOT_BITS and rounded up.

    All roots must be real and at most ``bound``.
    """
    d = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (d - i) for i, c in enumerate(polynomial)]
    above = {}
    roots = []
    for k in range(min(count, roots_above(scaled, 0))):
        low, high = 0, bound << ROOT_BITS  # more than k roots lie above low, at most k above high
        while high - low > 1:
            middle = (low + high) // 2
            if middle not in above:
                above[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] > k else (low, middle)
        roots.append(high)
    return roots


def null_vector(matrix: np.ndarray, root: int, others: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of a scaled root, orthogonal to ``others``, times 2 ** GUARD_BITS."""
    d, one = len(matrix), 1 << GUARD_BITS
    shifted = matrix * one
    shifted[np.diag_indices(d)] -= root << (GUARD_BITS - ROOT_BITS)
    shifted = shifted // max(1, int(np.trace(matrix)))
    draw = random.Random(len(others))
    vector = np.array([draw.randrange(-one, one) for _ in range(d)], object)
    order, factors = np.arange(d), np.zeros((d, d), object)
    for j in range(d):
        pivot = j + max(range(d - j), key=lambda i: abs(shifted[j + i, j]))
        for rows in (shifted, factors, order):
            rows[[j, pivot]] = rows[[pivot, j]]
        shifted[j, j] = shifted[j, j] or 1
        factors[j + 1:, j] = shifted[j + 1:, j] * one // shifted[j, j]
        shifted[j + 1:, j:] -= factors[j + 1:, j:j + 1] * shifted[j, j:] // one
    for _ in range(3):
        vector = _unit(vector, others)[order]
        for j in range(d):
            vector[j + 1:] -= factors[j + 1:, j] * vector[j] // one
        for j in range(d - 1, -1, -1):
            vector[j] = vector[j] * one // shifted[j, j]
            vector[:j] -= shifted[:j, j] * vector[j] // one
    return _unit(vector, others)


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in others:
            vector = vector - other * ((vector @ other) >> GUARD_BITS) // (1 << GUARD_BITS)
        vector = vector * (1 << GUARD_BITS) // max(1, isqrt(int(vector @ vector)))
    return vector


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit to a table whose only column holds vectors of long numbers, all of one length.

    Components with an eigenvalue of zero can't be whitened and are left out, so fewer distinct
    vectors than dimensions may give fewer components, and a single one gives none. The sign of
    a component is such that its largest entry is positive.
    """
    n, sums, scatter = scatter_matrix(vectors)
    trace = int(np.trace(scatter)) if n else 0
    if not trace:
        return Whitening(n, sums, trace, [], [])
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    roots = largest_roots(polynomial, components, trace)
    found = []
    for root in roots:
        vector = null_vector(scatter, root, found)
        found.append(vector if max(vector) >= -min(vector) else -vector)
    return Whitening(n, sums, trace, [root / (1 << ROOT_BITS) for root in roots],
                     [[int(v) / (1 << GUARD_BITS) for v in vector] for vector in found])


def _whiten(vectors: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances from the mean times n squared, and the whitened vectors."""
    largest = model.n * _largest(vectors) + max(map(abs, model.sums))
    centred = _exact(vectors, len(model.sums) * largest ** 2) * model.n - np.array(
        model.sums, object if len(model.sums) * largest ** 2 >= 1 << 63 else np.int64)
    scaled = np.array(model.components).T / np.sqrt(model.eigenvalues)
    return (centred * centred).sum(axis=1), centred.astype(float) @ scaled


def _whiten_batches(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            deviation, whitened = _whiten(_matrix(batch.column(1)), model)
            yield pa.record_batch([batch.column(0), pa.array([str(d) for d in deviation]), pa.array(list(whitened))],
                                  ["row", "deviation", "whitened"])


def _covary(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        if batch.num_rows:
            whitened = _whiten(_matrix(batch.column(0)), model)[1]
            total = total + whitened.T @ whitened
    if np.ndim(total):
        yield pa.record_batch([pa.array([total.ravel()])], ["products"])


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    parts = vectors.mapInArrow(partial(_covary, model=model), "products array<double>")
    added = parts.select(F.posexplode("products").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    values = [r.value for r in added.orderBy("place").collect()]  # one number per pair of components
    k = len(model.components)
    return float(np.abs(np.array(values).reshape(k, k) / model.n - np.eye(k)).max()) if values else None


def whiten(rows: DataFrame, vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Whiten vectors: their principal components, centred, uncorrelated and of unit variance.

    The fit takes each distinct vector once, after rounding to steps of 1/256. Adds ``whitened``
    (an array from the largest component on), ``n`` (distinct vectors), ``deviation`` (the squared
    distance from the mean in steps, times ``n`` squared), ``explained`` (an array of each
    component's share of the variance) and ``identity_error``; columns of these names are
    replaced, others stay. Rows without a vector, with null or non-finite entries, or of another
    length than most vectors have are left out. If all vectors are equal there is no component,
    and the arrays are empty. An empty table stays empty.
    """
    added = ("n", "deviation", "whitened", "explained", "identity_error")
    kept = F.struct(*(rows[c] for c in rows.columns if c not in added)).alias("row")
    stepped = cut_lineage(rows.select(kept, in_steps(rows[vector_col]).alias("x")).filter("size(x) > 0"), "vectors")
    lengths = stepped.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usual = stepped.filter(F.size("x") == (lengths["length"] if lengths else 0))
    distinct = cut_lineage(usual.select("x").distinct(), "distinct")
    model = fit(distinct, components)
    error = identity_error(distinct, model) if model.components else None
    if model.components:
        schema = StructType([stepped.schema["row"], StructField("deviation", StringType()),
                             StructField("whitened", ArrayType(DoubleType()))])
        found = usual.mapInArrow(partial(_whiten_batches, model=model), schema)
    else:
        found = usual.select("row", F.lit("0").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    shares = [F.lit(e / model.trace) for e in model.eigenvalues]
    return found.select("row.*", F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)"), "whitened",
                        F.array(*shares).cast("array<double>").alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))
