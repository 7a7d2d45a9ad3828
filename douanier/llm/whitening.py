"""Whitening of vectors by exact principal components.

Vector entries become whole numbers, so their scatter matrix over all vectors is
exact.  Its characteristic polynomial is found modulo many primes, by reduction to
Hessenberg form, and put together by Chinese remaindering.  All its roots are real:
counting sign changes of the shifted polynomial isolates each of them to any
precision.  The components are null vectors of the matrix less a root, found by
inverse iteration with exact residuals.

Spark sums the scatter and deals the primes over its tasks.  The driver handles a
matrix as wide as the vectors, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from douanier.llm.common import written
from douanier.sources.tables import scan_table

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
# Greater entries would not keep their sums within 38 digits.
LARGEST = 2.0 ** 42
PRIMES_PER_TASK = 64
# Bits of the roots, of which the largest ones share the most, and of a component's entries.
ROOT_BITS = 160
VECTOR_BITS = 80


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sums, and n times the sum of squares less the squared sums:
    n squared times the covariance, in whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((width + 1, width), dtype=object)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width)
            n += len(x)
            largest = int(np.abs(x).max(initial=1))
            # Products are exact in double precision up to 2 ** 53; larger entries take the slow way.
            step = 2 ** 53 // largest ** 2
            for a in range(0, len(x), step or len(x)):
                part = x[a:a + (step or len(x))]
                values = part.astype(np.float64 if step else object)
                squares = values.T @ values
                total[1:] += (squares.astype(np.int64) if step else squares).astype(object)
                total[0] += part.astype(object).sum(axis=0)
        i, j = np.indices(total.shape)
        cells = [(int(a) - 1, int(b), str(v)) for a, b, v in zip(i.flat, j.flat, total.flat)] + [(-2, 0, str(n))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*cells)], names=["i", "j", "value"])

    sums = vectors.select("x").mapInArrow(run, "i long, j long, value string") \
        .groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38, 0)")).alias("value")).collect()
    cells = {(r["i"], r["j"]): int(r["value"]) for r in sums}
    n = cells[-2, 0]
    total = [cells[-1, j] for j in range(width)]
    return n, total, np.array([[n * cells[i, j] - total[i] * total[j] for j in range(width)] for i in range(width)], dtype=object)


def primes_below(top: int, count: int) -> list[int]:
    """The greatest ``count`` odd primes below ``top``."""
    found, high = [], top
    small = np.ones(isqrt(top) + 1, dtype=bool)
    for p in range(2, isqrt(len(small)) + 1):
        if small[p]:
            small[p * p::p] = False
    small = np.flatnonzero(small)[2:]
    while len(found) < count:
        low = high - 100_000
        sieve = np.ones(high - low, dtype=bool)
        for p in small.tolist():
            sieve[-low % p::p] = False
        found += (np.flatnonzero(sieve)[::-1] + low).tolist()
        high = low
    return found[:count]


def _power(base: np.ndarray, exponent: np.ndarray, prime: np.ndarray) -> np.ndarray:
    out = np.ones_like(base)
    while exponent.any():
        out = np.where(exponent & 1, out * base % prime, out)
        base, exponent = base * base % prime, exponent >> 1
    return out


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomial of a matrix modulo each prime (below 2 ** 31), the
    lowest coefficient first."""
    p = np.array(primes, dtype=np.int64)
    h, d = np.array([(matrix % q).astype(np.int64) for q in primes]), len(matrix)
    row, every = p[:, None], np.arange(len(p))
    for k in range(d - 2):
        # Elimination below the first subdiagonal, with a pivot that is not 0.
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1].copy()
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1].copy()
        factor = h[:, k + 2:, k] * _power(h[:, k + 1, k], p - 2, p)[:, None] % row
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % row[:, None]) % row[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % row[:, None]).sum(axis=2)) % row
    found = [np.zeros((len(p), d + 1), dtype=np.int64)]
    found[0][:, 0] = 1
    for k in range(d):
        new = np.roll(found[k], 1, axis=1) - h[:, k, k, None] * found[k] % row
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new -= (h[:, i, k] * below % p)[:, None] * found[i] % row
        found.append(new % row)
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of a symmetric matrix without negative eigenvalues, lowest first."""
    d, trace = len(matrix), int(matrix.trace())
    bound = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_below(2 ** 31, (2 * bound).bit_length() // 30 + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                own = primes[part * PRIMES_PER_TASK:(part + 1) * PRIMES_PER_TASK]
                yield pa.RecordBatch.from_pydict({"prime": own, "residues": polynomials_modulo(matrix, own).tolist()})

    parts = -(-len(primes) // PRIMES_PER_TASK)
    rows = spark.range(0, parts, 1, parts).mapInArrow(run, "prime long, residues array<long>").collect()
    product, values = 1, [0] * (d + 1)
    for prime, residues in rows:
        inverse = pow(product, -1, prime)
        values = [v + product * ((r - v) * inverse % prime) for v, r in zip(values, residues)]
        product *= prime
    return [v - product if v > product // 2 else v for v in values]


def roots_above(polynomial: list[int], x: int) -> int:
    """Number of roots greater than ``x``, each as often as it occurs.  All roots
    are real, so the sign changes of the shifted polynomial count them exactly."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += x * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], x: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * x + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The greatest positive roots in falling order, each as often as it occurs, as
    numerators over 2 ** bits; they are exact to ROOT_BITS bits below their sum."""
    degree = len(polynomial) - 1
    total = -polynomial[-2] if degree else 0
    bits = max(0, ROOT_BITS - total.bit_length())
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    roots = []
    for k in range(min(count, roots_above(scaled, 0))):
        low, high = 0, (total << bits) + 1
        above_low, above_high = degree, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1 and low:
                # Alone between the bounds, a root shows its side by the sign.
                if _sign(scaled, middle) == (-1) ** above_low:
                    low = middle
                else:
                    high = middle
                continue
            above = roots_above(scaled, middle)
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots, bits


def components(matrix: np.ndarray, roots: list[int], bits: int) -> np.ndarray:
    """Unit null vectors of the matrix less each root, one column each.

    Inverse iteration in double precision gives a first vector, at right angles to
    those before it.  Corrections from the exact residual bring it to double
    precision even where roots lie close together.  Equal roots get any base of
    their common space."""
    d, total = len(matrix), int(matrix.trace()) or 1
    near = np.array([[v / total for v in row] for row in matrix.tolist()]).reshape(d, d)
    rng, found = np.random.default_rng(0), np.zeros((0, d))
    for top in roots:
        root = top / (total << bits)
        # Just off the root, the system can be solved.
        shifted = near - (root + 1e-14) * np.eye(d)
        v = rng.normal(size=d)
        for _ in range(8):
            v -= found.T @ (found @ v)
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
        v -= found.T @ (found @ v)
        exact = np.array([int(x * 2.0 ** VECTOR_BITS) for x in v / np.linalg.norm(v)], dtype=object)
        for _ in range(5):
            rest = [((a << bits) - top * b) / (total << bits + VECTOR_BITS) for a, b in zip(matrix.dot(exact), exact)]
            v = exact.astype(np.float64) / 2.0 ** VECTOR_BITS
            border = np.block([[near - root * np.eye(d), v[:, None]], [v[None], np.zeros((1, 1))]])
            change = np.linalg.lstsq(border, np.append(-np.array(rest), 0.0), rcond=1e-15)[0][:d]
            exact = exact + np.array([int(x * 2.0 ** VECTOR_BITS) for x in change], dtype=object)
        v = exact.astype(np.float64)
        v *= np.sign(v[np.abs(v).argmax()]) / np.linalg.norm(v)
        found = np.vstack([found, v])
    return found.T


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1, by falling
    variance), n, deviation, whitened, explained, identity_error.

    An entry c counts as the whole number floor(1024 c) + 100000.  ``whitened`` is the
    centred vector along the component, with variance 1; ``explained`` the
    component's share of all variance; ``deviation`` n squared times the vector's
    squared distance from the mean; ``identity_error`` how far the covariance of
    ``whitened`` lies from the identity at most.  Directions without variance are no
    components.

    Left out are NULL vectors, those with NULL, non-finite or immense entries (of
    2 ** 42 and more) and those of another length than most.  Repeated rows count
    each time.  Without vectors, or if all are equal, there are no rows.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    whole = F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    rows = rows.filter(sound).select("vec_id", whole.alias("x"))
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 0
    rows = rows.filter(F.size("x") == width)
    n, total, matrix = scatter(rows, width) if width else (0, [], np.zeros((0, 0), dtype=object))
    roots, bits = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), count) if width else ([], 0)
    axes = components(matrix, roots, bits) / np.sqrt([r / (1 << bits) for r in roots])
    explained = [r / (int(matrix.trace()) << bits) for r in roots]
    id_type = rows.schema["vec_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, width)
            # Whole numbers of 64 bits, or of any size where squares might not fit.
            largest = n * int(np.abs(x).max(initial=1)) + max(map(abs, total))
            kind = np.int64 if width * largest ** 2 < 2 ** 63 else object
            centred = x.astype(kind) * n - np.array(total, dtype=kind)
            deviation = [str(d) for d in (centred ** 2).sum(axis=1).tolist()]
            whitened = centred.astype(np.float64) @ axes
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.string()),
                                              pa.array(whitened.tolist(), pa.list_(pa.float64()))], names=["vec_id", "deviation", "w"])

    schema = T.StructType([id_type, T.StructField("deviation", T.StringType()), T.StructField("w", T.ArrayType(T.DoubleType()))])
    done = written((rows if roots else rows.limit(0)).mapInArrow(run, schema), "whitened")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    spread = done.agg(F.lit(0.0), *[F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(spread, pairs)), default=0.0)
    share = F.array(*map(F.lit, explained)) if roots else F.array().cast("array<double>")
    return done.select("vec_id", "deviation", F.posexplode("w").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38, 0)").alias("deviation"), "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their eight leading components."""
    return whiten(scan_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
