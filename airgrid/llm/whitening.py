"""Whiten whole-number vectors: centre them, turn them onto their principal components, scale these to variance 1.

Everything up to the components is exact.  Spark sums products of coordinates
as whole numbers, which gives n times n the covariance matrix, the *scatter*.
Its characteristic polynomial is computed modulo many primes, each by a
Hessenberg reduction, and put together by Chinese remaindering.  All its roots
are real, so the sign changes of the shifted polynomial tell exactly how many
roots lie above a point; halving intervals isolates each root, repeated ones
included.  Inverse iteration in long decimals then finds the components.

The driver only holds matrices of dimensions x dimensions, however many rows there are.
"""

from __future__ import annotations

import decimal
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table

COMPONENTS = 8
LIMB = 18  # bits of a factor: products of two, summed over 2**16 rows, stay exact in a double
ROWS_AT_ONCE = 1 << 16
CARRY = 40  # bits of the parts in which large sums travel
PRIMES_PER_TASK = 32
FRACTION = 64  # binary digits of a root behind the point
DIGITS = 90


def vector_groups(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``vector`` column as matrices of equally long vectors, each with its row numbers."""
    column = batch.column(batch.schema.get_field_index("vector"))
    starts, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(starts)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers, by products of short parts of the 64-bit entries."""
    parts, rest = [], x
    while np.abs(rest).max(initial=0) >= 1 << LIMB:
        parts.append((rest & ((1 << LIMB) - 1)).astype(float))
        rest = rest >> LIMB
    parts.append(rest.astype(float))
    return sum(
        (a.T @ b).astype(np.int64).astype(object) << (LIMB * (i + j)) for i, a in enumerate(parts) for j, b in enumerate(parts)
    )


def sum_products(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the exact sum over rows of the products of (1, vector) with itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = defaultdict(int)
        for batch in batches:
            for _, x in vector_groups(batch):
                for at in range(0, len(x), ROWS_AT_ONCE):
                    some = x[at : at + ROWS_AT_ONCE]
                    total[x.shape[1]] += exact_products(np.c_[np.ones(len(some), np.int64), some])
        rows = []
        for length, sums in total.items():
            for cell, value in enumerate(sums.ravel().tolist()):
                sign, value, part = (-1, -value, 0) if value < 0 else (1, value, 0)
                while value:
                    rows.append((length, cell, part, sign * (value & ((1 << CARRY) - 1))))
                    value, part = value >> CARRY, part + 1
        names = ("length", "cell", "part", "value")
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], names)

    parts = vectors.select("vector").mapInArrow(partial, "length long, cell long, part long, value long")
    sums: dict[int, np.ndarray] = {}
    for row in parts.groupBy("length", "cell", "part").agg(F.sum("value").alias("value")).toLocalIterator():
        matrix = sums.setdefault(row["length"], np.zeros((row["length"] + 1) ** 2, object))
        matrix[row["cell"]] += row["value"] << (CARRY * row["part"])
    return {length: cells.reshape(length + 1, length + 1) for length, cells in sums.items()}


def largest_primes(count: int) -> list[int]:
    """The largest primes below 2**31, whose products fit into 64 bits."""
    small = np.ones(46_342, bool)
    for i in range(2, 216):
        small[i * i :: i] = False
    small = np.flatnonzero(small)[2:]
    found, candidate = [], 2**31 - 1
    while len(found) < count:
        if (candidate % small).all():
            found.append(candidate)
        candidate -= 2
    return found


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients, from the constant one up, of ``det(x I - matrix)`` modulo each prime."""
    size, p = len(matrix), primes[:, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    every = np.arange(len(primes))
    for k in range(1, size - 1):  # clear column k - 1 below its first subdiagonal entry
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k].copy()
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k].copy()
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, k, k - 1], primes)])
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % p
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None]) % p[:, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % p[:, None]).sum(axis=2)) % p
    found = np.zeros((size + 1, len(primes), size + 1), np.int64)  # of the leading blocks
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] = (found[k + 1] - h[:, k, k, None] * found[k]) % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            found[k + 1] = (found[k + 1] - (h[:, i, k] * below % primes)[:, None] * found[i]) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x I - matrix)`` for a matrix of whole numbers without negative eigenvalues."""
    size = len(matrix)
    bits = size * (math.log2(int(matrix.trace()) // size + 2)) + 2  # of (1 + mean eigenvalue) ** size, which bounds them
    primes = largest_primes(int(bits / 30.9) + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = np.array(primes)[batch.column(0).to_numpy()]
            for at in range(0, len(mine), PRIMES_PER_TASK):
                some = mine[at : at + PRIMES_PER_TASK]
                rests = polynomials_modulo(matrix, some).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(rests, pa.list_(pa.int64()))], ["prime", "rests"])

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    rests = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "prime long, rests array<long>").collect()
    whole = math.prod(primes)
    total = [0] * (size + 1)
    for prime, rest in rests:
        others = whole // prime
        others *= pow(others, -1, prime)
        total = [t + r * others for t, r in zip(total, rest)]
    return [t - whole if t > whole // 2 else t for t in (t % whole for t in total)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots, counted as often as they repeat, exceed ``point``; all roots must be real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted) - 1, 0, -1):
        for i in range(1, end + 1):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], bound: int, count: int) -> list[int]:
    """The ``count`` largest positive roots, fewer if there are fewer, times 2**FRACTION and rounded up."""
    degree = len(polynomial) - 1
    scaled = [c << (FRACTION * (degree - i)) for i, c in enumerate(polynomial)]
    seen = {0: roots_above(scaled, 0)}
    found = []
    for rank in range(1, min(count, seen[0]) + 1):
        # Start from the narrowest interval that earlier steps leave for this root.
        low = max(point for point, above in seen.items() if above >= rank)
        high = min((point for point, above in seen.items() if above < rank), default=bound << FRACTION)
        while high - low > 1:
            middle = (low + high) // 2
            seen[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if seen[middle] >= rank else (low, middle)
        found.append(high)
    return found


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors of the symmetric ``matrix`` for its ``roots``, one per row; those of a repeated root are orthogonal."""
    size, found = len(matrix), []
    number = np.frompyfunc(decimal.Decimal, 1, 1)
    with decimal.localcontext(decimal.Context(prec=DIGITS)):
        for root in roots:
            rows = number(matrix)
            rows[np.diag_indices(size)] -= decimal.Decimal(root) / 2**FRACTION
            least = decimal.Decimal(root) / 2**FRACTION / 10 ** (DIGITS // 2)
            order, factors = np.arange(size), []
            for k in range(size):  # triangular form, largest pivot first
                pivot = k + int(np.abs(rows[k:, k]).argmax())
                rows[[k, pivot]], order[[k, pivot]] = rows[[pivot, k]], order[[pivot, k]]
                if abs(rows[k, k]) < least:
                    rows[k, k] = least
                factor = rows[k + 1 :, k] / rows[k, k]
                rows[k + 1 :, k:] -= np.multiply.outer(factor, rows[k, k:])
                factors.append((pivot, factor))
            vector = number(np.random.default_rng(len(found)).integers(1, 1_000, size).astype(object))
            for _ in range(4):
                for k, (pivot, factor) in enumerate(factors):
                    vector[[k, pivot]] = vector[[pivot, k]]
                    vector[k + 1 :] -= factor * vector[k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - rows[k, k + 1 :] @ vector[k + 1 :]) / rows[k, k]
                for _ in range(2):
                    vector = vector / (vector @ vector).sqrt()
                    for other in found:
                        vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector if vector[np.abs(vector).argmax()] > 0 else -vector)
    return np.array(found, dtype=float).reshape(len(found), size)


@dataclass
class Whitener:
    """What turns vectors of one length into whitened ones."""

    n: int  # rows it was fitted on
    sums: np.ndarray  # per dimension, over these rows
    components: np.ndarray  # unit eigenvectors, one per row
    spreads: np.ndarray  # n times the standard deviation along each
    explained: np.ndarray  # share of the variance along each

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n x - sums``: as 64-bit integers where they are sure to fit, else as Python integers."""
        near = self.sums // self.n
        reach = max(abs(int(x.max()) - min(near)), abs(int(x.min()) - max(near)), 1)
        if self.n * reach < 1 << 60 and max(map(abs, near)) < 1 << 60:
            return self.n * (x - near.astype(np.int64)) - (self.sums - self.n * near).astype(np.int64)
        return self.n * x.astype(object) - self.sums

    def apply(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The exact squared length of each deviation, and the whitened vectors."""
        away = self.deviations(x)
        if away.dtype == object or np.abs(away).max() >= 1 << 50:
            squares = (away.astype(object) ** 2).sum(axis=1).tolist()
        else:
            high, low = away >> 25, away & ((1 << 25) - 1)
            parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
            squares = [(a << 50) + (b << 26) + c for a, b, c in zip(*(p.tolist() for p in parts))]
        return squares, away.astype(float) @ (self.components / self.spreads[:, None]).T


def fit_whitener(spark: SparkSession, products: np.ndarray, most: int) -> Whitener:
    """Fit up to ``most`` components from the sums of products of (1, vector)."""
    n, sums = products[0, 0], products[0, 1:]
    scatter = n * products[1:, 1:] - np.multiply.outer(sums, sums)
    trace = int(scatter.trace())
    roots = largest_roots(characteristic_polynomial(spark, scatter), trace + 1, most) if trace else []
    return Whitener(
        n, sums, null_vectors(scatter, roots), np.array([math.sqrt(r / 2**FRACTION) for r in roots]),
        np.array([r / (trace << FRACTION) for r in roots]),
    )


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whiten all ``vectors`` (id, vector of longs): id, n, deviation, whitened, explained, identity_error.

    ``whitened`` and ``explained`` are arrays over the first ``most`` components
    by falling variance, fewer if fewer have any.  ``deviation`` is the squared
    length of n times the centred vector, exact up to 38 digits.
    ``identity_error`` is the largest difference between the covariance of all
    whitened vectors and the identity matrix, measured on the result.

    NULL vectors, those that hold NULL, and empty ones are left out; repeated
    rows count as often as they occur.  Vectors of different lengths are
    whitened apart.  Where all vectors are equal, the arrays are empty.
    """
    spark = vectors.sparkSession
    usable = vectors.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())).select("id", "vector")
    fitted = {length: fit_whitener(spark, products, most) for length, products in sum_products(usable).items()}
    id_type = usable.schema["id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in vector_groups(batch):
                whitener = fitted[x.shape[1]]
                squares, turned = whitener.apply(x)
                width = turned.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(turned.ravel()))
                deviation = pa.array([decimal.Decimal(s) for s in squares], pa.decimal128(38, 0))
                length = pa.array(np.full(len(x), x.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), length, deviation, lists], ["id", "length", "deviation", "whitened"])

    done = usable.mapInArrow(task, f"id {id_type}, length int, deviation decimal(38,0), whitened array<double>")
    facts = [(length, int(w.n), w.explained.tolist()) for length, w in fitted.items()]
    cells = [(i, j) for i in range(most) for j in range(i + 1)]
    z = [F.get("whitened", F.lit(i)) for i in range(most)]
    gaps = done.groupBy("length").agg(
        F.greatest(F.lit(0.0), F.lit(0.0), *[F.abs(F.avg(z[i] * z[j]) - F.avg(z[i]) * F.avg(z[j]) - float(i == j)) for i, j in cells])
        .alias("identity_error")
    )
    known = spark.createDataFrame(facts, "length int, n long, explained array<double>").join(gaps, "length")
    return done.join(F.broadcast(known), "length").select("id", "n", "deviation", "whitened", "explained", "identity_error")


def whole_numbers(vector: Column, scale: int, offset: int) -> Column:
    """A vector of finite numbers as longs: scaled, rounded down and shifted; NULL if any entry isn't finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the first eight components, one row each."""
    table = read_table(spark, data_dir, "embeddings")
    whitened = whiten(table.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 1_024, 100_000).alias("vector")))
    return whitened.select(
        F.col("id").alias("vec_id"), "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"),
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
        "value.whitened", "value.explained", "identity_error",
    )
