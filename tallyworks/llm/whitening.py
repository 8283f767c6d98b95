"""Whitening of embeddings on their leading principal components, found by slicing the spectrum.

LDL' factors of the shifted covariance show how many eigenvalues lie above the shift.
Halving intervals by these counts isolates each leading eigenvalue. Rayleigh quotient
iteration then converges cubically from within its interval, and two more counts prove
that the eigenvalue has the number it was looked for under.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import finite_vector, keep, map_batches, matrix_of, whole_numbers
from tallyworks.sources.tables import read_table

RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)
DIGITS = 38


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    rest, diagonal, side = matrix.copy(), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        side.append(-np.copysign(np.linalg.norm(mirror), mirror[0]))
        mirror[0] -= side[-1]
        rest = rest[1:, 1:].copy()
        if length := np.linalg.norm(mirror):
            mirror /= length
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            half = np.outer(mirror, image)
            rest -= 2 * (half + half.T)
    return np.array([*diagonal, rest[0, 0]]), np.array(side)


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDL' factors of the shifted matrix.

    In tridiagonal form the factors need no exchange of rows to be accurate.
    """
    above, pivot = 0, 1.0
    for entry, beside in zip((diagonal - shift).tolist(), [0.0, *(side**2).tolist()], strict=True):
        pivot = entry - beside / pivot
        if abs(pivot) < 1e-290:
            pivot = -1e-290
        above += pivot > 0
    return above


def refine(matrix: np.ndarray, shift: float, earlier: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, orthogonal to the rows of ``earlier``."""
    smallest = np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    vector, value, eye = np.random.default_rng(len(earlier)).normal(size=len(matrix)), shift, np.eye(len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + smallest) * eye, vector)
        for _ in range(2):  # once more for what rounding leaves
            vector /= np.linalg.norm(vector)
            vector -= earlier.T @ (earlier @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # the first steps keep to the shift, to come near the eigenvector next to it
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 2 * smallest:
                break
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    There are ``count`` of them, or fewer if the matrix has fewer above zero. Of equal
    eigenvalues, any orthogonal vectors are right.
    """
    diagonal, side = tridiagonal(matrix)
    ceiling = float(np.abs(matrix).sum(axis=1).max())
    # What double precision cannot tell from zero is taken as zero.
    floor, blur = 1e-12 * ceiling, 8 * len(matrix) * np.finfo(float).eps * ceiling
    values, vectors = [], np.empty((0, len(matrix)))
    for number in range(1, min(count, count_above(diagonal, side, floor)) + 1):
        low, high = floor, ceiling + blur
        at_low, at_high = count_above(diagonal, side, low), 0
        while True:
            if at_low - at_high == 1 or high - low <= blur:
                value, vector = refine(matrix, (low + high) / 2, vectors)
                proven = count_above(diagonal, side, value + blur) < number <= count_above(diagonal, side, value - blur)
                if proven or high - low <= blur:
                    break
            middle = (low + high) / 2
            above = count_above(diagonal, side, middle)
            low, at_low, high, at_high = (middle, above, high, at_high) if above >= number else (low, at_low, middle, above)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def sum_over(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the square matrices that ``measure`` gives for blocks of the vectors ``x``.

    Each task adds up its own blocks; the rows of these sums are then added up separately.
    """

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix_of(batch.column("x"))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            lines = pa.array(range(len(total)), pa.int32())
            yield pa.RecordBatch.from_arrays([lines, pa.array(list(total), pa.list_(pa.float64()))], ["line", "entries"])

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column("line").to_pylist(), matrix_of(batch.column("entries")), strict=True):
                totals[line] = totals.get(line, 0) + entries
        lines = pa.array(list(totals), pa.int32())
        yield pa.RecordBatch.from_arrays([lines, pa.array(list(totals.values()), pa.list_(pa.float64()))], ["line", "entries"])

    blocks = map_batches(vectors.select("x"), add_blocks, "line int, entries array<double>")
    lines = map_batches(blocks.repartition("line"), add_lines, "line int, entries array<double>").collect()
    return np.array([row["entries"] for row in sorted(lines, key=lambda row: row["line"])])


def squared_distances(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal | None]:
    """For each row of ``x``, the sum of the squares of ``n * x - sums``, exact; None beyond 38 digits."""
    largest = n * int(np.abs(x.astype(np.float64)).max(initial=0) + 1) + max(map(abs, sums), default=0)
    # Python's own whole numbers never overflow; 64 bits are faster where they are enough.
    kind = np.int64 if largest**2 * len(sums) < 1 << 62 else object
    squares = ((n * x.astype(kind) - np.array(sums, dtype=kind)) ** 2).sum(axis=1)
    return [Decimal(s) if s < 10**DIGITS else None for s in squares.tolist()]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Each embedding's coordinates on the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows whose embedding is null or holds
    null or non-finite entries are left out. Entries are multiplied by ``scale`` and
    rounded down to whole numbers ``x``. The components are those of the covariance of
    all different ``x`` vectors, each counted once, so copies do not pull them.

    Returns one row per input row and component, numbered from 1 by falling variance:
    ``n`` (different vectors), ``deviation`` (squared distance from the mean times ``n``
    squared, exact; null beyond 38 digits), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the measured covariance of
    ``whitened`` is from the identity). Components without variance do not exist, so
    equal vectors give no rows. Vectors of different lengths are whitened apart.
    """
    rows = vectors.where(finite_vector("embedding") & (F.size("embedding") > 0)).select(
        "vec_id", whole_numbers("embedding", scale).alias("x")
    )
    fit = keep(rows.select("x").distinct(), "different-vectors")
    entries = fit.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "entry")).groupBy("size", "at")
    sums: dict[int, dict[int, tuple[int, int]]] = {}
    for size, at, n, total in entries.agg(F.count("*"), F.sum(F.col("entry").cast("decimal(38,0)"))).collect():
        sums.setdefault(size, {})[at] = n, int(total)
    whitened = [
        whiten_alike(rows.where(F.size("x") == size), fit.where(F.size("x") == size), [s[at] for at in range(size)], components)
        for size, s in sorted(sums.items())
    ]
    result = vectors.sparkSession.createDataFrame([], RESULT)
    for part in whitened:
        result = result.unionByName(part)
    return result


def whiten_alike(rows: DataFrame, fit: DataFrame, counted: list[tuple[int, int]], components: int) -> DataFrame:
    """:func:`whiten` for vectors of one length, given ``n`` and the sum of ``fit`` in each dimension."""
    n, sums = counted[0][0], [total for _, total in counted]
    # Centred on whole numbers, products stay exact; the rest of the mean is below one half.
    centre = np.array([round(total / n) for total in sums])
    rest = np.array([total - n * int(c) for total, c in zip(sums, centre, strict=True)]) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(np.float64)
        return centred.T @ centred

    covariance = sum_over(fit, products) / n - np.outer(rest, rest)
    values, axes = leading_components(covariance, components)
    if not len(values):
        return rows.sparkSession.createDataFrame([], RESULT)
    turn = axes.T / np.sqrt(values)
    share = values / np.trace(covariance)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ turn

    def projected_products(x: np.ndarray) -> np.ndarray:
        projected = np.column_stack([np.ones(len(x)), project(x)])
        return projected.T @ projected

    moments = sum_over(fit, projected_products) / n
    means = moments[0, 1:]
    error = float(np.abs(moments[1:, 1:] - np.outer(means, means) - np.eye(len(values))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, count = matrix_of(batch.column("x")), len(values)
            each = np.repeat(np.arange(len(x)), count)
            distances = pa.array(squared_distances(x, n, sums), pa.decimal128(DIGITS, 0))
            numbers = np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(numbers),
                    pa.array(np.full(len(each), n)),
                    distances.take(pa.array(each)),
                    pa.array(project(x).ravel()),
                    pa.array(share[numbers - 1]),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return map_batches(rows, place, RESULT)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four leading components, as compact features of equal weight.

    ``deviation`` is a long here: null where a table is so large that it takes more than 64 bits.
    """
    whitened = whiten(read_table(spark, root, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
