"""Whitening of embeddings along their main components.

The components are eigenvectors of the vectors' covariance matrix, found by the
Jacobi-Davidson method.  The matrix is never built: every product with it is a
sum over all centred vectors that Spark's tasks work out, for all wanted
components at once.  In each turn

1. the best eigenvectors within the search space are taken (Rayleigh-Ritz);
2. those whose residual is down to rounding are locked;
3. for each of the others, MINRES solves the projected correction equation
   roughly, and its solution widens the search space.

Vectors are centred before they are multiplied, so a mean far from zero costs
no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, stored

# Steps of MINRES for one correction; each is one pass over the vectors.
INNER_STEPS = 4
# Search directions for each wanted component before the search starts afresh from its best ones.
SPACE = 8
# A residual of so many units of rounding, relative to the largest eigenvalue, counts as none.
ROUNDING = 64 * np.finfo(float).eps
MOST_TURNS = 200


@dataclass
class Whitening:
    """``n`` vectors with the sums ``sums``; each column of ``components`` has the variance in ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean, whose whole part is taken off first to keep all digits."""
        whole = np.rint(self.sums / self.n)
        return (rows - whole) - (self.sums - self.n * whole) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def finite_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` as doubles, without vectors that are null or hold null or non-finite entries."""
    entry = F.col(vector).cast("array<double>")
    odd = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return vectors.where(F.col(vector).isNotNull() & ~odd).select(F.col(key).alias("vec_id"), entry.alias("vector"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks of vectors; each task sends one array on."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch.column(0))).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    sums = (arrow_tasks(vectors.select("vector"), task, "total array<double>")
            .select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("value")).toPandas())
    return sums.sort_values("pos")["value"].to_numpy()


def _orthonormal(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``new`` that ``base`` does not hold yet."""
    out = base
    for column in new.T:
        size = np.linalg.norm(column)
        if not size > 0:
            continue
        column = column / size
        for _ in range(3):                           # repeated, since one projection leaves rounding errors
            column = column - out @ (out.T @ column)
            left = np.linalg.norm(column)
            if left < 1e-10:
                break
            column = column / left
        else:
            out = np.c_[out, column]
    return out[:, base.shape[1]:]


def _corrections(times: Callable[[np.ndarray], np.ndarray], values: np.ndarray, known: np.ndarray,
                 residuals: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``(I - QQ')(A - value I)(I - QQ') t = -residual`` roughly for each column, with Q = ``known``.

    All columns take their MINRES steps together, so that a step is one
    product with the matrix.
    """
    def project(block: np.ndarray) -> np.ndarray:
        return block - known @ (known.T @ block)

    def safe(size: np.ndarray) -> np.ndarray:
        return np.where(size > 0, size, 1.0)

    rest = project(-residuals)
    beta = np.linalg.norm(rest, axis=0)
    now, before = rest / safe(beta), np.zeros_like(rest)
    solution, way, way_before = np.zeros_like(rest), np.zeros_like(rest), np.zeros_like(rest)
    goal, link = beta.copy(), np.zeros_like(beta)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        # One step of Lanczos, then the rotations that keep its matrix triangular.
        following = project(times(now) - now * values) - before * link
        alpha = (now * following).sum(axis=0)
        following -= now * alpha
        size = np.linalg.norm(following, axis=0)
        size = np.where(size > 1e-13 * np.abs(values).max(), size, 0.0)
        third, mixed = sin_before * link, cos_before * link
        second = cos * mixed + sin * alpha
        first = cos * alpha - sin * mixed
        length = safe(np.hypot(first, size))
        way, way_before = (now - way * second - way_before * third) / length, way
        cos_before, sin_before, cos, sin = cos, sin, first / length, size / length
        solution += way * (cos * goal)
        goal = -sin * goal
        before, now, link = now, following / safe(size), size
        now[:, size == 0] = 0
    return project(solution)


def main_components(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their vectors of a symmetric matrix known by its products.

    ``times`` multiplies the matrix by a block of columns.  The result is
    exact to double precision: residuals are at the level of rounding.
    """
    draw = np.random.default_rng(7)
    space = _orthonormal(draw.standard_normal((size, min(2 * wanted, size))), np.zeros((size, 0)))
    images = times(space)
    for _ in range(MOST_TURNS):
        small = space.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, turn = values[order], turn[:, order]
        vectors, products = space @ turn[:, :wanted], images @ turn[:, :wanted]
        residuals = products - vectors * values[:wanted]
        open_ = np.linalg.norm(residuals, axis=0) > ROUNDING * max(abs(values[0]), np.finfo(float).tiny)
        if not open_.any() or space.shape[1] == size:
            return values[:wanted], vectors
        if space.shape[1] + wanted > max(SPACE * wanted, 2 * wanted):
            space, images = space @ turn[:, :2 * wanted], images @ turn[:, :2 * wanted]
        # Locked vectors stay in the space and are kept out of all corrections.
        fixes = _corrections(times, values[:wanted][open_], vectors, residuals[:, open_], INNER_STEPS)
        new = _orthonormal(fixes, space)
        if not new.shape[1]:                         # nothing but rounding is left of the corrections
            return values[:wanted], vectors
        space, images = np.c_[space, new], np.c_[images, times(new)]
    raise ArithmeticError(f"no convergence after {MOST_TURNS} turns")


def fit_whitening(vectors: DataFrame, *, components: int = 8) -> Whitening | None:
    """Mean, main components and their variances over all ``vectors (vec_id, vector)``.

    Components without any variance are left out.  None if there are no
    vectors, or none with entries.  All vectors need the same length.
    """
    sums = _summed(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if len(sums) < 2:
        return None
    found = Whitening(int(sums[-1]), sums[:-1], np.zeros((len(sums) - 1, 0)), np.zeros(0), 0.0)

    def times(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            rows = found.centred(rows)
            return rows.T @ (rows @ block)
        return _summed(vectors, part).reshape(block.shape) / found.n

    found.total_variance = float(_summed(vectors, lambda rows: np.array([np.square(found.centred(rows)).sum()]))[0] / found.n)
    if found.total_variance > 0:
        wanted = min(components, len(found.sums))
        values, directions = main_components(times, len(found.sums), wanted)
        real = values > 1e-12 * found.total_variance
        found.components, found.variances = directions[:, real], values[real]
    return found


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    def part(rows: np.ndarray) -> np.ndarray:
        rows = model.apply(rows)
        return rows.T @ rows

    many = len(model.variances)
    covariance = _summed(vectors, part).reshape(many, many) / model.n
    return float(np.abs(covariance - np.eye(many)).max())


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """Sum of ``(n * x - sum)**2`` over the entries of a vector of whole numbers, exact.

    That is its squared distance from the mean times ``n`` squared.  Null
    where it exceeds a long.
    """
    sums = F.lit([int(total) for total in model.sums])
    terms = F.zip_with(vector, sums, lambda x, total: (x.cast("long") * model.n - total).cast("decimal(19,0)"))
    total = F.aggregate(terms, F.lit(0).cast("decimal(38,0)"), lambda t, x: (t + x * x).cast("decimal(38,0)"))
    return total.try_cast("long")


def whiten(spark: SparkSession, vectors: DataFrame, *, components: int = 8) -> DataFrame:
    """Whitened coordinates of all ``vectors (vec_id, vector)``.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``, one row for each vector and component, numbered from 1 by
    falling variance.  ``explained`` is the component's share of all variance.
    Vectors shorter than the longest ones are left out.  Without vectors, or if
    all are equal, the result is empty.
    """
    vectors = stored(spark, vectors.select("vec_id", "vector"), "vectors")
    length = vectors.agg(F.max(F.size("vector"))).first()[0]
    vectors = vectors.where(F.size("vector") == F.lit(length))
    model = fit_whitening(vectors, components=components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, vector array<double>, whitened array<double>"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(vectors, model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.apply(_matrix(batch.column(1)))
            bounds = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))],
                ["vec_id", "vector", "whitened"])

    shares = F.lit([float(value / model.total_variance) for value in model.variances])
    return (arrow_tasks(vectors, task, schema)
            .select("vec_id", squared_deviation(F.col("vector"), model).alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(shares, F.col("pos")).alias("explained"),
                    F.lit(error).alias("identity_error")))
