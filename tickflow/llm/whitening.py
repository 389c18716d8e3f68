"""Whitening of embeddings by their leading principal components.

Eigenvectors come from contour integration: solves with complex shifts of the
covariance matrix, summed along a half circle, project onto the eigenvectors
of an interval; a Rayleigh-Ritz step extracts them.  Counts of eigenvalues by
the matrix's inertia choose the intervals and show that none is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.staging import staged

#: Vectors are read as whole numbers: SCALE times an entry, rounded down, plus SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries beyond this size count as this size, which keeps whole numbers exact.
_LARGEST = float(1 << 50)
_NODES = 16
_MOST_IN_INTERVAL = 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: by
    Sylvester's law the number of positive pivots of ``matrix - shift``, taken
    one or two rows at a time so that no pivot is small."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        i = int(np.diag(size).argmax())
        j, k = np.unravel_index(int((size - np.diag(np.diag(size))).argmax()), size.shape)
        if size[i, i] >= 0.64 * size[j, k]:
            if size[i, i] == 0:
                return above
            pivot = [i]
            above += rest[i, i] > 0
        else:
            pivot = [j, k]
            above += 1  # such a pair has one eigenvalue on either side
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return int(above)


def interval_vectors(matrix: np.ndarray, low: float, high: float, count: int, turns: int = 20) -> np.ndarray:
    """The ``count`` eigenvectors of a symmetric matrix whose eigenvalues lie
    between ``low`` and ``high``, as columns."""
    n = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    at, weights = np.polynomial.legendre.leggauss(_NODES)
    turned = radius * np.exp(-0.5j * np.pi * (at - 1))
    basis = np.random.default_rng(3).normal(size=(n, min(n, 2 * count + 4)))
    limit, before = 4e-16 * n * np.abs(matrix).max(), np.inf
    for _ in range(turns):
        projected = sum(w * (z * np.linalg.solve((centre + z) * np.eye(n) - matrix, basis)).real for w, z in zip(weights, turned, strict=True))
        basis, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        inside = np.lexsort((error, (values < low) | (values > high)))[:count]
        if error[inside].max() <= limit or error[inside].max() >= before / 2 and before < 100 * limit:
            break
        before = error[inside].max()
    return basis[:, inside]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a positive semidefinite matrix,
    falling, and their unit eigenvectors as columns.  Eigenvalues that are zero
    up to rounding are left out."""
    n = len(matrix)
    bound = np.abs(matrix).sum(axis=1).max() if n else 0.0
    if bound == 0:
        return np.zeros(0), np.zeros((n, 0))
    zero = 1e-13 * bound * n
    top = bound * 1.01
    wanted = min(most, eigenvalues_above(matrix, zero))
    found, above = [], 0
    while above < wanted:
        # The widest interval below the last one that holds few eigenvalues;
        # all that are equal up to rounding stay in one.
        low, high, count = zero, top, eigenvalues_above(matrix, zero) - above
        while count > _MOST_IN_INTERVAL and high - low > 1e-10 * bound:
            middle = (low + high) / 2
            inside = eigenvalues_above(matrix, middle) - above
            if inside:
                low, count = middle, inside
            else:
                high = middle
        found.append(interval_vectors(matrix, low, top, count))
        top, above = low, above + count
    basis, _ = np.linalg.qr(np.hstack(found))
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ inner[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, cells: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``of(x)``, ``cells`` numbers.  Every task
    sends one number per cell, and Spark adds them by cell."""
    exact = kind == "long"

    def parts(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = of(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total)], ["cell", "value"])

    value = F.col("value").cast("decimal(38,0)") if exact else F.col("value")
    sums = rows.mapInArrow(parts, f"cell long, value {kind}").groupBy("cell").agg(F.sum(value).alias("value")).collect()
    out = np.zeros(cells, object if exact else float)
    for cell, total in sums:
        out[cell] = int(total) if exact else total
    return out


def whitened(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Each vector of ``vec_id, embedding`` on the ``most`` leading components,
    scaled to variance 1.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``, one row per vector and component.  Mean and covariance
    are those of the ``n`` distinct vectors of whole numbers, so copies don't
    weigh more.  ``deviation`` is the exact squared distance of n times the
    vector from the sum of all, null beyond 64 bits; ``explained`` is the
    component's share of the variance, and ``identity_error`` how far the
    covariance of the result is from the identity.

    Vectors that are null, hold null or non-finite entries or have another
    length than most take no part.  Components without variance can't be
    whitened and are left out: equal vectors alone give no rows.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite & (F.size("embedding") > 0))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    bounded = lambda c: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), c * SCALE))
    rows = rows.where(F.size("embedding") == size).select("vec_id", F.transform("embedding", lambda c: F.floor(bounded(c)) + SHIFT).alias("x"))
    fit = staged(rows.select("x").distinct(), "whitening")

    n = fit.count()
    sums = _summed(fit, size, lambda x: x.sum(axis=0), "long")
    # n * x - sums in 64 bits where nothing can overflow, else in Python's integers.
    widest = rows.agg(F.max(F.array_max(F.transform("x", lambda v: F.abs(v))))).first()[0] or 0
    whole = np.int64 if 2 * n * widest < 1 << 62 else object
    sums = sums.astype(whole)

    def centred(x: np.ndarray) -> np.ndarray:
        return ((n * x.astype(whole) - sums) / n).astype(float)

    def second_moments(x: np.ndarray) -> np.ndarray:
        return (centred(x).T @ centred(x)).ravel()

    covariance = _summed(fit, size * size, second_moments, "double").reshape(size, size) / max(n, 1)
    covariance = (covariance + covariance.T) / 2
    values, components = leading_components(covariance, most)
    scaled = components / np.sqrt(values)
    found = len(values)
    moments = _summed(fit, found * found, lambda x: ((centred(x) @ scaled).T @ (centred(x) @ scaled)).ravel(), "double")
    error = float(np.abs(moments.reshape(found, found) / max(n, 1) - np.eye(found)).max()) if found else 0.0
    explained = values / np.trace(covariance) if found else values

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if found else 0, 4096):
                part = batch.slice(start, 4096)
                x = _matrix(part.column("x"))
                away = n * x.astype(whole) - sums
                if whole is object or float(np.abs(away).max()) ** 2 * size >= 1 << 62:
                    deviation = [d if d < 1 << 63 else None for d in (away.astype(object) ** 2).sum(axis=1)]
                else:
                    deviation = (away ** 2).sum(axis=1)
                each = np.repeat(np.arange(len(part)), found)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(each), n)), pa.array(deviation, pa.int64()).take(pa.array(each)), pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(part))), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(projected, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
