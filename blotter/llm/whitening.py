"""Whitening of vectors along the leading principal components of all different vectors.

The covariance matrix is never built: a pass over the cluster multiplies it with a
few columns. Chebyshev polynomials of it, by their recurrence one pass for each
degree, damp the part of the spectrum that isn't wanted; orthonormal columns and a
small eigenproblem then give the best components within the filtered space, until
what the matrix makes of each is a multiple of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.shared import stored
from blotter.llm.vectors import matrix

#: Numbers in one stored block of vectors.
BLOCK = 1 << 20
#: How much stronger than the unwanted part a filter may make the first component; more would drown the others in rounding errors.
STRONGEST = 1e7


@dataclass
class Components:
    """Unit eigenvectors as columns, by falling eigenvalue, of the covariance of ``n`` vectors with the given ``sums``."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, count: int, guard: int = 28, degree: int = 8, within: float = 1e-13) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` leading eigenvectors and eigenvalues of a symmetric matrix without negative eigenvalues, and its product with them.

    ``times`` multiplies the matrix, of ``size`` rows, with columns. ``guard`` more
    columns keep the wanted ones apart from the rest. Ends when each residual is
    ``within`` this share of the first eigenvalue, or rounding errors keep it from
    falling further.
    """
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, count + guard))))[0]
    lowest, best = np.inf, np.inf
    while True:
        product = times(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product - q * values, axis=0)[:count].max(initial=0)
        if residual <= within * values[0] or (residual <= 1000 * within * values[0] and residual > best / 2):
            return q[:, :count], values[:count], product[:, :count]
        best, lowest = min(best, residual), min(lowest, max(values[-1], 0))

        # The unwanted eigenvalues lie between about the lowest one seen and the last of this space.
        top = max(values[-1], 1e-6 * values[0])
        low = min(0.95 * lowest, 0.8 * top)
        centre, half = (low + top) / 2, (top - low) / 2
        first = (values[0] - centre) / half
        steps = int(np.clip(np.arccosh(STRONGEST) / np.arccosh(max(first, 1 + 1e-12)), 1, degree))
        scale = 1 / first
        before, now = q, (product - centre * q) * (scale / half)
        for _ in range(steps - 1):
            next_scale = 1 / (2 * first - scale)
            before, now = now, (times(now) - centre * now) * (2 * next_scale / half) - scale * next_scale * before
            scale = next_scale
        q = np.linalg.qr(now)[0]


def principal_components(vectors: DataFrame, count: int = 4) -> Components | None:
    """The leading components of the different vectors ``x`` (arrays of whole numbers), each counted once; None without vectors.

    Components without variance are left out, so there may be fewer than ``count``.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK // max(width, 1))
        for batch in batches:
            for start in range(0, len(batch), rows):
                x = matrix(batch.column(0).slice(start, rows), width)
                row = {"vectors": [x.astype("<f8").tobytes()], "n": [len(x)], "sums": [x.sum(0)], "squares": [int((x * x).sum())]}
                yield pa.RecordBatch.from_pydict(row)

    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    different = vectors.select(padded.alias("x")).distinct()
    blocks = stored(different.mapInArrow(pack, "vectors binary, n long, sums array<long>, squares long"), "vector-blocks")
    n, squares = blocks.agg(F.sum("n"), F.sum("squares")).first()
    sums = np.zeros(width, np.int64)
    for place, total in blocks.select(F.posexplode("sums").alias("place", "sum")).groupBy("place").sum("sum").collect():
        sums[place] = total
    trace = (n * squares - sum(int(s) ** 2 for s in sums)) / n**2
    none = np.zeros((width, 0))
    if trace == 0:
        return Components(n, sums, none, np.zeros(0), trace, 0.0)
    mean, blocks = sums / n, blocks.select("vectors")

    def times(q: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``q``, by one pass over all blocks."""

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(q.shape)
            for batch in batches:
                for block in batch.column(0):
                    centred = np.frombuffer(block.as_buffer(), "<f8").reshape(-1, width) - mean
                    total += centred.T @ (centred @ q)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(q.size), "part": total.ravel()})

        out = np.zeros(q.size)
        for cell, total in blocks.mapInArrow(part, "cell long, part double").groupBy("cell").sum("part").collect():
            out[cell] = total
        return out.reshape(q.shape) / n

    components, values, product = leading_eigenvectors(times, width, count)
    some = values > 1e-12 * values[0]
    components, values, product = components[:, some], values[some], product[:, some]
    whitened = components.T @ product / np.sqrt(np.outer(values, values))
    return Components(n, sums, components, values, trace, float(np.abs(whitened - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """``vec_id`` and ``x`` (whole numbers) turned into one row for each vector and component, up to ``count``, from 1.

    ``whitened`` is the vector, less the mean, along the component, divided by its
    standard deviation; ``explained`` the component's share of all variance.
    Mean and components are those of the ``n`` different vectors. ``deviation`` is the exact squared
    distance of ``n`` times the vector from the sum of them all (null if it exceeds a
    long). ``identity_error`` says how far the whitened vectors' covariance is from
    the identity matrix.

    Shorter vectors go on with zeros. Repeated rows and rows without ``vec_id`` are
    whitened like others. Components without variance have no rows, so that equal
    vectors alone, or no vectors, give an empty result. Other columns play no part.
    """
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = principal_components(vectors, count)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, k = fit.n, len(fit.values)
        for batch in batches:
            x = matrix(batch.column(1), len(fit.sums))
            whitened = (x - fit.sums / n) @ (fit.vectors / np.sqrt(fit.values))
            squares, products = (x * x).sum(1).astype(object), (x @ fit.sums).astype(object)
            deviation = n * n * squares - 2 * n * products + sum(int(s) ** 2 for s in fit.sums)
            deviation = pa.array([d if d < 2**63 else None for d in deviation], pa.int64())
            row = np.repeat(np.arange(len(x)), k)
            same = lambda value: np.full(len(row), value)
            columns = [batch.column(0).take(pa.array(row)), np.tile(np.arange(k, dtype=np.int32) + 1, len(x)), same(n), deviation.take(pa.array(row)), whitened.ravel()]
            columns += [np.tile(fit.values / fit.trace, len(x)), same(fit.identity_error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema_names)

    schema_names = [part.split()[0] for part in schema.split(", ")]
    return vectors.select("vec_id", "x").mapInArrow(project, schema)
