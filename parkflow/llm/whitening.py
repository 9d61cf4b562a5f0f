"""Whitening vectors: projections on the leading directions of their covariance, each of unit variance.

The covariance is never formed. Spark multiplies it with a thin block of vectors by one pass over
the centred rows, each task handing back one small sum. A Chebyshev polynomial of such
passes damps all directions but the leading ones; orthogonalisation and a small eigenproblem
(Rayleigh-Ritz) then give the components, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.components import stored

#: Directions followed beyond the wanted ones; the more, the faster the wanted ones stand out.
SPARE = 12
#: Passes per polynomial, and passes to estimate the lower end of the spectrum.
DEGREE, PROBES = 10, 8
#: A component's residual, as a share of the largest eigenvalue, at which it is certified.
RESIDUAL = 1e-13
#: Variance below this share of the total counts as none.
LEAST = 1e-12
#: Entries handled at once.
CHUNK = 1 << 20


def matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    out = np.zeros((len(vectors), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def pieces(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    step = max(1, CHUNK // max(dims, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def packed(dims: int):
    """Blocks of vectors as bytes, in the narrowest integers that hold them."""
    def run(batches):
        for part in pieces(batches, dims):
            rows = matrix(part.column(0), dims)
            kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= rows.min(initial=0) and rows.max(initial=0) <= np.iinfo(t).max)
            yield pa.RecordBatch.from_pydict({"kind": [np.dtype(kind).str], "rows": [rows.astype(kind).tobytes()]})

    return run


def total(blocks: DataFrame, dims: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of an array made of each block's vectors; one array per core reaches the driver."""
    def run(batches):
        found = None
        for batch in batches:
            for kind, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = function(np.frombuffer(rows.as_buffer(), kind).reshape(-1, dims))
                found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_pydict({"kind": [found.dtype.str], "part": [found.tobytes()]})

    cores = max(blocks.sparkSession.sparkContext.defaultParallelism, 1)
    parts = blocks.coalesce(cores).mapInArrow(run, "kind string, part binary").collect()
    return sum(np.frombuffer(p.part, p.kind) for p in parts)


def lower_end(multiply: Callable[[np.ndarray], np.ndarray], dims: int, rng: np.random.Generator) -> float:
    """An estimate of the least eigenvalue, from a short Lanczos run."""
    basis, images = [rng.normal(size=(dims, 1))], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(PROBES, dims)):
        images.append(multiply(basis[-1]))
        known = np.hstack(basis)
        rest = images[-1] - known @ (known.T @ images[-1])
        rest -= known @ (known.T @ rest)
        norm = np.linalg.norm(rest)
        if norm <= RESIDUAL * np.linalg.norm(images[-1]):
            break
        basis.append(rest / norm)
    known = np.hstack(basis[:len(images)])
    values, vectors = np.linalg.eigh(known.T @ np.hstack(images))
    return max(0.0, values[0] - norm * abs(vectors[-1, 0]))


def leading(multiply: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, turns: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their vectors of a symmetric matrix known by its products only."""
    rng = np.random.default_rng(0)
    block = np.linalg.qr(rng.normal(size=(dims, min(dims, wanted + SPARE))))[0]
    low, best = None, np.inf
    for _ in range(turns):
        image = multiply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        rest = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        # Rounding may keep residuals just above the limit; then they stop falling.
        if rest <= RESIDUAL * values[0] or (rest <= 100 * RESIDUAL * values[0] and rest > best / 2):
            return values[:wanted], block[:, :wanted]
        best = min(best, rest)
        low = lower_end(multiply, dims, rng) if low is None else low
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, RESIDUAL * values[0])
        before, now = block, (image - centre * block) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (multiply(now) - centre * now) / half - before
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {turns} turns")


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", steps: int = 256, components: int = 4) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    Entries are rounded down to whole ``steps``-ths. The components are fitted on each distinct vector
    once (``n`` of them) and applied to every row, so copies don't weigh more. Rows whose vector
    is null or has null or non-finite entries are left out; shorter vectors are filled up with
    zeros. Components without variance are left out, so equal vectors, or a single one,
    give no rows. ``deviation`` is exact, and null where it exceeds a long.
    """
    spark = vectors.sparkSession
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(entries.isNotNull() & usable).select(F.col(vec_id).cast("long").alias("vec_id"),
                                                              F.transform(entries, lambda c: F.floor(c * steps)).alias("x"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    dims = rows.agg(F.max(F.size("x"))).first()[0]
    if not dims:
        return spark.createDataFrame([], schema)
    blocks = stored(rows.select("x").distinct().mapInArrow(packed(dims), "kind string, rows binary"), "vectors")
    counted = total(blocks, dims, lambda x: np.append(x.sum(0, dtype=np.int64), len(x)))
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n
    variance = float(total(blocks, dims, lambda x: np.array([np.square(x - mean).sum()]))[0]) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x):
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()
        return total(blocks, dims, part).reshape(block.shape) / n

    if not variance:
        return spark.createDataFrame([], schema)
    values, directions = leading(multiply, dims, min(components, dims))
    kept = values > LEAST * variance
    values, directions = values[kept], directions[:, kept]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())

    def apply(batches):
        for part in pieces(batches, dims):
            x = matrix(part.column(1), dims)
            rough = np.square(n * x.astype(float) - sums).sum(1)
            exact = np.square(n * x - sums).sum(1)
            k, count = len(values), part.num_rows
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.repeat(np.arange(count), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                pa.array(np.full(count * k, n)), pa.array(np.repeat(exact, k), mask=np.repeat(rough >= 2.0 ** 63, k)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(values / variance, count)), pa.array(np.full(count * k, error))],
                [field.split()[0] for field in schema.split(", ")])

    return rows.mapInArrow(apply, schema)
