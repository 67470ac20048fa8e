"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors, each step takes one right vector ``v`` and makes one pass
over the data that gives both ``p = X v`` and ``X' p``. Orthogonalised against all left
vectors before, ``p`` becomes the next left vector ``u``; ``X' u``, orthogonalised against
all right vectors, the next ``v``. The singular values of the small bidiagonal matrix of
the coefficients are those of X.

Left vectors are as long as the table. They are never stored: each is ``X t`` for a short
vector ``t``, so a pass recomputes every row's share of them from that row alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps, read_documents

SCALE = 256  # fixed-point units in 1.0
BLOCK_BYTES = 4 << 20  # of vectors in one row of the fit table
ZERO = 1e-7  # of the largest coefficient: what rounding can leave of nothing, as the root of a difference
LONG = 2**63


def _fixed(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, dimensions)


def _as_bytes(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _fixed(batch["embedding"], dimensions)
            yield pa.record_batch([pa.array([row.tobytes() for row in rows], pa.binary())], ["x"])

    return run


def _blocks(dimensions: int):
    """Vectors side by side in few large rows, which a pass reads faster."""
    most = max(1, BLOCK_BYTES // (8 * dimensions))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            held += batch["x"].to_pylist()
            while len(held) >= most:
                yield pa.record_batch([pa.array([b"".join(held[:most])], pa.binary())], ["x"])
                held = held[most:]
        if held:
            yield pa.record_batch([pa.array([b"".join(held)], pa.binary())], ["x"])

    return run


def _summed(blocks: DataFrame, dimensions: int, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of the numbers that ``of`` makes of one block's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch["x"]:
                part = of(np.frombuffer(x.as_py(), np.int64).reshape(-1, dimensions))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["place", "part"])

    parts = blocks.mapInArrow(run, f"place int, part {kind}")
    exact = F.sum(F.col("part").cast("decimal(20,0)")) if kind == "long" else F.sum("part")
    rows = parts.groupBy("place").agg(exact.alias("total")).collect()  # a few numbers for each dimension
    return np.array([row.total if kind == "double" else int(row.total) for row in sorted(rows)], None if kind == "double" else object)


@dataclass(frozen=True)
class Whitening:
    """What turns a fixed-point vector ``x`` into its whitened one."""

    n: int  # vectors fitted
    sums: list[int]  # per dimension
    components: np.ndarray  # a column each, by falling variance
    variances: np.ndarray
    trace: float
    identity_error: float  # how far the whitened covariance is from the identity

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components / np.sqrt(self.variances)


def _other_than(known: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A unit vector at right angles to the columns of ``known``."""
    w = random.standard_normal(len(known))
    for _ in range(3):
        w -= known @ (known.T @ w)
    return w / np.linalg.norm(w)


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], d: int) -> tuple[np.ndarray, np.ndarray]:
    """The right vectors (columns) and the bidiagonal matrix of a matrix X of ``d`` columns.

    ``product(M)`` gives ``X' p`` and ``(X M)' p`` with ``p`` the first column of ``X M``."""
    random = np.random.default_rng(7)
    v, left, crossed = _other_than(np.zeros((d, 0)), random), np.zeros((d, 0)), np.zeros((d, 0))
    right, bidiagonal, largest, before = np.zeros((d, 0)), np.zeros((d, d)), 0.0, 0.0
    for j in range(d):
        right = np.column_stack([right, v])
        xp, inner = product(np.column_stack([v, left]))
        shares = inner[1:]  # of the earlier left vectors in p
        alpha = np.sqrt(max(inner[0] - shares @ shares, 0.0))
        largest = max(largest, alpha, np.sqrt(max(inner[0], 0.0)))
        bidiagonal[j, j] = alpha
        if j:
            bidiagonal[j - 1, j] = before
        if j == d - 1:
            break
        beta, w = 0.0, None
        if alpha > ZERO * largest:
            xu = (xp - crossed @ shares) / alpha
            left = np.column_stack([left, (v - left @ shares) / alpha])
            crossed = np.column_stack([crossed, xu])
            w = xu - alpha * v
            for _ in range(2):
                w -= right @ (right.T @ w)
            beta = np.linalg.norm(w)
        # Nothing new in this direction: go on in another, as equal variances need.
        before = beta if beta > ZERO * largest else 0.0
        v = w / beta if before else _other_than(right, random)
    return right, bidiagonal


def fit_whitening(blocks: DataFrame, dimensions: int, components: int) -> Whitening | None:
    """Fit on the vectors in ``blocks (x)``; None if there are none."""
    exact = _summed(blocks, dimensions, "long", lambda x: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if not len(exact):
        return None
    n, sums, squares = int(exact[0]), [int(s) for s in exact[1 : dimensions + 1]], exact[dimensions + 1 :]
    trace = sum(n * int(q) - s * s for q, s in zip(squares, sums)) / n**2
    mean = np.array([s / n for s in sums])

    def product(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def of(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            both = centred @ m
            return np.concatenate([centred.T @ both[:, 0], both.T @ both[:, 0]])

        total = _summed(blocks, dimensions, "double", of)
        return total[:dimensions], total[dimensions:]

    right, bidiagonal = bidiagonalise(product, dimensions)
    _, deviations, turned = np.linalg.svd(bidiagonal)
    some = min(components, int((deviations > ZERO * max(deviations[0], 1)).sum()))
    axes, variances = (right @ turned.T)[:, :some], deviations[:some] ** 2 / n
    fitted = Whitening(n, sums, axes, variances, trace, 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        w = fitted.apply(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    error = 0.0
    if some:
        total = _summed(blocks, dimensions, "double", moments) / n
        centre = total[:some]
        error = float(np.abs(total[some:].reshape(some, some) - np.outer(centre, centre) - np.eye(some)).max())
    return Whitening(n, sums, axes, variances, trace, error)


def _project(fitted: Whitening, dimensions: int):
    some = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = fitted.n, np.array(fitted.sums, object)
        for batch in batches:
            x = _fixed(batch["embedding"], dimensions)
            wide = x.astype(object)  # whole numbers of any size
            deviation = n * n * (wide * wide).sum(1) - 2 * n * (wide @ sums) + (sums @ sums)
            deviation = [int(v) if v < LONG else None for v in deviation]
            each = np.repeat(np.arange(len(x)), some)
            yield pa.record_batch(
                [
                    batch["vec_id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, some + 1), len(x)), pa.int32()),
                    pa.array(np.full(len(each), n), pa.int64()),
                    pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array(fitted.apply(x).ravel()),
                    pa.array(np.tile(fitted.variances / fitted.trace, len(x))),
                    pa.array(np.full(len(each), fitted.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project ``vectors (vec_id, embedding)`` on their main components, each scaled to
    variance 1.

    Entries are taken in fixed point (``floor(256 c)``), so that sums are exact. The
    components are fitted on every distinct vector once, copies don't weigh more. Returns
    per vector and component: ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation`` (exact squared distance of ``n x`` from the sum
    of all; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (measured over the whole table).

    Vectors that are null or empty or hold a null, NaN or infinite entry are left out, as are
    those of another length than most (on a tie, than the shortest). Directions without
    variance have no component, so a table whose vectors are all equal gives no rows. Rows
    that repeat a vec_id, or have none, are projected one by one; other columns are ignored."""
    steps = Steps(vectors.sparkSession, "whitening")
    whole = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    clean = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & F.forall("embedding", whole))
    sizes = clean.groupBy(F.size("embedding").alias("d")).count().where("d > 0")
    most = sizes.orderBy(F.desc("count"), "d").first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    clean = clean.where(F.size("embedding") == most.d).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    distinct = clean.mapInArrow(_as_bytes(most.d), "x binary").distinct()
    blocks = steps.write(distinct.mapInArrow(_blocks(most.d), "x binary"), "fit")
    fitted = fit_whitening(blocks, most.d, components)
    steps.drop("fit")
    return clean.mapInArrow(_project(fitted, most.d), schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four main components of the table."""
    return whiten(read_documents(spark, data_dir, "embeddings"))
