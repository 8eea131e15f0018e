"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on a grid first, which makes their sums exact and the same on
every cluster, and each distinct grid vector counts once in the fit.  Every task
reduces its centred rows to a triangular matrix by QR in blocks, and these are
reduced again in groups until one is left.  That matrix is as small as the
dimension; its singular values and vectors give the whitening directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bidiagonal import right_singular_vectors
from stratus.llm.partial_sums import summed_arrays
from stratus.session import cut_lineage
from stratus.sources.tables import read_table

GRID = 64  # steps of the grid per unit
COMPONENTS = 16
# Entries beyond this many steps are held there; real embeddings are far below.
FURTHEST = 1 << 40
# Rows turned into floating point at a time, and matrices reduced in one task.
BLOCK_ROWS = 4096
FAN_IN = 16

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


@dataclass
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with per-dimension ``sums``.

    ``directions`` has one column per component, already divided by the
    component's deviation; ``explained`` is each one's share of the variance and
    ``identity_error`` how far the whitened vectors' covariance is from identity.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sums) ** 2`` for every row; None beyond 64 bits."""
        rough = ((self.centred(x) * self.n) ** 2).sum(axis=1)
        small = rough < 2.0 ** 61
        whole, rest = np.divmod(self.sums, self.n)
        out: list[int | None] = [None] * len(x)
        for i, value in zip(np.flatnonzero(small).tolist(),
                            ((self.n * (x[small] - whole) - rest) ** 2).sum(axis=1).tolist()):
            out[i] = value
        for i in np.flatnonzero(~small & (rough < 2.0 ** 64)).tolist():
            exact = sum((self.n * a - b) ** 2 for a, b in zip(x[i].tolist(), self.sums.tolist()))
            out[i] = exact if exact < 1 << 63 else None
        return out


def grid_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid vectors of a list column, for each length of vector.

    Vectors that are null or hold null or non-finite entries are left out.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.asarray(column.value_lengths().fill_null(-1))
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        sound = np.isfinite(values).all(axis=1)  # nulls have become NaN
        yield rows[sound], np.clip(np.floor(values[sound] * GRID), -FURTHEST, FURTHEST).astype(np.int64)


def _packed(x: np.ndarray) -> list[bytes]:
    """Vectors as bytes, equal only for equal vectors; two bytes an entry where they suffice."""
    short = (np.abs(x) < 1 << 15).all(axis=1)
    return [b"2" + row.astype("<i2").tobytes() if is_short else b"8" + row.astype("<i8").tobytes()
            for row, is_short in zip(x, short)]


def _size(key: bytes) -> int:
    return (len(key) - 1) // int(key[:1])


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        keys = [key for key in batch.column(0).to_pylist() if _size(key) == size]
        for at in range(0, len(keys), BLOCK_ROWS):
            yield np.array([np.frombuffer(key, f"<i{key[:1].decode()}", offset=1) for key in keys[at:at + BLOCK_ROWS]],
                           np.int64)


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [key for _, x in grid_vectors(batch.column(0)) for key in _packed(x)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], names=["key"])

    return cut_lineage(vectors.select("embedding").mapInArrow(pack, "key binary").distinct())


def _sums(distinct: DataFrame, size: int) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)  # the last place counts the vectors
        for x in _blocks(batches, size):
            total += np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_pylist([{"sums": total.tolist()}])

    total = summed_arrays(distinct.mapInArrow(add, "sums array<long>"), "sums", size + 1)
    return int(total[-1]), total[:-1]


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _reduced(distinct: DataFrame, fit: Whitening) -> np.ndarray:
    """The triangular factor of all centred rows."""
    size = len(fit.sums)

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for x in _blocks(batches, size):
            r = _triangle(np.vstack([r, fit.centred(x)]))
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "r": pa.array([r.tobytes()], pa.binary())})

    def together(group: pa.Table) -> pa.Table:
        stack = np.concatenate([np.frombuffer(r) for r in group["r"].to_pylist()]).reshape(-1, size)
        r = _triangle(stack) if len(stack) else stack
        return pa.table({"part": pa.array([group["part"][0].as_py() // FAN_IN], pa.int64()),
                         "r": pa.array([r.tobytes()], pa.binary())})

    parts, left = distinct.mapInArrow(by_task, "part long, r binary"), distinct.rdd.getNumPartitions()
    while left > FAN_IN:
        parts = parts.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(together, "part long, r binary")
        left = -(-left // FAN_IN)
    stack = np.concatenate([np.frombuffer(row.r) for row in parts.orderBy("part").collect()]).reshape(-1, size)
    return _triangle(np.vstack([stack, np.zeros((size, size))]))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to the distinct grid vectors of ``embedding``; None if there are none.

    Where vectors differ in length, the longest ones are fitted: a shorter one
    lacks entries.  Components without variance are left out.
    """
    distinct = _distinct_vectors(vectors)
    width = F.when(F.substring("key", 1, 1) == F.encode(F.lit("2"), "utf-8"), 2).otherwise(8)
    size = distinct.agg(F.max(F.expr("octet_length(key) - 1") / width).cast("int")).first()[0]
    if size is None:
        return None
    n, sums = _sums(distinct, size)
    fit = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0))
    values, directions = right_singular_vectors(_reduced(distinct, fit), components)
    count = directions.shape[1]
    fit.directions = directions / np.sqrt(values[:count] / n)
    fit.explained = values[:count] / values.sum() if count else values[:0]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for x in _blocks(batches, size):
            whitened = fit.centred(x) @ fit.directions
            total += whitened.T @ whitened
        yield pa.RecordBatch.from_pylist([{"sums": total.ravel().tolist()}])

    if count:
        total = summed_arrays(distinct.mapInArrow(products, "sums array<double>"), "sums", count ** 2)
        covariance = total.reshape(count, count) / n
        fit.identity_error = float(np.abs(covariance - np.eye(count)).max())
    return fit


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, with the whitened value.

    Reads ``vec_id`` and ``embedding``.  Vectors that are null, hold null or
    non-finite entries, or are shorter than others have no rows; nor have
    components without variance, so a table of equal vectors gives no rows.
    Repeated rows are all returned and count once in the fit.  ``deviation``
    is null where it exceeds 64 bits.
    """
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.explained):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    count = len(fit.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in grid_vectors(batch.column(1)):
                for at in range(0, len(rows) if x.shape[1] == len(fit.sums) else 0, BLOCK_ROWS):
                    block = x[at:at + BLOCK_ROWS]
                    each = pa.array(np.repeat(np.arange(len(block)), count))
                    ids = batch.column(0).take(pa.array(rows[at:at + BLOCK_ROWS]))
                    yield pa.RecordBatch.from_arrays([
                        ids.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                        pa.array(np.full(len(each), fit.n)), pa.array(fit.deviations(block), pa.int64()).take(each),
                        pa.array((fit.centred(block) @ fit.directions).ravel()), pa.array(np.tile(fit.explained, len(block))),
                        pa.array(np.full(len(each), fit.identity_error))],
                        names=[field.split()[0] for field in WHITENED.split(", ")])

    return vectors.selectExpr("cast(vec_id as long) vec_id", "embedding").mapInArrow(project, WHITENED)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened."""
    return whiten(read_table(spark, data_dir, "embeddings"))
