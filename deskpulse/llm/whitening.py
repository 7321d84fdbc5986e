"""Principal directions of quantised embeddings, and the embeddings scaled to unit spread along them.

Golub-Kahan-Lanczos bidiagonalisation: the centred rows X are only ever multiplied with one
vector at a time, Xv and X'u, in one distributed pass. Both sequences of vectors are kept orthogonal
to all before. The small bidiagonal matrix that results has the singular values of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.blocks import saved

#: Bytes of vectors that a task multiplies at once.
BLOCK_BYTES = 64 << 20
_SUM = pa.schema([("at", pa.int32()), ("value", pa.float64())])


@dataclass
class Whitening:
    """``directions`` are unit columns, ``deviations`` the spread along them, both by falling spread."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Exact differences from the mean, rounded once."""
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / self.deviations


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part`` over blocks of rows: an array of ``size`` numbers."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], schema=_SUM)

    out = np.zeros(size)
    for row in vectors.select("embedding").mapInArrow(parts, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[row["at"]] = row["value"]
    return out


def _without(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``x`` less its shares in the orthonormal columns of ``basis``, removed twice for full precision."""
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, found: np.ndarray,
                  seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors and singular values of the rows, orthogonal to the columns ``found``.

    ``product(v)`` returns X'Xv and, as its last number, the square of the length of Xv. A left vector
    u is a combination of the Xv so far, so X'u and its products with earlier left vectors
    follow from what is already here, and no vector as long as the table is stored.

    Ends when all directions are used up, or when ``wanted`` triplets are exact and the rest
    would take more passes than a second search.
    """
    rng = np.random.default_rng(seed)
    right, left = np.zeros((width, 0)), np.zeros((width, 0))  # v, and X'u for each u
    b = np.zeros((0, 0))
    room = width - found.shape[1]
    v, beta = None, 0.0
    while right.shape[1] < room:
        if v is None:
            v, beta = _without(rng.standard_normal(width), np.hstack([found, right])), 0.0
            v /= np.linalg.norm(v)
        *xxv, square = product(v)
        shares = left.T @ v
        alpha = np.sqrt(max(0.0, square - shares @ shares))
        k = right.shape[1]
        b = np.pad(b, ((0, 1), (0, 1)))
        b[:k, k], b[k, k] = shares, alpha
        scale = np.linalg.norm(b, 2)
        right = np.column_stack([right, v])
        if alpha <= 1e-13 * scale or scale == 0:
            b[k, k] = 0.0
            left, v = np.column_stack([left, np.zeros(width)]), None
            continue
        left = np.column_stack([left, (np.array(xxv) - left @ shares) / alpha])
        rest = _without(left[:, -1], np.hstack([found, right]))
        beta = np.linalg.norm(rest)
        v = rest / beta if beta > 1e-13 * scale else None
        if k + 1 >= wanted and room - k - 1 > 2 * wanted:
            open_ends = np.abs(np.linalg.svd(b)[0][-1, :wanted]) * beta
            if v is None or open_ends.max() <= 1e-13 * scale:
                break
    _, values, turned = np.linalg.svd(b)
    return right @ turned.T, values


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Directions of the greatest spread of ``embedding``, whole numbers without nulls, all of one width.

    Directions without any spread are left out, so there can be fewer than ``components``.
    """
    width = vectors.select(F.size("embedding").alias("width")).first()
    n = vectors.count()
    if not width or not width[0]:
        return Whitening(n, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    width = width[0]
    sums = np.zeros(width, dtype=np.int64)
    at = vectors.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    for row in at.collect():
        sums[row["at"]] = row["x"]
    model = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    centred = model.centred
    model.variance = _summed(vectors, lambda x: np.array([(centred(x)**2).sum()]), 1)[0] / n

    def product(v: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            y = x @ v
            return np.append(x.T @ y, y @ y)

        return _summed(vectors, part, width + 1)

    found, values = bidiagonalise(product, width, components, np.zeros((width, 0)), 0)
    searches = 1
    while found.shape[1] < width:
        # One start meets only one of several directions of equal spread. A new one shows the others.
        found, values = found[:, :components], values[:components]
        more, their = bidiagonalise(product, width, 1, found, searches)
        if their[0] <= values[-1] * (1 + 1e-12):
            break
        order = np.argsort(-np.append(values, their[0]), kind="stable")
        found, values, searches = np.column_stack([found, more[:, 0]])[:, order], np.append(values, their[0])[order], searches + 1
    spread = values[:components] > 1e-10 * max(values[0], 1e-300)
    model.directions, model.deviations = found[:, :components][:, spread], values[:components][spread] / np.sqrt(n)
    return model


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Embeddings along their ``components`` main directions, scaled to unit deviation.

    Takes ``vec_id`` and ``embedding``, an array of whole numbers. Returns a row per vector
    and ``component`` (from 1, by falling spread): ``vec_id``, ``n`` vectors in all, ``deviation``
    (the sum over the entries x of (n x - sum of x)^2, exact), ``whitened``, ``explained`` (the
    component's share of all variance), and ``identity_error``, the largest entry by which the
    covariance of ``whitened`` misses the identity.

    Vectors that are null, empty or hold nulls are left out, as are those of another width than
    most have. Components without spread are absent, so one vector alone, or equal
    ones, give no rows. Rows that repeat a ``vec_id`` or have none count by themselves; other
    columns are ignored.
    """
    whole = vectors.select("vec_id", F.col("embedding").cast("array<bigint>").alias("embedding")).filter(
        F.forall("embedding", lambda x: x.isNotNull()) & (F.size("embedding") > 0))
    widths = whole.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = (widths["width"], widths["count"]) if widths else (0, 0)
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, n * width * 8 // BLOCK_BYTES)
    rows = saved(whole.filter(F.size("embedding") == width).repartition(tasks))
    model = fit_whitening(rows, components)
    found = len(model.deviations)

    def covariance(x: np.ndarray) -> np.ndarray:
        z = model.project(x)
        return (z.T @ z).ravel()

    error = float(np.abs(_summed(rows, covariance, found**2) / n - np.eye(found).ravel()).max()) if found else 0.0
    explained = model.deviations**2 / model.variance if found else np.zeros(0)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows if found else 0, 1000):
                batch = whole_batch.slice(start, 1000)
                x = _matrix(batch)
                apart = n * x - model.sums
                # Python's whole numbers where squares could pass 64 bits.
                if float(np.abs(apart).max())**2 * width >= 2.0**62:
                    apart = apart.astype(object)
                squares = [int(s) for s in (apart**2).sum(axis=1)]
                each = np.repeat(np.arange(len(x)), found)
                columns = [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                           pa.array(squares, pa.decimal128(38, 0)).take(pa.array(each)), pa.array(model.project(x).ravel()),
                           pa.array(np.tile(explained, len(x)))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(scaled, f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
