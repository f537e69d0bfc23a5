"""Whitens vectors: projects them on the directions of largest variance, each scaled to variance 1.

The directions are found without ever forming a covariance matrix of the data first:

1. Each task keeps the spectrum (eigenvalues and eigenvectors) of the vectors it has read. A new
   vector, centred on their mean, changes it by a matrix of rank one; the new eigenvalues are the
   roots of a secular equation between the old ones.
2. Spectra of tasks are joined in groups of a few, each eigenvector of one being such a change to
   the other, until one is left.
3. A last pass over the data projects it on these directions and corrects them by the small
   matrix of what they still have in common (a Rayleigh-Ritz step), which removes the rounding
   errors of many updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from eventweave.llm.words import stored
from eventweave.session import table_path

COMPONENTS = 16
# Entries become whole numbers: so many steps in a unit, raised by RAISE.
STEPS = 64
RAISE = 1_000_000
# Larger entries do not fit the whole numbers.
LARGEST = 1e15
# Spectra joined by one task at a time.
JOINED_AT_ONCE = 8
# Values closer than this share of the largest count as equal, and so small a change as none.
_ALIKE = 1e-14
# Roots are exact enough once a step moves them by no more than this share of their distance.
_CLOSE = 1e-6
_MOST_STEPS = 60
_SPECTRUM = "part int, count bigint, mean array<double>, values array<double>, vectors array<double>"


def _gather_equal(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, tolerance: float) -> None:
    """Turns the eigenvectors of equal values so that the change touches only the last of them."""
    borders = np.flatnonzero(np.diff(values) > tolerance) + 1
    starts, ends = np.append(0, borders), np.append(borders, len(values))
    several = ends - starts > 1
    for start, end in zip(starts[several].tolist(), ends[several].tolist()):
        length = np.linalg.norm(change[start:end])
        if length > 0:
            mirror = change[start:end].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
            change[start : end - 1], change[end - 1] = 0, -np.copysign(length, change[end - 1])
            values[start:end] = values[end - 1]


def _smaller_root(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The root of c x² - a x + b between the two poles of a secular equation."""
    spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
    return np.where(a > 0, 2 * b / (a + spread), (a - spread) / (2 * c))


def secular_roots(values: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Differences ``values[row] - root[column]`` for the roots of 1 + sum(change² / (values - root)).

    Each root lies between a value and the next. It is held as its distance from the nearer one,
    so that small differences keep their digits. Each step fits a curve with both values as poles
    and takes its root, or halves the range where that falls outside.
    """
    squares = (change**2)[:, None]
    gaps = np.append(np.diff(values), squares.sum())
    inner = np.arange(len(values)) < len(values) - 1
    apart = values[:, None] - values
    shares = squares / (apart - gaps / 2)
    height = 1 + shares.sum(0)
    right = (height < 0) & inner
    below, above = np.where(right, -gaps, 0), np.where(right, 0, gaps)
    apart += below
    low, high = np.where(right, -gaps / 2, 0), np.where(right | ~inner, above, gaps / 2)
    # The first guess takes all but the two nearest terms as they are in the middle.
    own, next_own = squares[:, 0], np.append(squares[1:, 0], 0)
    rest = height + (own - next_own) / (gaps / 2)
    root = _smaller_root(rest * (below + above) + own + next_own, rest * below * above + own * above + next_own * below, rest)
    root = np.where((root >= low) & (root <= high), root, (low + high) / 2)
    for _ in range(_MOST_STEPS):
        shares = squares / (apart - root)
        height = 1 + shares.sum(0)
        low, high = np.where(height > 0, low, root), np.where(height > 0, root, high)
        rise = (shares / (apart - root)).sum(0)
        down, up = below - root, above - root
        # The nearer value keeps its own term; the other pole's weight follows from the slope.
        c = np.where(right, height - down * rise - gaps * next_own / up**2, height - up * rise + gaps * own / down**2)
        a = (down + up) * height - down * up * rise
        b = down * up * height
        step = _smaller_root(a, b, c)
        settled = np.abs(step) <= _CLOSE * np.abs(root)
        root = np.where(settled | (root + step > low) & (root + step < high), root + step, (low + high) / 2)
        if settled.all():
            break
    return apart - root


def changed_spectrum(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a matrix, given by its own in rising order, after the outer product of ``added`` with itself joins it."""
    values, vectors, change = values.copy(), vectors.copy(), added @ vectors
    scale = max(values[-1], change @ change)
    if not scale:
        return values, vectors
    _gather_equal(values, vectors, change, _ALIKE * scale)
    # The rest keeps its eigenvectors: the change does not reach it.
    moved = np.flatnonzero(change**2 > _ALIKE**2 * scale)
    if len(moved):
        old = values[moved]
        with np.errstate(divide="ignore", invalid="ignore"):
            apart = secular_roots(old, change[moved])
        # The change for which the roots found are exact; with it the eigenvectors stay at right angles.
        between = old[:, None] - old
        np.fill_diagonal(between, -1)
        exact = np.sqrt(np.abs(np.prod(apart / between, axis=1)))
        turned = np.copysign(exact, change[moved])[:, None] / apart
        turned /= np.linalg.norm(turned, axis=0)
        values[moved] = old - np.diagonal(apart)
        vectors[:, moved] = vectors[:, moved] @ turned
        if len(moved) == len(values):
            return values, vectors
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of vectors, the scatter as eigenvalues and eigenvectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def change(self, added: np.ndarray) -> None:
        self.values, self.vectors = changed_spectrum(self.values, self.vectors, added)

    def add(self, vector: np.ndarray) -> None:
        offset = vector - self.mean
        self.count += 1
        self.mean = self.mean + offset / self.count
        if self.count > 1:
            self.change(offset * np.sqrt(1 - 1 / self.count))

    def join(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.change(np.sqrt(value) * vector)
        total = self.count + other.count
        offset = other.mean - self.mean
        self.change(offset * np.sqrt(self.count / total * other.count))
        self.mean = self.mean + offset * (other.count / total)
        self.count = total

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "count": [self.count], "mean": [self.mean], "values": [self.values], "vectors": [self.vectors.ravel()]})

    @classmethod
    def of(cls, row) -> Spectrum:
        size = len(row["mean"])
        return cls(int(row["count"]), np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def spectrum(steps: DataFrame, centre: np.ndarray) -> Spectrum:
    """The spectrum of all vectors in ``steps``, taken from ``centre``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(len(centre))
        for batch in batches:
            for vector in (_matrix(batch, len(centre)) - centre).astype(float):
                found.add(vector)
        if found.count:
            yield pa.RecordBatch.from_pandas(found.row(TaskContext.get().partitionId()).astype({"part": "int32"}))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.of(row) for _, row in rows.sort_values("part").iterrows())
        for other in others:
            first.join(other)
        return first.row(int(rows["part"].min()) // JOINED_AT_ONCE)

    found = stored(steps.mapInArrow(read, _SPECTRUM), "spectra")
    while found.agg(F.max("part")).first()[0] > 0:
        found = stored(found.groupBy(F.expr(f"part div {JOINED_AT_ONCE}")).applyInPandas(join, _SPECTRUM), "spectra")
    return Spectrum.of(found.first().asDict())


def shared_variance(steps: DataFrame, count: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of all vectors' projections on ``directions`` (columns); tasks send one matrix each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            projected = (count * _matrix(batch, len(sums)) - sums) / count @ directions
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    cells = steps.mapInArrow(read, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)]).reshape((directions.shape[1],) * 2) / count


def in_steps(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector in whole steps; vectors that are NULL, empty or hold NULL, non-finite or huge entries are left out.

    So are vectors of another length than most have.
    """
    usable = F.forall("embedding", lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False)) & ~F.isnan(entry))
    rows = embeddings.where((F.size("embedding") > 0) & usable)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    steps = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * STEPS) + RAISE)
    return rows.where(F.size("embedding") == (lengths[0] if lengths else 0)).select("vec_id", steps.alias("steps"))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Mean and variance are those of the distinct vectors, ``n`` in number, in whole steps (see :func:`in_steps`).
    Components are numbered from 1 by falling variance. ``deviation`` is the squared distance from the
    mean times n², exact, or NULL where 64 bits cannot hold it. ``explained`` is the component's share of all
    variance, ``identity_error`` how far the whitened distinct vectors are from uncorrelated variance 1. A
    component without variance, as when all vectors are equal, has NULL in these two and in ``whitened``.
    Rows that repeat an id each get their result; other columns are ignored, and an empty table gives an empty result.
    """
    schema = StructType([
        embeddings.schema["vec_id"], StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", LongType()),
        StructField("whitened", DoubleType()), StructField("explained", DoubleType()), StructField("identity_error", DoubleType()),
    ])
    rows = in_steps(embeddings)
    distinct = stored(rows.select("steps").distinct(), "distinct_vectors")
    places = distinct.select(F.posexplode("steps").alias("place", "step")).groupBy("place").agg(F.count("*"), F.sum("step")).collect()
    if not places:
        return embeddings.sparkSession.createDataFrame([], schema)
    count, sums = places[0][1], np.array([total for _, _, total in sorted(places)], np.int64)

    rough = spectrum(distinct, sums // count).vectors
    values, turned = np.linalg.eigh(shared_variance(distinct, count, sums, rough))
    order = np.argsort(-values)[:components]
    variance, directions = values[order], (rough @ turned)[:, order]
    varied = variance > 1e-12 * max(values.max(), 0)
    scaled = directions[:, varied] / np.sqrt(variance[varied])
    error = np.abs(shared_variance(distinct, count, sums, scaled) - np.eye(varied.sum())).max() if varied.any() else None
    explained = [float(value / values.sum()) if has else None for value, has in zip(variance, varied)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(order)
        for batch in batches:
            offsets = count * _matrix(batch, len(sums)) - sums
            whitened = np.full((len(offsets), size), np.nan)
            whitened[:, varied] = offsets / count @ scaled
            fits = (offsets.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            every = np.repeat(np.arange(len(offsets)), size)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(every)),
                pa.array(np.tile(np.arange(1, size + 1), len(offsets)), pa.int32()),
                pa.array(np.full(len(every), count), pa.int64()),
                pa.array((offsets**2).sum(1)[every], mask=~fits[every]),
                pa.array(whitened.ravel(), from_pandas=True),
                pa.array(explained * len(offsets), pa.float64()),
                pa.array([error if has else None for has in varied] * len(offsets), pa.float64()),
            ], schema.names)

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 strongest components, each scaled to variance 1."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
