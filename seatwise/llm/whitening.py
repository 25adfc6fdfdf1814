"""PCA whitening: centre embeddings and project them onto their leading components, scaled to unit variance.

Raw embeddings are concentrated in a few directions, which dominate every distance. Fitting takes two passes over all
vectors. The first computes the mean; in the second, each task computes the scatter matrix of its centred vectors, and
Spark sums these element-wise. Only the covariance is collected to the driver, where ``eigen`` finds its leading
components. These are broadcast, so whitening takes one pass without a shuffle.

A vector is *invalid* if it is null or empty, if it contains a null, a NaN or a magnitude above ``MAX_ABS_ENTRY``, or if
its length is not the most common one among otherwise valid vectors (ties go to the greatest length).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, floor, forall, transform, when

from seatwise.llm.eigen import leading_eigenpairs
from seatwise.operators.columns import named
from seatwise.workspace import task_count

# Sums of squares of larger entries could overflow.
MAX_ABS_ENTRY = 1e100
# A variance below this fraction of the largest, or a standard deviation below this fraction of the mean's norm, is
# treated as rounding noise.
NOISE_TOLERANCE = 1e-12
# Partial sums are shuffled in chunks of this many entries.
STRIP_ENTRIES = 32
# Each task emits half a covariance matrix regardless of input size, so target this many vectors per task and dimension.
TASK_VECTORS_PER_DIMENSION = 64


class Moments(NamedTuple):
    """The number of valid vectors, their ``sums`` per dimension, and their population ``covariance`` (divisor n)."""

    n_vectors: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm ``components`` as columns, by descending ``variances``. Model size depends only on the dimension."""

    n_vectors: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return self.sums / self.n_vectors

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    rows: DataFrame, n_components: int | None = None, *, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the leading ``n_components`` (all by default) to the valid vectors. Rows are not deduplicated.

    Zero-variance directions cannot be whitened and are dropped, so empty input or identical vectors yield no
    components. Components with equal variances get an arbitrary orthogonal basis. Other columns are ignored.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("Ask for at least one component")
    n_vectors, sums, covariance = compute_moments(rows, vector_col=vector_col)
    variances, components = leading_eigenpairs(covariance, n_components or len(sums))
    is_signal = variances > max(
        NOISE_TOLERANCE * variances.max(initial=0),
        (NOISE_TOLERANCE * np.linalg.norm(sums / n_vectors)) ** 2,
    )
    return WhiteningModel(
        n_vectors,
        sums,
        components[:, is_signal],
        variances[is_signal],
        float(np.trace(covariance)),
    )


def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    *,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add each vector's projection onto the model's components, in standard deviations, or null if it is invalid.

    Rows are projected independently, so duplicates get the same result. Other columns are preserved, and empty input
    yields empty output.
    """
    projection = rows.sparkSession.sparkContext.broadcast(
        (model.mean, model.components / np.sqrt(model.variances))
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, axes = projection.value
        is_valid, matrix = _select_valid_vectors(vectors, len(mean))
        offsets = np.append(0, np.cumsum(is_valid * axes.shape[1])).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, ((matrix - mean) @ axes).ravel(), mask=pa.array(~is_valid)
        )

    return rows.withColumn(output_col, project(named(vector_col).cast("array<double>")))


def identity_error(
    rows: DataFrame, model: WhiteningModel, *, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 without vectors.

    On the training vectors this measures rounding error. On new vectors it shows whether the model needs refitting.
    """
    whitened = whiten(rows.select(named(vector_col).alias("embedding")), model)
    covariance = compute_moments(whitened, vector_col="whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(rows: DataFrame, *, vector_col: str = "embedding") -> Moments:
    """Compute the count, sums and covariance. Vectors are centred first to avoid precision loss from a large mean."""
    vectors = rows.select(named(vector_col).cast("array<double>"))

    def compute_counts_and_sums(batch: pa.Array) -> Iterator[np.ndarray]:
        for length in pc.list_value_length(batch).drop_null().unique().to_pylist():
            _, matrix = _select_valid_vectors(batch, length)
            if len(matrix):
                yield np.append(len(matrix), matrix.sum(axis=0))

    totals = max(
        _added_up(vectors, compute_counts_and_sums),
        key=lambda stats: (stats[0], len(stats)),
        default=np.zeros(1),
    )
    n_vectors = int(totals[0])
    sums = totals[1:]
    dimension = len(totals) - 1

    def compute_scatter(batch: pa.Array) -> Iterator[np.ndarray]:
        centred = _select_valid_vectors(batch, dimension)[1] - sums / n_vectors
        yield (centred.T @ centred)[np.tri(dimension, dtype=bool)]

    lower = np.zeros((dimension, dimension))
    if n_vectors:
        n_tasks = max(
            task_count(rows.sparkSession),
            n_vectors // (TASK_VECTORS_PER_DIMENSION * dimension),
        )
        coalesced = vectors.coalesce(min(n_tasks, np.iinfo(np.int32).max))
        lower[np.tri(dimension, dtype=bool)] = (
            _added_up(coalesced, compute_scatter)[0] / n_vectors
        )
    return Moments(n_vectors, sums, lower + np.tril(lower, -1).T)


def quantize(vector: Column, steps: int) -> Column:
    """Quantize each entry to ``floor(entry * steps)``. Return null if any entry is null or non-finite."""
    entries = vector.cast("array<double>")
    is_finite = forall(entries, lambda entry: F.abs(entry) < float("inf"))
    return when(is_finite, transform(entries, lambda entry: floor(entry * steps)))


def _select_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask for the given dimension and a matrix with the valid vectors as rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dimension) & (
        dimension > 0
    )
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), dimension)
    )
    in_range = (np.abs(matrix) <= MAX_ABS_ENTRY).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = in_range
    return is_valid, matrix[in_range]


def _added_up(
    vectors: DataFrame, terms: Callable[[pa.Array], Iterator[np.ndarray]]
) -> list[np.ndarray]:
    """Sum the arrays yielded by ``terms``, grouped by length: first per partition, then across partitions by chunk."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for term in terms(batch.column(0)):
                sums[len(term)] = sums.get(len(term), 0) + term
        for length, values in sums.items():
            offsets = np.arange(0, length + STRIP_ENTRIES, STRIP_ENTRIES)
            entries = pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.pad(values, (0, offsets[-1] - length))
            )
            yield pa.record_batch(
                {
                    "length": np.full(len(entries), length),
                    "start": offsets[:-1],
                    "entries": entries,
                }
            )

    totals = expr(
        f"array({', '.join(f'sum(entries[{i}])' for i in range(STRIP_ENTRIES))})"
    )
    chunks = vectors.mapInArrow(
        sum_partition, "length long, start long, entries array<double>"
    ).groupBy("length", "start")
    summed = (
        chunks.agg(totals.alias("entries"))
        .toArrow()
        .sort_by([("length", "ascending"), ("start", "ascending")])
    )
    lengths, first_chunks = np.unique(summed["length"].to_numpy(), return_index=True)
    values = pc.list_flatten(summed["entries"]).to_numpy()
    return [
        values[start : start + length]
        for length, start in zip(lengths, first_chunks * STRIP_ENTRIES)
    ]
