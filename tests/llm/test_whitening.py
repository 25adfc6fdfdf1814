"""Test whitening against NumPy's dense routines. All vectors except the sample data are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from seatwise.llm import eigen, whitening
from seatwise.llm.eigen import leading_eigenpairs, sturm_counts, tridiagonalize
from seatwise.llm.jobs import whitened_embeddings
from seatwise.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.llm.documents import CLASHING_COLUMNS, with_clashing_columns
from tests.support import assert_same_rows, make_dataframe

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues: list[float]) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    return rotation * eigenvalues @ rotation.T


def make_tridiagonal_matrix(
    diagonal: list[float], off_diagonal: list[float]
) -> np.ndarray:
    return np.diag(diagonal) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)


WILKINSON_DIAGONAL = [abs(i) for i in range(-10, 11)]
MATRICES = {
    "one_entry": np.array([[3.0]]),
    "two_by_two": np.array([[1.0, 2.0], [2.0, 1.0]]),
    "zero": np.zeros((4, 4)),
    "identity": np.eye(30),
    "diagonal": np.diag([2.0, 5.0, 2.0, 0.0, 5.0]),
    "spread_out": make_matrix_with_eigenvalues(list(range(64))),
    "repeated": make_matrix_with_eigenvalues([7.0] * 20 + [3.0] * 20),
    "clustered": make_matrix_with_eigenvalues(
        [1 + 1e-13 * i for i in range(12)] + [0.5] * 3
    ),
    "low_rank": make_matrix_with_eigenvalues([4.0, 1.0] + [0.0] * 60),
    "graded": make_matrix_with_eigenvalues([10.0**-i for i in range(20)]),
    "huge": make_matrix_with_eigenvalues([1e200, 3e199, 1e199]),
    "close_pairs": make_tridiagonal_matrix(WILKINSON_DIAGONAL, [1.0] * 20),
    "glued_close_pairs": make_tridiagonal_matrix(
        WILKINSON_DIAGONAL * 3, (([1.0] * 20 + [1e-12]) * 3)[:-1]
    ),
}


@pytest.mark.parametrize("count", [4, 100])
@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name, count):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-12 * np.abs(eigenvalues).max()
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:count], rel=0, abs=tolerance
    )
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, rel=0, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), rel=0, abs=1e-12
    )


def test_sturm_counts_match_number_of_eigenvalues_below_shift():
    diagonal, off_diagonal, _ = tridiagonalize(MATRICES["spread_out"])
    assert sturm_counts(diagonal, off_diagonal, np.arange(65) - 0.5).tolist() == list(
        range(65)
    )


@pytest.mark.parametrize("panel", [1, 2, 5, 38, 39])
def test_eigenpairs_are_independent_of_panel_width(monkeypatch, panel):
    monkeypatch.setattr(eigen, "REFLECTIONS_PER_PANEL", panel)
    # In the block-diagonal matrix, the last row of each block is already reduced and needs no Householder reflection.
    for matrix in (
        make_matrix_with_eigenvalues(list(range(40))),
        np.kron(
            np.diag([1.0, 0.0, 2.0, 3.0]), make_matrix_with_eigenvalues([*range(10)])
        ),
    ):
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 40)
        assert eigenvalues == pytest.approx(
            np.linalg.eigvalsh(matrix)[::-1], rel=0, abs=1e-12
        )
        assert eigenvectors * eigenvalues @ eigenvectors.T == pytest.approx(
            matrix, rel=0, abs=1e-12
        )


@pytest.mark.parametrize("dimension", [1, 31, 32, 63, 300])
def test_moments_with_full_or_partial_last_block(spark, dimension):
    vectors = np.random.default_rng(dimension).standard_normal((40, dimension))
    moments = compute_moments(
        make_dataframe(
            spark,
            enumerate([*vectors.tolist(), [1.0] * 2, [1.0] * 95]),
            EMBEDDINGS_SCHEMA,
        ).repartition(3)
    )
    centred = vectors - vectors.mean(axis=0)
    assert moments.n_vectors == 40 and moments.sums == pytest.approx(
        vectors.sum(axis=0)
    )
    assert np.abs(moments.covariance - centred.T @ centred / 40).max() < 1e-14


def test_small_partitions_are_coalesced_before_covariance_aggregation(
    spark, monkeypatch
):
    partition_counts = []
    original_aggregate = whitening._added_up

    def aggregate_spy(vectors, terms):
        partition_counts.append(
            vectors.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_aggregate(vectors, terms)

    monkeypatch.setattr(whitening, "_added_up", aggregate_spy)
    monkeypatch.setattr(whitening, "task_count", lambda _: 2)
    embeddings = spark.range(0, 640, numPartitions=40).selectExpr(
        "array(id % 2, id DIV 320) AS embedding"
    )
    assert compute_moments(embeddings).covariance == pytest.approx(
        np.eye(2) / 4
    ) and partition_counts == [40, 5]


def test_large_mean_does_not_reduce_precision(spark):
    vectors = (
        np.random.default_rng(1).standard_normal((300, 6))
        @ MATRICES["spread_out"][:6, :6]
        + 1e9
    )
    embeddings = make_dataframe(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    ).repartition(7)
    model = fit_whitening(embeddings)
    assert compute_moments(embeddings).covariance == pytest.approx(
        np.cov((vectors - 1e9).T, bias=True), rel=1e-10
    )
    whitened = np.array([row.whitened for row in whiten(embeddings, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-10)
    assert (
        identity_error(embeddings, model) < 1e-10
        and identity_error(embeddings.filter("vec_id < 20"), model) > 0.1
    )


def test_skips_invalid_vectors_and_zero_variance_components(spark):
    valid_vectors = [[-2.0, 5.0], [2.0, 5.0]] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e200, 0.0],
    ]
    embeddings = with_clashing_columns(
        make_dataframe(
            spark,
            [(None, vector) for vector in valid_vectors + invalid_vectors],
            EMBEDDINGS_SCHEMA,
        ),
        "whitened",
    )
    model = fit_whitening(embeddings)
    assert (
        model.n_vectors,
        *model.mean,
        *model.variances,
        *model.explained,
    ) == pytest.approx((4, 0, 5, 4, 1))
    actual = whiten(embeddings, model).collect()
    assert [row.whitened for row in actual] == [
        pytest.approx([sign]) for sign in (-1, 1, -1, 1)
    ] + [None] * 8
    assert {row[2:-1] for row in actual} == {CLASHING_COLUMNS}
    assert (
        fit_whitening(
            make_dataframe(spark, [(1, [0.1, 0.7])] * 3, EMBEDDINGS_SCHEMA)
        ).variances.size
        == 0
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[0.5, 0.5], [0.501, 0.5], None], []),
        (
            [[0.0, 1.0], [-0.001, 1.0], [0.003, 1.0], [None, 1.0], [math.nan, 1.0]],
            [
                (0, 1, 2, 1, 1.0, 1.0, 0.0),
                (1, 1, 2, 1, -1.0, 1.0, 0.0),
                (2, 1, 2, 1, 1.0, 1.0, 0.0),
            ],
        ),
        (
            [[0.0], [1e30]],
            [(0, 1, 2, None, -1.0, 1.0, 0.0), (1, 1, 2, None, 1.0, 1.0, 0.0)],
        ),
    ],
    ids=["empty", "one_point", "two_points", "overflowing"],
)
def test_job_matches_hand_computed_results(spark, tmp_path, vectors, expected):
    make_dataframe(spark, enumerate(vectors), EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(whitened_embeddings(spark, str(tmp_path)), expected)


def test_job_matches_dense_computation_on_sample_data(spark, sample_data):
    sample = (
        pq.read_table(f"{sample_data}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    quantized = np.floor(256 * np.array(sample["embedding"])).astype(int)
    unique_vectors = np.unique(quantized, axis=0)
    variances, components = (
        array[..., :-5:-1]
        for array in np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    )
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), range(4)]
    )
    whitened = (
        (quantized - unique_vectors.mean(axis=0)) @ components / np.sqrt(variances)
    ).tolist()
    deviations = (
        ((len(unique_vectors) * quantized - unique_vectors.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    explained_variance_ratios = (variances / unique_vectors.var(axis=0).sum()).tolist()
    expected = [
        (
            vec_id,
            axis + 1,
            len(unique_vectors),
            deviation,
            coordinates[axis],
            explained_variance_ratios[axis],
            0.0,
        )
        for vec_id, deviation, coordinates in zip(
            sample["vec_id"], deviations, whitened
        )
        for axis in range(4)
    ]
    assert_same_rows(whitened_embeddings(spark, sample_data), expected)
