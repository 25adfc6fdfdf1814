"""Compute the leading eigenpairs of a symmetric matrix, such as a covariance matrix (Golub and Van Loan, chapter 8).

The matrix is reduced to tridiagonal form once. Each eigenvalue then takes one linear pass per bit of precision, and
each eigenvector a few linear passes, so only the requested pairs are computed.
"""

import numpy as np

EPSILON = np.finfo(float).eps
BISECTION_ITERATIONS = 64
INVERSE_ITERATIONS = 4
# Eigenvectors need explicit reorthogonalization when their eigenvalues are closer than this fraction of the norm.
CLUSTER_GAP = 1e-3
REFLECTIONS_PER_PANEL = 32


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` eigenvalues, largest first, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not (k and scale):
        return np.zeros(k), np.eye(len(matrix), k)
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / scale)
    norm = (
        np.abs(diagonal)
        + np.abs(np.append(off_diagonal, 0))
        + np.abs(np.append(0, off_diagonal))
    ).max()
    eigenvalues = _bisect_eigenvalues(diagonal, off_diagonal, k, norm)
    vectors = _inverse_iteration(diagonal, off_diagonal, eigenvalues, norm)
    for reflector in reversed(reflectors):
        rows = vectors[-len(reflector) :]
        rows -= 2 * np.outer(reflector, reflector @ rows)
    return eigenvalues * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(k)]
    )


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a symmetric matrix to tridiagonal form; return the diagonal, off-diagonal and unit Householder vectors."""
    work, reflectors = matrix.astype(float), []
    for start in range(0, len(work) - 2, REFLECTIONS_PER_PANEL):
        reflectors += _reduce_panel(work[start:, start:])
    return np.diag(work), np.diag(work, 1), reflectors


def _reduce_panel(work: np.ndarray) -> list[np.ndarray]:
    """Reduce the leading panel in place and return its Householder vectors (Dongarra, Sorensen and Hammarling, 1989).

    Each reflection is a symmetric rank-2 update built from a Householder vector ``v`` and an auxiliary vector ``w``.
    Updates are deferred and applied together, so the trailing submatrix is rewritten once per panel instead of per row.
    """
    width = min(REFLECTIONS_PER_PANEL, len(work) - 2)
    reflectors = []
    updates = np.zeros((2, width, len(work)))
    for i in range(width):
        v_block, w_block = updates[:, :i, i:]
        work[i, i:] -= v_block[:, 0] @ w_block + w_block[:, 0] @ v_block
        row = work[i, i + 1 :]
        trailing = work[i + 1 :, i + 1 :]
        if not row[1:].any():
            continue
        reflector = row / np.abs(row).max()
        reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector /= np.linalg.norm(reflector)
        v_block, w_block = updates[:, :i, i + 1 :]
        product = (
            trailing @ reflector
            - (v_block @ reflector) @ w_block
            - (w_block @ reflector) @ v_block
        )
        updates[:, i, i + 1 :] = reflector, 2 * (
            product - (reflector @ product) * reflector
        )
        row -= 2 * (reflector @ row) * reflector
        reflectors.append(reflector)
    work[width:, width:] -= np.vstack(updates[:, :, width:]).T @ np.vstack(
        updates[::-1, :, width:]
    )
    return reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
    counts = np.zeros(len(shifts), int)
    pivots = np.ones(len(shifts))
    for entry, off_diagonal_sq in zip(diagonal, np.append(0, off_diagonal**2)):
        pivots = entry - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < EPSILON**2] = EPSILON**2
        counts += pivots < 0
    return counts


def _bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int, norm: float
) -> np.ndarray:
    n_below = len(diagonal) - 1 - np.arange(k)
    low, high = np.full(k, -norm), np.full(k, norm)
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        too_high = sturm_counts(diagonal, off_diagonal, mid) > n_below
        low = np.where(too_high, low, mid)
        high = np.where(too_high, mid, high)
    return (low + high) / 2


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray, norm: float
) -> np.ndarray:
    """Compute eigenvectors by inverse iteration.

    Within a cluster, shifts are perturbed to stay distinct and each iterate is orthogonalized against earlier vectors.
    """
    vectors = np.random.default_rng(0).standard_normal(
        (len(eigenvalues), len(diagonal))
    )
    cluster_start = 0
    shift = np.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if shift - eigenvalue > CLUSTER_GAP * norm:
            cluster_start = i
        shift = min(eigenvalue, shift - 10 * EPSILON * norm)
        cluster = vectors[cluster_start:i]
        for _ in range(INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - shift, off_diagonal, vectors[i], EPSILON * norm
            )
            # A second Gram-Schmidt pass removes the rounding error left by the first.
            for _ in range(2):
                vector -= (cluster @ vector) @ cluster
            vectors[i] = vector / np.linalg.norm(vector)
    return vectors.T


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, right: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting.

    Each row is stored as three coefficients, starting at the pivot column, followed by its right-hand side.
    """
    first_row, *other_rows = np.column_stack(
        [np.append(0, off_diagonal), diagonal, np.append(off_diagonal, 0), right]
    ).tolist()
    upper = []
    row = (first_row[1], first_row[2], 0.0, first_row[3])
    for next_row in [*other_rows, (0.0, 0.0, 0.0, 0.0)]:
        if abs(next_row[0]) > abs(row[0]):
            row, next_row = next_row, row
        pivot = row[0] if abs(row[0]) >= min_pivot else min_pivot
        upper.append((pivot, *row[1:]))
        factor = next_row[0] / pivot
        row = (
            next_row[1] - factor * row[1],
            next_row[2] - factor * row[2],
            0.0,
            next_row[3] - factor * row[3],
        )
    reversed_solution = [0.0, 0.0]
    for pivot, superdiag1, superdiag2, rhs in reversed(upper):
        reversed_solution.append(
            (
                rhs
                - superdiag1 * reversed_solution[-1]
                - superdiag2 * reversed_solution[-2]
            )
            / pivot
        )
    return np.array(reversed_solution[:1:-1])
