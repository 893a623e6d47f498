"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the signs of D in an LDL' factorisation of
``matrix - shift * I`` tell how many eigenvalues lie above the shift.  Bisection
on these counts closes in on each eigenvalue until an interval holds it alone;
Rayleigh quotient iteration then converges cubically.  As the interval is known
to hold one eigenvalue, of known number, a result inside it has that number.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
# Below this ratio of diagonal to other entries, a pivot of two rows is stabler.
PIVOT_RATIO = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        other = np.abs(rest)
        np.fill_diagonal(other, 0)
        single, pair = int(diagonal.argmax()), divmod(int(other.argmax()), len(rest))
        if diagonal[single] == 0 and other[pair] == 0:
            break
        if diagonal[single] >= PIVOT_RATIO * other[pair]:
            pivot = [single]
            above += int(rest[single, single] > 0)
        else:  # such a block has one eigenvalue on either side of zero
            pivot = list(pair)
            above += 1
        keep = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, size: float) -> np.ndarray:
    """One step of inverse iteration, a hair beside the shift if that is an eigenvalue."""
    while True:
        try:
            out = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
            if np.isfinite(out).all():
                return out / np.linalg.norm(out)
        except np.linalg.LinAlgError:
            pass
        shift += EPSILON * size


def _rayleigh(matrix: np.ndarray, low: float, high: float, known: np.ndarray,
              size: float) -> tuple[float, np.ndarray, float]:
    """Eigenvalue, unit eigenvector and residual, starting amid ``low`` and
    ``high`` and at right angles to the ``known`` eigenvectors."""
    def apart(v):
        for _ in range(2):
            v = v - known @ (known.T @ v)
        return v / np.linalg.norm(v)

    vector = apart(np.random.default_rng(len(known.T)).normal(size=len(matrix)))
    for _ in range(2):
        vector = apart(_solve(matrix, (low + high) / 2, vector, size))
    best = (0.0, vector, np.inf)
    while True:
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if residual >= best[2] / 2:
            return best if best[2] <= residual else (value, vector, residual)
        best = (value, vector, residual)
        vector = apart(_solve(matrix, value, vector, size))


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order, and their unit
    eigenvectors as columns.

    Eigenvalues that are zero or less to double precision are left out.  Equal
    eigenvalues get vectors at right angles to each other.
    """
    size = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    zero = len(matrix) * EPSILON * size
    counts = {2 * size: 0, zero: count_above(matrix, zero) if size else 0}
    vectors, values = np.zeros((len(matrix), 0)), []
    for number in range(1, min(k, counts[zero]) + 1):
        low = max(s for s, above in counts.items() if above >= number)
        high = min(s for s, above in counts.items() if above < number)
        while True:
            alone = counts[low] - counts[high] == 1
            narrow = high - low <= 4 * zero
            if alone or narrow:
                value, vector, residual = _rayleigh(matrix, low, high, vectors, size)
                if narrow or low <= value - residual and value + residual <= high:
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
