"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

Householder reflections turn the matrix into an upper bidiagonal one.  The dqds iteration finds
the squares of its singular values without ever forming a product of the matrix with itself, so
small ones keep their digits.  Each vector then comes from a twisted factorisation: one from the
top, one from the bottom, joined where they fit best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = 1e-290
#: Squared singular values closer than this, relative to the larger one, have their vectors made orthogonal.
CLUSTER = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection maps ``x`` to a multiple of the first axis; zero for a zero ``x``."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``Uᵀ matrix V``, and ``V``."""
    a, size = np.array(matrix, float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform of the array (q, e) minus ``shift``; also its running differences."""
    d, new_q, new_e, seen = q[0] - shift, [], [], [q[0] - shift]
    for k, off in enumerate(e):
        total = d + off
        ratio = q[k + 1] / total
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
        seen.append(d)
    return [*new_q, d], new_e, seen


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, the greatest first."""
    largest = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not largest:
        return np.zeros(len(diagonal))
    floor = (largest * EPS * 1e-8) ** 2  # keeps exact zeros apart from a division by zero
    q, e = [max(x, floor) for x in (diagonal**2).tolist()], (upper**2).tolist()
    found, moved = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= (10 * EPS) ** 2 * (moved + q[-1]):
            found.append(moved + q.pop())
            if e:
                e.pop()
            continue
        q, e, seen = _qd_step(q, e, 0.0)
        # The differences are the reciprocals of the inverse's diagonal, so this never exceeds the least value.
        shift = (1 - 4 * EPS * len(q)) / sum(1 / max(d, TINY) for d in seen)
        if shift > EPS * moved:
            tried = _qd_step(q, e, shift)
            if min(tried[2]) > 0:
                (q, e, _), moved = tried, moved + shift
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both factorisations of ``BᵀB - value``: their multipliers, and how badly they fit at each twist."""
    size = len(diagonal)
    square, ratio = diagonal**2, upper / diagonal[:-1]
    down, up = np.zeros(size), np.zeros(size)
    fit = np.zeros(size)
    s = -value
    for k in range(size):
        fit[k] = s
        pivot = s + square[k]
        pivot = pivot if abs(pivot) > TINY else TINY
        if k + 1 < size:
            down[k] = square[k] * ratio[k] / pivot
            s = down[k] * ratio[k] * s - value
    p = square[-1] - value
    for k in range(size - 1, -1, -1):
        fit[k] += p + value
        if k:
            pivot = square[k - 1] * ratio[k - 1] ** 2 + p
            pivot = pivot if abs(pivot) > TINY else TINY
            up[k - 1] = square[k - 1] * ratio[k - 1] / pivot
            p = p * square[k - 1] / pivot - value
    return down, up, fit


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down))
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, len(z) - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def _apart(z: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The part of ``z`` that is orthogonal to all ``others``."""
    for other in others:
        z = z - (z @ other) * other
    return z


def right_singular(matrix: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, the greatest first, and the unit vectors of the first ``most`` as columns.

    Vectors of equal values are any orthogonal ones.  Each has a positive entry of greatest size.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)
    scale = np.sqrt(values[0]) if len(values) else 0
    count = min(len(values), most or len(values))
    if not scale:
        return values, np.eye(len(values))[:, :count]
    diagonal = np.where(np.abs(diagonal) < scale * EPS * 1e-3, scale * EPS * 1e-3, diagonal) / scale
    upper = np.where(np.abs(upper) < scale * EPS * 1e-3, 0, upper) / scale
    vectors: list[np.ndarray] = []
    for k in range(count):
        down, up, fit = _twisted(diagonal, upper, values[k] / values[0])
        near = [vectors[j] for j in range(k) if values[j] - values[k] <= max(CLUSTER * values[j], 1e-24 * values[0])]
        best, kept = None, 0.0
        for twist in np.argsort(np.abs(fit), kind="stable"):
            z = _apart(_vector(down, up, int(twist)), near)
            left = np.linalg.norm(z)
            if left > kept:
                best, kept = _apart(z / left, near), left
            if kept > 0.1:  # a new direction, not one that the earlier vectors span
                break
        vectors.append(best / np.linalg.norm(best))
    found = right @ np.array(vectors).T
    return values, found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(count)])
