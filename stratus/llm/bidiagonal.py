"""Singular values and right singular vectors of a small upper triangular matrix.

The matrix is made bidiagonal by Householder reflections.  The differential qd
algorithm (dqds, Fernando and Parlett) finds all squared singular values to high
relative accuracy, tiny ones included.  Each vector comes from a twisted
factorisation of the tridiagonal matrix at its value, which is solved from the
place where the residual is smallest.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
# Values closer than this share of their size are solved together and kept orthogonal.
CLUSTER_GAP = 1e-3


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V, such that ``r = U B V'``."""
    a = np.array(r, float)
    n = a.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if len(x) < 2 or norm == 0:
            return None
        v = x / norm
        v[0] += np.copysign(1.0, v[0])
        return v / np.linalg.norm(v)

    for k in range(n):
        v = reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = reflector(a[k, k + 1:])
        if v is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One transform with a shift; None if the shift is above the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    least = d
    for k in range(len(e)):
        if d < 0:
            return None
        total = d + e[k]
        ratio = q[k + 1] / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if total > 0 else q[k + 1] - shift
        least = min(least, d)
    if d < 0:
        return None
    new_q.append(d)
    return new_q, new_e, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix' singular values, falling."""
    todo = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    found = []
    while todo:
        q, e, moved = todo.pop()
        least = 0.0
        while q:
            if len(q) == 1:
                found.append(q[0] + moved)
                break
            if e[-1] <= _EPS ** 2 * (q[-1] + moved) or e[-1] == 0:
                found.append(q.pop() + moved)
                e.pop()
                continue
            split = next((k for k in range(len(e) - 1) if e[k] <= _EPS ** 2 * (moved + min(q[k], q[k + 1]))), None)
            if split is not None:
                todo.append((q[:split + 1], e[:split], moved))
                q, e = q[split + 1:], e[split + 1:]
                continue
            # The last 2 x 2 corner of B B' bounds the smallest value from above.
            a, b, c = q[-2] + e[-1], q[-1], q[-1] * e[-1]
            half = (a - b) / 2
            corner = b - c / (half + np.copysign(np.hypot(half, c ** 0.5), half)) if c else b
            shift = max(0.0, min(corner, least if least > 0 else corner)) * (1 - 1e-10)
            step = _dqds_step(q, e, shift)
            while step is None:
                shift = shift / 4 if shift > _EPS * q[-1] else 0.0
                step = _dqds_step(q, e, shift)
            q, e, least = step
            moved += shift
    return np.sort(np.maximum(found, 0.0))[::-1]


def _twisted_solve(diagonal: np.ndarray, off: np.ndarray, value: float, wanted: np.ndarray | None) -> np.ndarray:
    """Solve (T - value) x = ``wanted``, by default the unit vector at the best twist."""
    n, tiny = len(diagonal), _EPS * max(np.abs(diagonal).max(), 1e-300)
    fix = lambda x: x if abs(x) > tiny * _EPS else tiny * _EPS
    down, up = np.empty(n), np.empty(n)
    down[0] = fix(diagonal[0] - value)
    for k in range(1, n):
        down[k] = fix(diagonal[k] - value - off[k - 1] ** 2 / down[k - 1])
    up[-1] = fix(diagonal[-1] - value)
    for k in range(n - 2, -1, -1):
        up[k] = fix(diagonal[k] - value - off[k] ** 2 / up[k + 1])
    gamma = down + up - (diagonal - value)
    twist = int(np.argmin(np.abs(gamma)))
    rhs = np.zeros(n)
    if wanted is None:
        rhs[twist] = gamma[twist] = fix(gamma[twist])
    else:
        rhs[:] = wanted
        for k in range(1, twist + 1):
            rhs[k] -= off[k - 1] / down[k - 1] * rhs[k - 1]
        for k in range(n - 2, twist - 1, -1):
            rhs[k] -= off[k] / up[k + 1] * rhs[k + 1]
    x = np.zeros(n)
    x[twist] = rhs[twist] / fix(gamma[twist])
    for k in range(twist - 1, -1, -1):
        x[k] = ((0.0 if wanted is None else rhs[k]) - off[k] * x[k + 1]) / down[k]
    for k in range(twist + 1, n):
        x[k] = ((0.0 if wanted is None else rhs[k]) - off[k - 1] * x[k - 1]) / up[k]
    return x / np.linalg.norm(x)


def right_singular_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``r`` and the right vectors of the ``count`` largest.

    Values that are zero up to rounding have no vector.
    """
    diagonal, above, right = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)
    count = min(count, int((values > values[0] * (len(values) * _EPS) ** 2).sum()))
    # B'B, whose vectors are the right vectors of B.
    main = diagonal ** 2
    main[1:] += above ** 2
    off = diagonal[:-1] * above
    random = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    together = 0  # vectors before this one whose values are close
    for i in range(count):
        together = together + 1 if i and values[i - 1] - values[i] <= CLUSTER_GAP * values[0] else 0
        near = vectors[i - together:i]
        x = _twisted_solve(main, off, values[i], None)
        for step in range(4):
            for _ in range(2):
                for other in near:
                    x = x - other * (other @ x)
            norm = np.linalg.norm(x)
            x = x / norm if norm > 1e-8 else random.standard_normal(len(x))
            if step < 3 and (near or norm <= 1e-8):
                x = _twisted_solve(main, off, values[i], x / np.linalg.norm(x))
        vectors.append(x)
    return values, right @ np.array(vectors).reshape(count, len(values)).T
