"""Singular values and right singular vectors of a small matrix by way of a bidiagonal one.

Householder reflections make the matrix upper bidiagonal. The differential
quotient-difference algorithm with shifts finds its singular values to high
relative accuracy, the small ones too, as it never subtracts but for the
shifts. Twisted factorisations then give each vector without iteration.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps
#: Singular values nearer to each other than this, relative to their size, get vectors that are made orthogonal.
CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, values above it, and the right reflections' product, for a square matrix."""
    a, n = np.array(matrix, float), len(matrix)
    right = np.eye(n)

    def reflection(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection turns x onto its first axis; zero if x lies there."""
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size > 0 and np.any(x[1:]) else np.zeros_like(x)

    for k in range(n):
        v = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transformed(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds step and the least of its differences; None if the shift is above the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    least, inverse = d, 0.0
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e.append(e[k] * ratio)
        inverse += 1 / d if d else math.inf
        d = d * ratio - shift
        least = min(least, d)
    if d < 0:
        return None
    new_q.append(d)
    # Without a shift, the smallest value lies between these two.
    return new_q, new_e, 1 / (inverse + (1 / d if d else math.inf))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    found: list[float] = []
    todo = [([*((diagonal / scale) ** 2)], [*((above / scale) ** 2)], 0.0)]
    while todo:
        q, e, moved = todo.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e)) if e[k] <= EPS**2 * (moved + q[k]) or e[k] <= EPS**2 * (moved + q[k + 1])), None)
            if cut is not None:
                todo.append((q[cut + 1 :], e[cut + 1 :], moved))
                q, e = q[: cut + 1], e[:cut]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            q, e, low = _transformed(q, e, 0.0)
            high = min(q)
            for shift in (high * (1 - 1e-12), math.sqrt(low * high), low * (1 - 4 * len(q) * EPS)):
                if shift > EPS * moved and (after := _transformed(q, e, shift)):
                    q, e, _ = after
                    moved += shift
                    break
        found.append(moved + q[0])
    return np.sort(found)[::-1] * scale**2


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and how well each twist between them fits."""
    n, tiny = len(a), np.finfo(float).tiny / EPS
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, a[-1] ** 2 - value
    for k in range(n - 1):
        d = s[k] + a[k] ** 2 or tiny
        down[k] = a[k] * b[k] / d
        s[k + 1] = b[k] ** 2 * (s[k] / d) - value
    for k in range(n - 1, 0, -1):
        d = p[k] + b[k - 1] ** 2 or tiny
        up[k] = a[k - 1] * b[k - 1] / d
        p[k - 1] = a[k - 1] ** 2 * (p[k] / d) - value
    return down, up, s + p + value


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down))
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist + 1, len(z)):
        z[k] = -up[k] * z[k - 1]
    return z / np.linalg.norm(z)


def principal_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values that are not zero, at most so many, and their right singular vectors as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(values) * EPS) ** 2 * values.max(initial=0)][:most]
    scale = np.sqrt(values[0]) if len(values) else 1.0
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [v for v, other in zip(vectors, values[:k], strict=True) if other - value <= CLOSE * value]
        down, up, fit = _twisted(diagonal / scale, above / scale, value / scale**2)
        best, most_new = None, 0.0
        # Equal values fit at several twists: take the first that isn't among the vectors found already.
        for twist in np.argsort(np.abs(fit)):
            z = _vector(down, up, twist)
            for _ in range(2):
                for v in near:
                    z = z - (z @ v) * v
            if (size := np.linalg.norm(z)) > most_new:
                best, most_new = z / size, size
            if most_new > 0.1:
                break
        vectors.append(best)
    return values, right @ np.array(vectors).T if vectors else np.zeros((len(matrix), 0))
