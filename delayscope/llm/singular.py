"""Singular values and right singular vectors of a small upper triangular matrix.

Householder reflections bring the matrix to bidiagonal form, the dqds iteration
finds its singular values to high relative accuracy, and a twisted
factorisation gives the vector of each.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of their size have vectors that are made orthogonal to each other.
CLUSTER = 1e-4


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, v)``: diagonal and superdiagonal of ``u.T @ matrix @ v``, and ``v``."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)

    def reflector(x):
        """The unit vector of a reflection that leaves only the first entry of x; None if there is nothing to do."""
        size = np.linalg.norm(x)
        if size == 0 or not np.any(x[1:]):
            return None
        h = x.copy()
        h[0] += np.copysign(size, x[0])
        return h / np.linalg.norm(h)

    for k in range(n):
        h = reflector(a[k:, k])
        if h is not None:
            a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k + 2 < n:
            h = reflector(a[k, k + 1 :])
            if h is not None:
                a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ h, h)
                right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform; None if the shift is above the smallest eigenvalue."""
    new_q, new_e, d = [0.0] * len(q), [0.0] * len(e), q[0] - shift
    least = d
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 1.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    if d < 0:
        return None
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by dqds.

    Each sweep takes off a shift just below the smallest remaining value. A
    shift that was too large shows in a negative term, and is tried again
    smaller. The last value is done when its coupling no longer changes it.
    """
    q, e = [float(x) for x in a * a], [float(x) for x in b * b]
    found, taken, guess = [], 0.0, 0.0
    while q:
        n = len(q)
        if n == 1 or e[-1] <= _EPS**2 * (taken + q[-1]) or e[-1] == 0:
            found.append(taken + q.pop())
            if e:
                e.pop()
            guess = 0.0
            continue
        split = next((i for i in reversed(range(n - 1)) if e[i] == 0 or e[i] <= _EPS**2 * min(taken + q[i], taken + q[i + 1])), None)
        if split is not None:
            for low, high in ((0, split + 1), (split + 1, n)):
                part = squared_singular_values(np.sqrt(q[low:high]), np.sqrt(e[low : high - 1]))
                found.extend(taken + x for x in part.tolist())
            break
        for shift in (guess, guess * 0.9, guess * 0.5, 0.0):
            step = _sweep(q, e, shift)
            if step is not None:
                break
        q, e, least = step
        taken += shift
        # The smallest pivot bounds the smallest eigenvalue from above and nears it.
        guess = max(0.0, least * (1 - 4 * _EPS) - e[-1])
    return np.sort(np.array(found))[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of ``B.T @ B`` for an eigenvalue, from the factorisation twisted where its pivot is smallest."""
    n = len(a)
    d, low = a * a, np.divide(b, a[:-1], out=np.zeros(n - 1), where=a[:-1] != 0)
    tiny = _EPS * max(value, np.finfo(float).tiny)
    safe = lambda x: x if abs(x) > tiny else tiny
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = d[i] * low[i] / safe(d[i] + s[i])
        s[i + 1] = down[i] * low[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in reversed(range(n - 1)):
        ratio = d[i] / safe(d[i] * low[i] ** 2 + p[i + 1])
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in reversed(range(twist)):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def _separate(t: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors for close eigenvalues of ``t``: inverse iteration on their common space."""
    space = np.random.default_rng(len(values)).standard_normal((len(t), len(values)))
    centre = values.mean() + max(np.ptp(values), _EPS * abs(values).max()) * 1.5
    shifted = t - centre * np.eye(len(t))
    for _ in range(4):
        space = np.linalg.qr(np.linalg.solve(shifted, space))[0]
    inner = np.linalg.eigh(space.T @ t @ space)[1]
    return (space @ inner)[:, ::-1]


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, at most ``most``, and their right vectors as columns.

    Values of zero, up to rounding, are left out.
    """
    a, b, right = bidiagonalise(matrix)
    values = squared_singular_values(a, b)
    above = values > (values[0] if len(values) else 0) * (_EPS * len(matrix)) ** 2 * 4
    values = values[above & (values > 0)]
    found = min(most, len(values))
    t = np.diag(a * a + np.append(0, b * b)) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
    vectors, first = np.zeros((len(matrix), len(values))), 0
    while first < found:
        last = first + 1
        while last < len(values) and values[last - 1] - values[last] < CLUSTER * values[last - 1]:
            last += 1
        own = values[first:last]
        vectors[:, first:last] = _separate(t, own) if last - first > 1 else _twisted(a, b, own[0])[:, None]
        first = last
    return values[:found], right @ vectors[:, :found]
