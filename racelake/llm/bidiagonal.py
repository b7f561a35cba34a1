"""Singular values and directions of a small square matrix.

Householder reflections bring it to two diagonals. The dqds recurrence finds
the squared singular values from these to high relative accuracy, and twisted
factorisations give the direction of each.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns x towards the first axis."""
    w = x.copy()
    w[0] += np.copysign(np.linalg.norm(x), x[0])
    return w / (np.linalg.norm(w) or 1)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and the one above it of U' M V, and the rotation V."""
    m, turned = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(m)):
        w = _reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(w, w @ m[k:, k:])
        if k + 2 < len(m):
            w = _reflector(m[k, k + 1 :])
            m[k:, k + 1 :] -= 2 * np.outer(m[k:, k + 1 :] @ w, w)
            turned[:, k + 1 :] -= 2 * np.outer(turned[:, k + 1 :] @ w, w)
    return np.diag(m).copy(), np.diag(m, 1).copy(), turned


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the arrays of the matrix less the shift, and the pivots.
    It ends early, with a pivot below zero, if the shift was too large."""
    d = q[0] - shift
    below, beside, pivots = [], [], [d]
    for up, right in zip(q[1:], e, strict=True):
        if d < 0:
            break
        below.append(d + right)
        ratio = up / below[-1] if below[-1] else 0.0
        beside.append(right * ratio)
        d = d * ratio - shift
        pivots.append(d)
    below.append(d)
    return below, beside, pivots


def _next_shift(q: list[float], e: list[float], pivots: list[float]) -> float:
    """A guess at the smallest value left: exact for the last two rows when
    the smallest pivot stands there, otherwise well below the pivot."""
    if len(pivots) > len(q) and min(pivots) not in pivots[len(q) - 2 :]:
        return min(pivots) / 4
    a, b, c = q[-2], q[-1], e[-1]  # trace a + b + c, determinant a * b
    half = (a + b + c) / 2
    return a * b / (half + max(half * half - a * b, 0.0) ** 0.5) if half else 0.0


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of an upper bidiagonal matrix, falling."""
    found, parts = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while parts:
        q, e, base = parts.pop()
        pivots: list[float] = []
        while len(q) > 1:
            small = [i for i, x in enumerate(e) if x <= _EPS**2 * (base + q[i + 1]) or x <= _EPS**2 * (base + q[i])]
            if small:
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], base))
                q, e, pivots = q[cut:], e[cut:], []
                continue
            shift = min(_next_shift(q, e, pivots), min(q))
            for attempt in range(5):
                new_q, new_e, pivots = _transform(q, e, shift)
                if len(new_q) == len(q) and min(pivots) >= 0:
                    break
                # A failure at the last pivot says how far the shift was off.
                late = len(pivots) == len(q) and min(pivots[:-1]) > 0
                shift = max(0.0, (shift + pivots[-1]) * (1 - 2 * _EPS)) if late else shift / 4
                if attempt == 3:
                    shift = 0.0
            q, e, base = new_q, new_e, base + shift
        found += [base + x for x in q]
    return np.sort(np.array(found))[::-1]


def _directions(d: np.ndarray, ratio: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of L D L' - value from the top and from the bottom, and how far
    each place where they can meet is from singular."""
    n, tiny = len(d), np.finfo(float).tiny ** 0.5
    down, up, top, bottom = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    top[0], bottom[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = d[i] + top[i] or tiny
        down[i] = d[i] * ratio[i] / pivot
        top[i + 1] = down[i] * ratio[i] * top[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * ratio[i] ** 2 + bottom[i + 1] or tiny
        up[i] = ratio[i] * d[i] / pivot
        bottom[i] = bottom[i + 1] * d[i] / pivot - value
    return down, up, np.abs(top + bottom + value)


def right_singular_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit row for each squared singular value, at right angles to the
    others, equal values included."""
    scale = np.abs(diagonal).max(initial=0.0) or 1.0
    a = np.where(np.abs(diagonal) > _EPS**2 * scale, diagonal, _EPS**2 * scale)
    d, ratio, found = a * a, above / a[:-1], []
    for value in values:
        down, up, distance = _directions(d, ratio, value)
        near = [v for v, other in zip(found, values, strict=False) if abs(other - value) <= 1e-3 * value]
        best, most = None, 0.0
        for twist in np.argsort(distance, kind="stable"):
            z = np.zeros(len(d))
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, len(d) - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for v in near + near:
                z -= (v @ z) * v
            if (left := float(np.linalg.norm(z))) > most:
                best, most = z / left, left
            if most > 0.1:  # otherwise the same direction again, as values coincide
                break
        found.append(best)
    return np.array(found).reshape(-1, len(d))


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, and a unit row
    for each in which it stretches so much."""
    diagonal, above, turned = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)[:count]
    return values, right_singular_vectors(diagonal, above, values) @ turned.T
