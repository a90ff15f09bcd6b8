"""Leading eigenvectors of a symmetric matrix that is only known by its products.

The Jacobi-Davidson method: the wanted vectors come from a small subspace
(Rayleigh-Ritz), and the subspace grows by corrections that approximately solve
each vector's projected equation. All open vectors are corrected together, so
one product with a block of columns serves all of them. That matters where a
product is a pass over a large table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Residuals at or below this, relative to the largest eigenvalue, count as double precision.
TOLERANCE = 1e-13
#: Columns of the first block beyond the wanted ones.
EXTRA = 8
#: Steps of the inner solver for each correction.
INNER_STEPS = 4
#: The subspace shrinks to its best half when it would grow beyond this many times the wanted vectors.
LARGEST_SUBSPACE = 6
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def _outside(vectors: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The part of each column that is orthogonal to the orthonormal columns of ``space``."""
    vectors = vectors - space @ (space.T @ vectors)
    return vectors - space @ (space.T @ vectors)


def _new_directions(vectors: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add the directions of ``vectors`` to ``space``; dependent ones are left out."""
    size = np.linalg.norm(vectors, axis=0)
    vectors = _outside(vectors[:, size > 0] / size[size > 0], space)
    directions, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    directions = _outside(directions[:, sizes > 1e-10], space)
    return np.linalg.qr(directions)[0]


def minres(product: Product, shifts: np.ndarray, right: np.ndarray, space: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (A - shift) t = right, one for each column, orthogonal to ``space``.

    Every column has its own Lanczos recurrence and plane rotations, but the
    products of all columns are one call. A column whose recurrence ends early
    keeps its solution.
    """
    now = _outside(right, space)
    beta = np.linalg.norm(now, axis=0)
    now = now / np.where(beta > 0, beta, 1)
    zero = np.zeros_like(right)
    before, solution, direction, direction_before = zero, zero, zero, zero
    cos, sin, rest = -np.ones_like(beta), np.zeros_like(beta), beta
    side, corner, link = (np.zeros_like(beta) for _ in range(3))
    for _ in range(steps):
        after = _outside(product(now) - shifts * now, space) - link * before
        alpha = (now * after).sum(axis=0)
        after = after - alpha * now
        link = np.linalg.norm(after, axis=0)
        upper, pivot = cos * side + sin * alpha, sin * side - cos * alpha
        size = np.hypot(pivot, link)
        divisor = np.where(size > 0, size, 1)
        new = (now - corner * direction_before - upper * direction) / divisor
        direction_before, direction = direction, new
        side, corner = -cos * link, sin * link
        cos, sin = pivot / divisor, link / divisor
        solution = solution + cos * rest * direction
        rest = sin * rest
        goes_on = link > 1e-14 * np.abs(shifts)
        before, now = now, np.where(goes_on, after / np.where(goes_on, link, 1), 0)
        link = np.where(goes_on, link, 0)
    return solution


def leading_eigenvectors(product: Product, size: int, wanted: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors.

    Vectors whose residual is small enough are locked: they are kept as they
    are, and the search goes on orthogonally to them. Once the subspace is the
    whole space the vectors are exact but for rounding, and the search ends.
    """
    wanted = min(wanted, size)
    start = np.random.default_rng(seed).standard_normal((size, min(size, wanted + EXTRA)))
    basis = np.linalg.qr(start)[0]
    images = product(basis)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        missing = wanted - locked.shape[1]
        residual = _outside(images[:, :missing] - ritz[:missing] * basis[:, :missing], locked)
        scale = max(ritz[0], values[0] if len(values) else 0.0)
        small_enough = np.linalg.norm(residual, axis=0) <= TOLERANCE * scale
        whole = basis.shape[1] + locked.shape[1] == size
        done = missing if whole or small_enough.all() else int(np.argmin(small_enough))
        locked = np.concatenate([locked, basis[:, :done]], axis=1)
        values = np.r_[values, ritz[:done]]
        if done == missing:
            break
        basis, images, ritz, residual = basis[:, done:], images[:, done:], ritz[done:], residual[:, done:]
        if basis.shape[1] > LARGEST_SUBSPACE * wanted:
            basis, images = basis[:, : 3 * wanted], images[:, : 3 * wanted]
        missing -= done
        space = np.concatenate([locked, basis[:, :missing]], axis=1)
        found = minres(product, ritz[:missing], -residual, space, INNER_STEPS)
        new = _new_directions(found, np.concatenate([locked, basis], axis=1))
        basis, images = np.concatenate([basis, new], axis=1), np.concatenate([images, product(new)], axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]
