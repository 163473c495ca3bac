"""Leading eigenpairs of a symmetric operator that is known only by its products.

A block Jacobi-Davidson iteration.  Rayleigh-Ritz on a small subspace gives estimates;
for each one not yet exact, the correction equation, projected away from all estimates,
is solved roughly by MINRES and widens the subspace.  All columns share every product,
so a product that runs as a distributed job is paid for once per step, not per pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A pair is exact when its residual is this small beside the largest eigenvalue.
TOLERANCE = 2.0 ** -46
INNER_STEPS = 4
_MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """For every column of ``right``, the vector of its Krylov space that leaves the least residual."""
    scale = np.linalg.norm(right, axis=0)
    vectors = [right / scale]
    diagonal, beside = [], []
    for _ in range(steps):
        image = product(vectors[-1])
        diagonal.append((vectors[-1] * image).sum(axis=0))
        for _ in range(2):
            for v in vectors:
                image = image - v * (v * image).sum(axis=0)
        beside.append(np.linalg.norm(image, axis=0))
        vectors.append(image / np.maximum(beside[-1], np.finfo(float).tiny))
    out = np.empty_like(right)
    for c in range(right.shape[1]):
        band = np.zeros((steps + 1, steps))
        for j in range(steps):
            band[j, j], band[j + 1, j] = diagonal[j][c], beside[j][c]
            if j:
                band[j - 1, j] = beside[j - 1][c]
        weights = np.linalg.lstsq(band, scale[c] * np.eye(steps + 1)[0], rcond=None)[0]
        out[:, c] = sum(w * v[:, c] for w, v in zip(weights, vectors))
    return out


def _new_directions(basis: np.ndarray, found: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to ``basis``."""
    found = found / np.linalg.norm(found, axis=0)
    for _ in range(2):
        found = found - basis @ (basis.T @ found)
        left, size, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, size > 1e-10][:, :basis.shape[0] - basis.shape[1]]
    return found


def leading_eigenpairs(product: Product, dimension: int, count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """``(values, vectors)`` of the ``count`` largest eigenvalues, largest first.

    Fewer come back if the dimension is smaller.  The subspace never holds more than
    six times ``count`` vectors; then it starts again from the best ones.
    """
    count = min(count, dimension)
    random = np.random.default_rng(seed)
    basis = np.linalg.qr(random.standard_normal((dimension, count)))[0]
    image = product(basis)
    for _ in range(_MOST_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, residual = basis @ turn[:, :count], image @ turn[:, :count]
        residual -= vectors * values[:count]
        open_pairs = np.linalg.norm(residual, axis=0) > TOLERANCE * max(values[0], 0)
        if not open_pairs.any() or basis.shape[1] == dimension:
            return values[:count], vectors
        if basis.shape[1] + count > 6 * count:
            basis, image = basis @ turn[:, :2 * count], image @ turn[:, :2 * count]

        def projected(block: np.ndarray) -> np.ndarray:
            return block - vectors @ (vectors.T @ block)

        shifts = values[:count][open_pairs]
        corrections = minres(lambda b: projected(product(b) - b * shifts), -projected(residual[:, open_pairs]))
        added = _new_directions(basis, corrections)
        if not added.shape[1]:
            added = _new_directions(basis, random.standard_normal(corrections.shape))
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise ArithmeticError("the eigenpairs did not reach double precision")
