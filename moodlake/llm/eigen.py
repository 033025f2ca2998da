"""Leading eigenpairs of a symmetric matrix that is only known by its products with vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

EPS = np.finfo(float).eps
GUARD = 2  # pairs followed beyond those asked for, so that none of the leading ones is overlooked
INNER_STEPS = 6


def minres(apply: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` MINRES steps for one symmetric system per column of ``rhs``; each step applies all of them at once."""
    def safe(a: np.ndarray) -> np.ndarray:
        return np.where(a == 0, 1.0, a)

    x, v_old, w, w_old = (np.zeros_like(rhs) for _ in range(4))
    v, beta = rhs, np.linalg.norm(rhs, axis=0)
    eta = beta.copy()
    c = c_old = np.ones_like(beta)
    s = s_old = np.zeros_like(beta)
    for _ in range(steps):
        v = v / safe(beta)
        p = apply(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - beta * v_old
        beta_new = np.linalg.norm(p, axis=0)
        r0, r2, r3 = c * alpha - c_old * s * beta, s * alpha + c_old * c * beta, s_old * beta
        r1 = np.hypot(r0, beta_new)
        c_old, s_old, c, s = c, s, r0 / safe(r1), beta_new / safe(r1)
        w_old, w = w, (v - r3 * w_old - r2 * w) / safe(r1)
        x = x + c * eta * w
        eta = -s * eta
        v_old, v, beta = v, p, beta_new
    return x


def _new_directions(vectors: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal ``bases``; what is only rounding is left out."""
    out = np.zeros((len(vectors), 0))
    for v in vectors.T:
        norm = np.linalg.norm(v)
        for _ in range(3):
            if norm == 0:
                break
            v = v / norm
            for b in (*bases, out):
                v = v - b @ (b.T @ v)
            norm = np.linalg.norm(v)
            if norm < 1e-8:
                norm = 0
        if norm:
            out = np.column_stack((out, v / norm))
    return out


def leading_eigenpairs(apply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (falling) and unit eigenvectors (columns) of a positive semi-definite matrix.

    Block Jacobi-Davidson: Ritz pairs come from a growing subspace; for each
    open pair a projected correction equation is solved roughly by MINRES, and
    the corrections widen the subspace. A pair is locked when its residual is
    down to the rounding errors of the matrix's norm. ``apply`` gets a block of
    vectors as columns, so all open pairs share every product.
    """
    count = min(count, size)
    width = min(size, count + GUARD)
    room = min(size, 5 * width)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(size, width)))[0]
    image = apply(basis)
    before = np.inf
    while True:
        h = basis.T @ image
        ritz, turn = np.linalg.eigh((h + h.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        want = count - len(values)
        norm = max(ritz[0], *values, 0.0)
        rest = image - basis * ritz
        rest -= locked @ (locked.T @ rest)
        sizes = np.linalg.norm(rest[:, :want], axis=0)
        small = 32 * EPS * norm
        if sizes.max() > before / 2 and sizes.max() <= 1e-12 * norm:
            small = sizes.max()  # products summed in another order each time allow no more
        before = sizes.max()
        done = int(np.argmin(np.append(sizes <= small, False)))
        open_ = slice(done, done + max(0, want - done) + GUARD)
        new = np.zeros((size, 0))
        if done < want:
            shift, u, r = ritz[open_], basis[:, open_], rest[:, open_]
            fixed = np.column_stack((locked, basis[:, :done]))

            def project(t: np.ndarray, u=u, fixed=fixed) -> np.ndarray:
                t = t - fixed @ (fixed.T @ t)
                return t - u * (u * t).sum(0)

            steps = min(INNER_STEPS, size - 1)
            corrections = minres(lambda t: project(apply(t) - shift * t), project(-r), steps) if steps else r
            if basis.shape[1] + corrections.shape[1] > room:
                basis, image = basis[:, :done + 2 * width], image[:, :done + 2 * width]
            new = _new_directions(corrections, locked, basis)
            if not new.shape[1]:
                done = want  # nothing is left outside the subspace
        locked, values = np.column_stack((locked, basis[:, :done])), np.append(values, ritz[:done])
        basis, image = basis[:, done:], image[:, done:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if done:
            before = np.inf
        basis, image = np.column_stack((basis, new)), np.column_stack((image, apply(new)))
