"""Exact products of whole-number matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

LEAF = 64  # a matrix with a side below this is multiplied directly


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small matrices.

    While no sum can reach 2**53, floating point is exact and much faster.
    """
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if 0 <= largest < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if min(*a.shape, b.shape[1]) < LEAF:
        return _direct(a, b)
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p1 = _multiply(a11 + a22, b11 + b22)
    p2 = _multiply(a21 + a22, b11)
    p3 = _multiply(a11, b12 - b22)
    p4 = _multiply(a22, b21 - b11)
    p5 = _multiply(a11 + a12, b22)
    p6 = _multiply(a21 - a11, b11 + b12)
    p7 = _multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = p1 + p4 - p5 + p7
    out[:i, j:] = p3 + p5
    out[i:, :j] = p2 + p4
    out[i:, j:] = p1 - p2 + p3 + p6
    return out


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices of any shape.

    Both are padded with zeros so that every halving is even.  Sums wrap around at 64
    bits, so the result is exact wherever it fits into them itself.
    """
    sides = (*a.shape, b.shape[1])
    halvings = 0
    while min(sides) >> halvings >= LEAF:
        halvings += 1
    rows, inner, columns = (-(-side >> halvings) << halvings for side in sides)
    padded_a = np.zeros((rows, inner), np.int64)
    padded_b = np.zeros((inner, columns), np.int64)
    padded_a[: a.shape[0], : a.shape[1]] = a
    padded_b[: b.shape[0], : b.shape[1]] = b
    return _multiply(padded_a, padded_b)[: a.shape[0], : b.shape[1]]
