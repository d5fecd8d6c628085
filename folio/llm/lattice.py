"""Cells of the E8 lattice, the densest packing of eight dimensions, as hashes of vectors."""

from __future__ import annotations

import numpy as np


def _nearest_even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest points of D8 (whole coordinates with an even sum), the next best ones, and the
    squared distances of both."""
    near = np.rint(x)
    off = x - near
    by_error = np.argsort(-np.abs(off), axis=1, kind="stable")
    rows = np.arange(len(x))

    def turned(points: np.ndarray, rank: int) -> np.ndarray:
        """Moves the coordinate with the rank-th largest error to its other neighbour."""
        points = points.copy()
        at = by_error[:, rank]
        points[rows, at] += np.where(off[rows, at] >= 0, 1, -1)
        return points

    odd = near.sum(axis=1) % 2 != 0
    best = np.where(odd[:, None], turned(near, 0), near)
    # The next point is two turns away from an even one, or the second turn of an odd one.
    second = np.where(odd[:, None], turned(near, 1), turned(turned(near, 0), 1))
    return best, second, np.stack([((x - p) ** 2).sum(axis=1) for p in (best, second)], axis=1)


def nearest_cells(x: np.ndarray, probes: int) -> np.ndarray:
    """For each row of eight numbers, 1 + ``probes`` (up to 3) lattice points, doubled to be whole:
    the nearest, then close neighbours. E8 is D8 together with D8 moved by a half in all directions."""
    whole, next_whole, d_whole = _nearest_even(x)
    half, next_half, d_half = _nearest_even(x - 0.5)
    points = np.stack([2 * whole, 2 * next_whole, 2 * half + 1, 2 * next_half + 1], axis=1)
    order = np.argsort(np.concatenate([d_whole, d_half], axis=1), axis=1, kind="stable")[:, : 1 + probes]
    return np.take_along_axis(points, order[:, :, None], axis=1).astype(np.int64)
