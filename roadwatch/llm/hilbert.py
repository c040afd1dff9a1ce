"""Positions along a Hilbert curve, for arrays of points."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each grid cell (a row of integers below ``2**bits``) along the curve through all cells.

    Successive positions are neighbouring cells. ``bits`` times the number of columns is at most 63.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    # From the coarsest bit down: undo the turn that each sub-cube's piece of the curve has.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(dims):
            turned = (x[axis] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    # Gray code over all axes, then the axes' bits side by side.
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(dims):
            out = out << 1 | (x[axis] >> bit) & 1
    return out
