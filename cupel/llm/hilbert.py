"""Hilbert curve sort keys, which approximately preserve spatial locality."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62
# The grid's half-width and the maximum random shift of its centre, both in standard deviations.
_REACH, _MAX_SHIFT = 4, 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, using ``bits`` bits per coordinate (Skilling 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    # The interleaved bits are the Gray code of the index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """Multiple Hilbert orderings of vectors, each with its own random projection and shift.

    To support inner product search, an extra coordinate lifts the indexed vectors onto a sphere of the given
    ``radius``, where a query's nearest neighbour is the vector with the largest inner product (Bachrach et al. 2014).
    """

    radius: float
    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> HilbertCurves:
        """Fit ``num_curves`` curves on grids of up to ``num_axes`` dimensions, scaled to the vectors in ``sample``."""
        rng = np.random.default_rng(seed)
        radius = np.linalg.norm(sample, axis=1).max()
        lifted = _lift_to_unit_sphere(sample, radius)
        shape = (num_curves, lifted.shape[1], min(num_axes, lifted.shape[1], _KEY_BITS))
        directions = np.linalg.qr(rng.normal(size=shape)).Q
        projected = lifted @ directions
        widths = 2 * _REACH * np.maximum(projected.std(axis=1, keepdims=True), 1e-9)
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, widths.shape) / (2 * _REACH)
        return cls(
            radius,
            directions / widths,
            0.5 + shifts - projected.mean(axis=1, keepdims=True) / widths,
        )

    def keys(
        self, vectors: np.ndarray, *, as_queries: bool = False
    ) -> list[np.ndarray]:
        """Return the Hilbert keys of ``vectors``, one array per curve."""
        lifted = _lift_to_unit_sphere(vectors, 0 if as_queries else self.radius)
        bits = min(_KEY_BITS // self.projections.shape[2], 30)
        grids = (
            lifted @ projection + offset
            for projection, offset in zip(self.projections, self.offsets)
        )
        return [
            hilbert_keys((grid * (1 << bits)).clip(0, (1 << bits) - 1), bits)
            for grid in grids
        ]


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map ``vectors`` onto the unit sphere by adding a coordinate, which is zero if their norm exceeds ``radius``."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.maximum(norms, radius)
    return np.hstack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)])
