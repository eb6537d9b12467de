"""Randomly rotated and shifted Hilbert curves over a vector space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

AXES = 10
BITS = 6

_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, which has one row per axis.

    Based on Skilling, "Programming the Hilbert curve" (2004). The number of axes times ``bits``
    must not exceed 63.
    """
    axes = np.array(cells, np.uint8, order="C")
    for level in reversed(range(1, bits)):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            flip_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ flip_mask)
            axes[0] ^= flip_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    parity = np.zeros(axes.shape[1], np.uint8)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each defined by a projection onto ``AXES`` axes and a grid shift."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int = 0) -> HilbertCurves:
        """Generate random curves with grids centred on ``sample`` and scaled to its standard deviation."""
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        directions = np.linalg.qr(
            rng.normal(size=(n_curves, max(n_dims, AXES), AXES))
        ).Q[:, :n_dims]
        projected = sample @ directions
        std = np.maximum(projected.std(axis=1, keepdims=True), 1e-9)
        centre = projected.mean(axis=1, keepdims=True) / std
        return cls(
            directions / std, rng.uniform(-_SHIFT, _SHIFT, centre.shape) - centre
        )

    def keys(self, points: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return Hilbert keys indexed by (point, curve, probe).

        Grid cells widen away from the centre, so every point falls inside the grid.

        Probe 0 is the point itself. A curve loses the most locality across its grid's midplanes,
        so the other probes reflect the point across the nearest of those planes (based on
        Lv et al., "Multi-probe LSH", 2007).
        """
        keys, signs = [], _probe_sign_flips(probes)
        for projection, shift in zip(self.projections, self.shifts):
            projected = points @ projection + shift
            distance_ranks = (
                np.abs(projected).argsort(axis=1, kind="stable").argsort(axis=1)
            )
            unit_coords = 0.5 + 0.5 * signs[:, distance_ranks] * np.tanh(
                0.85 * projected
            )
            cells = np.minimum(unit_coords * 2**BITS, 2**BITS - 1).reshape(-1, AXES)
            keys.append(hilbert_keys(cells.T, BITS).reshape(probes, -1).T)
        return np.stack(keys, axis=1)


def _probe_sign_flips(n_probes: int) -> np.ndarray:
    """Return sign flips for the most promising probes: one sign per midplane, nearest first."""
    flip_bits = np.arange(2**AXES)[:, None] >> np.arange(AXES) & 1
    return (
        1
        - 2
        * flip_bits[
            np.argsort(flip_bits @ np.arange(1, AXES + 1), kind="stable")[:n_probes]
        ]
    )
