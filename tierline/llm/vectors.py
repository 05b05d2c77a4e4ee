"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd


def usable(values) -> bool:
    """Whether a vector is there, with components that are all finite numbers."""
    if values is None or not len(values):
        return False
    v = np.asarray(values, dtype=object if None in list(values[:1]) else None)
    return v.dtype != object and bool(np.isfinite(v).all())


def pack(m: np.ndarray) -> np.ndarray:
    """Each row of a matrix as bytes (objects: numpy's own bytes lose final zeros)."""
    out = np.empty(len(m), object)
    out[:] = [row.tobytes() for row in np.ascontiguousarray(m)]
    return out


def unpack(rows: pd.Series, kind) -> np.ndarray:
    """The matrix whose rows ``pack`` made; shorter rows are filled with zeros."""
    parts = [np.frombuffer(r, kind) for r in rows]
    width = max(map(len, parts), default=0)
    out = np.zeros((len(parts), width), kind)
    for i, p in enumerate(parts):
        out[i, :len(p)] = p
    return out
