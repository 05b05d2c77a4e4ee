"""Arrays of whole numbers as compressed bytes, for rows that travel."""

from __future__ import annotations

import numpy as np
import zstandard


def squeeze(values: np.ndarray) -> bytes:
    """The numbers' bytes, first all lowest ones, then all next ones, compressed.

    Mostly small numbers so leave long runs of zeros, which cost almost nothing.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unsqueeze(raw: bytes, kind) -> np.ndarray:
    """The array of type ``kind`` that ``squeeze`` was given."""
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
