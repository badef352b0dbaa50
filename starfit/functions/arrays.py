"""Serialization of NumPy arrays to and from single binary values."""

import io

import numpy as np
import pyarrow as pa


def pack_arrays(*arrays: np.ndarray) -> pa.BinaryArray:
    """Serialize ``arrays`` into a single-row binary column, which Spark transfers as an opaque blob."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return pa.array([buffer.getvalue()], pa.binary())


def unpack(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`pack_arrays`."""
    buffer = io.BytesIO(packed.as_py())
    size = packed.as_buffer().size
    arrays = []
    while buffer.tell() < size:
        arrays.append(np.load(buffer))
    return arrays


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))
