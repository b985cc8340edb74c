"""NumPy views of Arrow data, for the work inside a task.

A *ragged* array is flat `values` with `bounds`: row `i` is `values[bounds[i] : bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A compressed row starts with its plain size, in this many bytes.
_SIZE_BYTES = 4


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where a row differs from the one before it, the first included."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def unpack_ragged(
    blobs: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Non-null strings or binaries as a ragged array of `dtype`."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets, data = blobs.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as one binary per row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def compress(values: np.ndarray, bounds: np.ndarray, as_gaps: bool = False) -> pa.Array:
    """A ragged array of unsigned numbers or flags as one compressed binary per row, without loss.

    Rows that ascend shrink most if they are kept `as_gaps` from each number to the next.
    """
    codec, blobs = pa.Codec("zstd"), []
    for start, end in pairwise(bounds.tolist()):
        row = values[start:end].copy()
        if as_gaps:
            row[1:] -= values[start:end][:-1]
        # Bytes of the same significance go together, so that the high ones form runs of zeros.
        plain = row.view(np.uint8).reshape(-1, row.itemsize).tobytes("F")
        blobs.append(
            len(plain).to_bytes(_SIZE_BYTES) + codec.compress(plain, asbytes=True)
        )
    return pa.array(blobs, pa.binary())


def decompress(
    blobs: pa.Array | pa.ChunkedArray, dtype: type, as_gaps: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The ragged array of `dtype` that `compress` was given."""
    codec = pa.Codec("zstd")
    width = np.dtype(dtype).itemsize
    rows = []
    for blob in blobs.to_pylist():
        plain = codec.decompress(blob[_SIZE_BYTES:], int.from_bytes(blob[:_SIZE_BYTES]))
        row = np.frombuffer(plain, np.uint8).reshape(width, -1).ravel("F").view(dtype)
        rows.append(row.cumsum(dtype=dtype) if as_gaps else row)
    return np.concatenate([np.zeros(0, dtype), *rows]), lengths_to_offsets(
        list(map(len, rows))
    )


def iter_chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut the rows into slices of about `size` bytes of text, which bounds working memory."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = [*find_run_starts(starts // size).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])
