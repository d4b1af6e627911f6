"""Pack small records into one compressed row per shuffle destination.

For records of only a few bytes, the per-row overhead would be several times the payload size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from riskloom.llm.arrays import run_offsets, run_starts

PACKED_SCHEMA = "address int, parcel binary"


def pack_records(destinations: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack a structured array into one ``PACKED_SCHEMA`` row per destination, preserving order."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(run_starts(destinations[order]))
    rows = records.view(np.uint8).reshape(-1, records.itemsize)[order]
    scalar_width = _scalar_fields_width(records.dtype)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Split numeric fields into byte planes: their high bytes rarely vary, so they compress well.
    payloads = [
        compress(
            rows[start:end, :scalar_width].T.tobytes()
            + rows[start:end, scalar_width:].tobytes()
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        [
            pa.array(destinations[order[offsets[:-1]]], pa.int32()),
            pa.array(payloads, pa.binary()),
        ],
        ["address", "parcel"],
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into a single structured array."""
    scalar_width = _scalar_fields_width(dtype)
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [np.zeros((0, dtype.itemsize), np.uint8)]
    for payload in packed["parcel"].to_pylist():
        data = np.frombuffer(decompress(payload), np.uint8)
        count = len(data) // dtype.itemsize
        planes = data[: count * scalar_width]
        array_bytes = data[count * scalar_width :]
        parts.append(
            np.hstack(
                [planes.reshape(scalar_width, count).T, array_bytes.reshape(count, -1)]
            )
        )
    return np.concatenate(parts).ravel().view(dtype)


def _scalar_fields_width(dtype: np.dtype) -> int:
    """Return the byte width of a record's scalar fields, which must precede any array fields."""
    return sum(dtype[name].itemsize for name in dtype.names if not dtype[name].shape)
