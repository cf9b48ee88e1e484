"""Many small rows of numbers in few rows of a table.

A run holds columns of 8-byte numbers in one compressed value.  Spark groups,
joins and shuffles runs by their bucket, and tasks compute on whole columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ``part`` and ``kind`` are free for the caller; ``width`` columns of ``n`` numbers lie in ``data``.
RUNS = "bucket int, part long, kind int, width int, n long, data binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("kind", pa.int32()), ("width", pa.int32()), ("n", pa.int64()), ("data", pa.binary())])


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by the first bits of 64-bit hashes, so sorted hashes have sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pack(columns: Sequence[np.ndarray]) -> bytes:
    """The first column by differences, all of them byte by byte, since the high bytes are mostly alike."""
    numbers = np.stack([np.asarray(c, None if c.dtype.itemsize == 8 else np.int64).view(np.uint64) for c in columns])
    numbers[0, 1:] = np.diff(numbers[0])
    planes = numbers.view(np.uint8).reshape(*numbers.shape, 8).transpose(0, 2, 1)
    return pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def unpack(row: dict) -> list[np.ndarray] | pa.Table:
    """The columns of a run: the first one unsigned, the others as 64-bit integers; or the table it holds."""
    if not row["width"]:
        return pa.ipc.open_stream(row["data"]).read_all()
    data = pa.Codec("zstd").decompress(row["data"], 8 * row["width"] * row["n"], asbytes=True) if row["n"] else b""
    planes = np.frombuffer(data, np.uint8).reshape(row["width"], 8, row["n"])
    first, *others = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64).reshape(row["width"], row["n"])
    return [np.cumsum(first, dtype=np.uint64), *[c.view(np.int64) for c in others]]


def run_table(runs: Sequence[tuple[int, int, int, Sequence[np.ndarray] | pa.RecordBatch]]) -> pa.Table:
    """A table of runs from (bucket, part, kind, columns); a record batch may stand for the columns."""
    rows = []
    for bucket, part, kind, columns in runs:
        if isinstance(columns, pa.RecordBatch):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, columns.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(columns)
            rows.append((bucket, part, kind, 0, columns.num_rows, sink.getvalue().to_pybytes()))
        elif len(columns[0]):
            rows.append((bucket, part, kind, len(columns), len(columns[0]), _pack(columns)))
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_SCHEMA)], schema=_SCHEMA)


def spread_runs(keys: np.ndarray, buckets: int, kind: int, columns: Sequence[np.ndarray], part: int = 0) -> pa.RecordBatch:
    """One run for each bucket that ``keys`` name; the columns keep their order in it."""
    bucket = bucket_of(keys, buckets)
    if (bucket[1:] < bucket[:-1]).any():
        order = np.argsort(bucket, kind="stable")
        bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    table = run_table([(b, part, kind, [c[cuts[b]:cuts[b + 1]] for c in columns]) for b in np.flatnonzero(np.diff(cuts)).tolist()])
    return pa.RecordBatch.from_arrays([c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in table.columns], schema=_SCHEMA)


def read_runs(group: pa.Table, kind: int, width: int) -> list[np.ndarray]:
    """The columns of all runs of one kind in a group, sorted by the first one."""
    runs = [unpack(row) for row in group.filter(pc.equal(group["kind"], kind)).to_pylist()]
    if not runs:
        return [np.zeros(0, np.int64 if i else np.uint64) for i in range(width)]
    columns = [np.concatenate(c) for c in zip(*runs)]
    if len(runs) > 1:
        order = np.argsort(columns[0])
        columns = [c[order] for c in columns]
    return columns
