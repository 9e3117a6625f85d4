"""Shuffling very many small integers as packed rows.

An exchange that carries one row per word of a corpus spends most of its
bytes on row headers. Here each slice of texts sends one row per bucket of
hash values, holding them in arrays: the hashes, how many belong to each
owner, and the owners' ids. A bucket takes an equal stretch of the hash
range, so equal hashes of all slices meet in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Hashes that a receiving task gathers before it looks at them.
GATHER = 1_000_000


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``hashes`` by bucket and keeps their order within
    one, and where each bucket begins in it."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def runs(owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``owners``, in which equal ones stand together, and
    how many there are of each."""
    first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, np.int64)
    return owners[first], np.diff(np.r_[first, len(owners)]).astype(np.uint32)


def gathered(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Iterator[dict[str, np.ndarray]]:
    """Joined arrays of many packed rows, ``GATHER`` values of the first
    column or a little more at a time. 32-bit values in the first column are
    the lower halves of hashes, and get the bucket as their upper half."""
    held: dict[str, list] = {name: [] for name in types}
    first, size = next(iter(types)), 0
    for batch in batches:
        for row in range(batch.num_rows):
            for name, kind in types.items():
                held[name].append(np.frombuffer(batch[name][row].as_buffer(), kind))
            if types[first] is np.uint32:
                held[first][-1] = held[first][-1] | np.uint64(batch["bucket"][row].as_py() << 32)
            size += len(held[first][-1])
            if size >= GATHER:
                yield {name: np.concatenate(parts) for name, parts in held.items()}
                held, size = {name: [] for name in types}, 0
    if held[first]:
        yield {name: np.concatenate(parts) for name, parts in held.items()}
