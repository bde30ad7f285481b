"""Walk the groups of a sorted partition inside an Arrow map function."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows with equal keys, from batches already sorted by the integer `keys`.

    Only the group being read is held beside the current batch. Keys must not be null.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[key].to_numpy(zero_copy_only=False) for key in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        if held and tuple(values[:, 0]) != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(bounds[:-2], bounds[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(bounds[-2]))
        last = tuple(values[:, -1])
    if held:
        yield pa.Table.from_batches(held)
