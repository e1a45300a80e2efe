"""Arrow batches of a sorted partition, cut at the borders of groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``keys``, cut again so that no group spans two; numbers each batch's groups."""
    def numbered(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
        new = np.zeros(len(rows), bool)
        for key in keys:
            column = rows[key].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        last = np.flatnonzero(new)
        return rows.append_column("group", pa.array(np.cumsum(new))), int(last[-1]) if len(last) else 0

    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        rows, last = numbered(rest)
        if last:
            yield pa.concat_batches([rows[:last]])
            rest = pa.concat_batches([rest[last:]])
    if rest is not None and len(rest):
        yield numbered(rest)[0]
