"""Long texts in small batches, so that a worker holds few of them as Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 500


def small_batches(parts: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of all ``parts`` in order, up to ``rows`` at a time, without copying them."""
    for part in parts:
        for start in range(0, part.num_rows, rows):
            yield part.slice(start, rows)
