"""Arrow batches in parts, so that what a task derives from a text stays small beside it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 2500


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
