"""Arrow batches inside tasks: text slices of bounded size, and column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 1 << 20


def string_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column as 64-bit-offset strings, nulls read as empty."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()).fill_null("")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the n + 1 offsets that part them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(at[-1] - at[0])
    raw = np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batch in runs of rows with about ``limit`` bytes of text, so that
    working arrays stay small; a longer text makes a run of its own."""
    texts = string_column(batch, name)
    ends = text_bytes(texts)[1][1:]
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def with_columns(df: DataFrame, text_col: str, new: dict[str, DataType],
                 compute: Callable[[pa.Array], list], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns computed from the texts of ``text_col``.

    ``compute`` gets a run of texts without nulls, of about ``slice_bytes``, and returns
    one value list or array per new column.  A column of ``df`` with a new column's name (in any
    letter case) is replaced.
    """
    taken = {c.lower() for c in new}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    names = [f.name for f in kept]
    schema = StructType(kept + [StructField(c, t) for c, t in new.items()])
    types = [to_arrow_type(t) for t in new.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text_col, slice_bytes):
                columns = [part.column(part.schema.get_field_index(c)) for c in names]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(compute(texts), types)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *new])

    return df.mapInArrow(run, schema)
