"""Columns computed in Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
}


# Rows turned into Python values at a time.
ROWS_AT_ONCE = 1000


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def record_batch(fields: dict[str, str], columns: Sequence) -> pa.RecordBatch:
    """An Arrow batch with the given Spark fields, from one list per field."""
    arrays = [pa.array(values, ARROW_TYPES[kind]) for values, kind in zip(columns, fields.values())]
    return pa.RecordBatch.from_arrays(arrays, names=list(fields))


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only few texts are unpacked at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes together, or that hold a single longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right"))
            last = min(max(last, first + 1), first + ROWS_AT_ONCE)
            yield batch.slice(first, last - first)
            first = last


def add_columns(
    df: DataFrame, inputs: Sequence[str], outputs: dict[str, str], start: Callable[[], Callable]
) -> DataFrame:
    """``df`` with the columns ``outputs`` (name to Spark type) computed from ``inputs``.

    ``start()`` runs once per task and returns a function that takes one list
    per input column and returns one list per output column.  All other
    columns pass through; a column already named like an output is replaced.
    """
    kept = df.drop(*[c for c in outputs if c not in inputs])
    new = {name: kind for name, kind in outputs.items()}
    passed = [f for f in kept.schema.fields if f.name not in new]
    schema = StructType(passed + StructType.fromDDL(ddl(new)).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in slices(batches):
            columns = compute(*[batch.column(name).to_pylist() for name in inputs])
            made = record_batch(new, columns)
            names = [f.name for f in passed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in names] + made.columns, names=names + list(new)
            )

    return kept.mapInArrow(run, schema)
