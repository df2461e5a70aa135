"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def release_memory() -> None:
    """Give freed memory back to the system, as Arrow and the C library keep it for later use."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # other C libraries have no such function
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, after which the worker gives back the memory that it took.

    Spark keeps Python workers for later tasks.  What an idle one still holds
    is missing from the executor's other work.
    """
    def finished(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_memory()

    return finished


def map_columns(df: DataFrame, columns: dict[str, str], function: Callable[[dict[str, list]], Iterable[dict]],
                schema: T.StructType | str) -> DataFrame:
    """Run ``function`` over batches of ``df``.

    ``columns`` maps argument names to columns of ``df``.  The function gets a
    dict of Python lists per batch and yields dicts of equally long lists or
    arrays, one per field of ``schema``.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for out in function(dict(zip(columns, (c.to_pylist() for c in batch.columns), strict=True))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[name], type=arrow.field(name).type) for name in names], schema=arrow)

    return df.select(*[df[c].alias(name) for name, c in columns.items()]).mapInArrow(run, schema)
