"""Arrow helpers shared by the text operators: bounded slices of whole texts, and result batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


def whole_text(column: str) -> Column:
    """The text itself; a null text counts as the empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` text bytes, so Python never holds more than one
    slice of decoded words. A longer text is a slice of its own; no text is ever cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
            yield batch.slice(int(start), int(end - start))


def record_batch(schema: str, columns: list) -> pa.RecordBatch:
    """A result batch; ``schema`` is the DDL of the operator's output, in column order."""
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
             "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    fields = [field.strip().split(" ") for field in schema.split(",")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, types[kind])
              for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays([a.cast(types[k]) for a, (_, k) in zip(arrays, fields, strict=True)],
                                      names=[name for name, _ in fields])


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the two columns that the text operators read; other columns never reach Python."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
