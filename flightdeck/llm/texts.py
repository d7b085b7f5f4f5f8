"""Measures of whole texts, taken in slices of bounded size inside Arrow tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A slice ends with the text that takes it past so many bytes.
SLICE_BYTES = 2 << 20


def per_text(docs: DataFrame, text_col: str, start: Callable[[], Callable[[pa.Array], dict]], columns: str, keep: list[str] | None = None, slice_bytes: int | None = None) -> DataFrame:
    """Add columns that depend on each text alone.

    start() runs once in each task and returns a function from texts to new columns. The
    result has the struct row, with the input columns named in keep (all, if not given), and
    the new columns, so no input column can clash with a new one. A null text is empty. The
    function sees texts of about slice_bytes at once (by default SLICE_BYTES).
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("row")
    rows = docs.select(row, F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            for begin, end in cuts(batch["text"], slice_bytes):
                part = batch.slice(begin, end - begin)
                found = measure(part["text"])
                yield pa.RecordBatch.from_arrays([part["row"], *(pa.array(x) if not isinstance(x, pa.Array) else x for x in found.values())], ["row", *found])
        give_back_memory()

    return rows.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Return freed memory to the machine; else the Python process, which outlives its task, keeps it from later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)


def cuts(texts: pa.Array, slice_bytes: int | None = None) -> Iterator[tuple[int, int]]:
    """Row ranges of about slice_bytes (by default SLICE_BYTES) of text each."""
    used = begin = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        used += size
        if used >= (slice_bytes or SLICE_BYTES):
            yield begin, i + 1
            used, begin = 0, i + 1
    if begin < len(texts):
        yield begin, len(texts)
