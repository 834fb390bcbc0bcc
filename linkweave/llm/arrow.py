"""Column functions that run Python code on texts in Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

#: Texts turned into Python objects at a time, and their bytes together unless a single text has more.
SLICE_ROWS = 500
SLICE_BYTES = 1 << 20


def release_memory() -> None:
    """Give the memory of a finished task back to the system.

    Python workers wait for further tasks, several for each core if a plan has
    several Python steps, and would keep it all that time.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(texts: pa.Array, rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of up to ``rows`` texts and ``size`` bytes, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        most = (ends[start - 1] if start else 0) + size
        stop = min(start + rows, int(np.searchsorted(ends, most, "right")))
        yield texts.slice(start, max(1, stop - start))
        start = max(start + 1, stop)


def text_function(start: Callable[[], Callable[[list], list]], returns: str) -> Callable[..., Column]:
    """A column function of one text column.

    ``start`` runs once in each task and gives the function that maps a list of
    texts (``None`` for null) to a list of as many values of type ``returns``.
    """
    kind = to_arrow_type(_parse_datatype_string(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            for part in text_slices(batch):
                yield pa.array(work(part.to_pylist()), kind)
        work = batch = part = None
        release_memory()

    return F.arrow_udf(run, returns)


def row_function(work: Callable, returns: str) -> Callable[..., Column]:
    """A column function of a text column and further ones; ``work`` gets the values of one row."""
    kind = to_arrow_type(_parse_datatype_string(returns))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            start = 0
            for texts in text_slices(columns[0]):
                rows = zip(*[c.slice(start, len(texts)).to_pylist() for c in columns], strict=True)
                yield pa.array([work(*row) for row in rows], kind)
                start += len(texts)
        columns = texts = rows = None
        release_memory()

    return F.arrow_udf(run, returns)


def each(work: Callable) -> Callable[[list], list]:
    """Turn a function of one text into one of a list of texts."""
    return lambda texts: [work(t) for t in texts]
