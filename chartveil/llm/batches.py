"""Apply Python functions to a text column in Arrow batches with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chartveil.session import apply_defaults

BATCH_BYTES = 2**20

# Keep text batches small because each task holds several off-heap copies of an Arrow batch.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

TextFunction = Callable[[list[str]], Sequence | pa.Array]


class MemoCache(dict):
    """Memoize ``compute`` by argument. The cache clears when full, which only affects speed."""

    def __init__(self, compute: Callable, capacity: int = 2**19) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most one item."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[list[str]]:
    """Yield batches of about ``batch_bytes`` without splitting individual texts."""
    for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield texts[batch_slice].to_pylist()


def sanitize_utf8(text: Column | str) -> Column:
    """Return valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str,
    make_batch_func: Callable[[], TextFunction],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute one value per text. Each task calls ``make_batch_func`` once for its batch function.

    Applies ``ARROW_DEFAULTS`` to the active session without overriding user settings.
    """
    apply_defaults(SparkSession.active(), ARROW_DEFAULTS)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = make_batch_func()
        for batch in batches:
            for texts in text_batches(batch, batch_bytes):
                yield pa.array(batch_func(texts), arrow_type)

    return F.arrow_udf(compute, spark_type)(sanitize_utf8(text))


def map_each_text(
    text: Column | str, func: Callable[[str], object], result_type: str
) -> Column:
    """Apply a stateless function to each text."""
    return map_texts(text, lambda: lambda texts: list(map(func, texts)), result_type)


def map_characters(text: str, char_to_int: Callable[[str], int]) -> np.ndarray:
    """Map each character to an integer, calling ``char_to_int`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        char_to_int(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return lookup[code_points]
