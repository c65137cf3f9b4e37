"""Helpers for running NumPy code over a column in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Working arrays are about 40x the size of a slice's text; this keeps them close to CPU cache size.
SLICE_BYTES = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICES_PER_BATCH = 4

Fields = Mapping[str, Sequence | np.ndarray | pa.Array]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already configures a batch size.

    Spark's default is 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _SLICES_PER_BATCH * SLICE_BYTES)


def slice_by_size(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Split `values` into consecutive slices of about SLICE_BYTES, never splitting a value."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (values[start:end] for start, end in pairwise(offsets) if end > start)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row i holds `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def apply_text_udf(
    text: Column | str,
    schema: str,
    make_processor: Callable[[], Callable[[list[bytes]], Fields]],
) -> Column:
    """Apply an Arrow UDF to whole texts and return a struct column.

    `make_processor` runs once per task and returns a function that maps a slice of texts to one
    sequence per field of `schema`. Texts are passed as valid UTF-8, and nulls as empty bytes.
    """
    use_small_batches(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = make_processor()
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch)):
                result = process_slice(texts.to_pylist())
                columns = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    encoded = make_valid_utf8(coalesce(text, lit(""))).cast("binary")
    return arrow_udf(process_batches, return_type)(encoded)
