"""Helpers for Arrow UDFs that process a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 19

Converter = Callable[[list[str]], Sequence | pa.Array]


def iter_batch_slices(
    values: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_size`` bytes (for strings) or elements (for lists).

    Values are never split, so an oversized value produces a larger slice.
    """
    if len(values):
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
        )
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
        yield from (slice(start, stop) for start, stop in pairwise(offsets))


def make_text_udf(
    converter_factory: Callable[[], Converter],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a batch text converter in an Arrow UDF. Each task calls ``converter_factory`` once.

    The converter receives nulls as empty strings and must return one value per input string.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = converter_factory()
        for texts in batches:
            for row_slice in iter_batch_slices(texts, slice_bytes):
                values = convert([text or "" for text in texts[row_slice].to_pylist()])
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    text_udf = F.arrow_udf(convert_texts, spark_type)
    return lambda text: text_udf(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths, without copying them."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
