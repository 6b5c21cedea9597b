"""Apply vectorized Python functions to columns in sub-batches of bounded size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.llm.support.arrays import changes

# Processing a sub-batch takes tens of times its size in memory.
SUB_BATCH_SIZE = 1 << 20
#: Maximum number of tasks per operator. Above this limit, each task does more work sequentially.
MAX_TASKS = 1 << 16
_ROW_OVERHEAD = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit each Arrow batch to a few sub-batches, unless the session already sets a limit.

    Spark's default is up to 64 MB per batch, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SUB_BATCH_SIZE)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`configure_arrow_batch_size` and restore the session config on exit."""
    was_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    configure_arrow_batch_size(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to sub-batches of its input columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = _sub_batch_slices(sum(map(_row_sizes, columns)))
        return pa.concat_arrays(
            [function(*(column[s] for column in columns)) for s in slices]
        )

    return F.arrow_udf(apply, return_type)


def flat_map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array, pa.Array], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Flat-map ``function`` over sub-batches of the ``doc_id`` and ``text`` columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for row_slice in _sub_batch_slices(_row_sizes(texts)):
                yield function(ids[row_slice], texts[row_slice])

    return docs.select(F.col("doc_id").cast("long"), document_text()).mapInArrow(
        apply, schema
    )


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def _sub_batch_slices(sizes: np.ndarray) -> list[slice]:
    """Group consecutive rows into slices totaling about ``SUB_BATCH_SIZE`` each. No row is split."""
    starts = np.flatnonzero(changes(np.cumsum(sizes + _ROW_OVERHEAD) // SUB_BATCH_SIZE))
    return [slice(start, end) for start, end in pairwise([0, *starts[1:], len(sizes)])]
