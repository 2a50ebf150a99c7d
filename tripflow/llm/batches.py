"""Helpers for processing text with NumPy and Arrow in size-limited batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes a batch of non-null texts and returns output columns keyed by name.
TextFunction = Callable[[pa.Array], Mapping[str, object]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``. Larger rows are not split.

    Intermediate arrays are tens of times larger than the input text and live outside the JVM heap.
    """
    spark.conf.set(_BATCH_BYTES_KEY, BATCH_BYTES)


def sanitize_text(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def with_text_columns(
    df: DataFrame, batch_fn: TextFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``batch_fn`` to the ``text`` column."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute(texts: pa.Array) -> pa.Array:
        return pa.record_batch(dict(batch_fn(texts)), arrow_schema).to_struct_array()

    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    return df.drop(*schema.names).select(
        "*", F.inline(F.array(compute(sanitize_text("text"))))
    )


def map_text_batches(
    df: DataFrame, batch_fn: TextFunction, schema_ddl: str
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of ``text``, producing any number of output rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(dict(batch_fn(batch.column(0))), arrow_schema)

    return df.select(sanitize_text("text").alias("text")).mapInArrow(
        process_batches, schema_ddl
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
