"""Pack many short keys and their values into one compressed blob that Spark shuffles as one row.

Using one row per key would take several times the space of the key itself.
"""

from collections.abc import Callable, Iterable, Iterator
from operator import attrgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.batches import to_list_array

BLOCK_BYTES = 32 * 2**20
_SEPARATOR = "\n"

T = TypeVar("T")


def iter_blocks(
    items: Iterable[T], size_of: Callable[[T], int] = attrgetter("nbytes")
) -> Iterator[list[T]]:
    """Yield consecutive ``items`` in blocks of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_of(item)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def to_compressed_arrow(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def decompress(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``to_compressed_arrow``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_py(), options=options).read_all()


def pack(table: pa.Table) -> pa.RecordBatch:
    """Compress each ``bucket``'s rows into one ``pack``. A ``key`` must not contain a newline."""
    bucket_ids = table["bucket"].to_numpy()
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    sorted_table = table.drop_columns("bucket").take(
        np.argsort(bucket_ids, kind="stable")
    )
    list_columns = {
        name: to_list_array(
            sorted_table[name].combine_chunks(), bucket_sizes[nonempty_buckets]
        )
        for name in sorted_table.column_names
    }
    joined_keys = pc.binary_join(
        list_columns["key"], pa.scalar(_SEPARATOR, table["key"].type)
    )
    grouped = pa.table(list_columns | {"key": joined_keys})
    packs = [
        to_compressed_arrow(grouped.slice(index, 1))
        for index in range(len(nonempty_buckets))
    ]
    return pa.record_batch(
        {"bucket": nonempty_buckets, "pack": pa.array(packs, pa.binary())}
    )


def unpack(value: pa.BinaryScalar) -> pa.Table:
    """Restore the rows of one pack in their original order."""
    grouped = decompress(value)
    list_columns = {name: grouped[name] for name in grouped.column_names}
    list_columns["key"] = pc.split_pattern(list_columns["key"], _SEPARATOR)
    return pa.table(
        {name: pc.list_flatten(values) for name, values in list_columns.items()}
    )
