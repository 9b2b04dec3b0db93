"""Pass rows to Python tasks as Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets
from tallyhouse.operators.frames import union_all

BATCH_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and flatten the results."""
    return df.mapInArrow(
        lambda batches: chain.from_iterable(map(func, batches)),
        from_arrow_schema(schema),
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Batches],
    schema: pa.Schema,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but with about ``batch_bytes`` of whole texts per batch.

    The ``text`` column is passed as UTF-8 bytes, with nulls replaced by empty bytes.
    """

    def process_in_chunks(batch: pa.RecordBatch) -> Batches:
        for chunk in split_text_batch(batch, batch_bytes):
            yield from func(chunk)

    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return map_batches(df.withColumn("text", text_bytes), process_in_chunks, schema)


def split_text_batch(batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split a batch into chunks with about ``batch_bytes`` in their ``text`` column."""
    return split_batch(batch, pc.binary_length(batch["text"]).to_numpy(), batch_bytes)


def split_batch(batch: pa.RecordBatch, weights: np.ndarray, limit: int) -> Batches:
    """Split a batch into chunks of total weight at most ``limit``, excluding their last row."""
    for start, end in pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit)):
        yield batch[start:end]


def group_batches(batches: Batches, keys: Sequence[str]) -> Iterator[Batches]:
    """Group consecutive rows by ``keys``. Consume each group's batches before the next group."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(run_offsets(*columns)):
                yield [column[start] for column in columns], batch[start:end]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)


def streaming_cogroup(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``func`` with each key's ``buffered_df`` rows and a stream of its ``streamed_df`` rows.

    Unlike a regular cogroup, only the buffered rows of a key have to fit in memory. Keys with no
    buffered rows are skipped.
    """

    def process_partition(batches: Batches) -> Batches:
        for group in group_batches(batches, keys):
            buffer, stream_head = [], []
            for batch in group:
                stream_start = batch["is_guest"].false_count
                buffer.append(batch[:stream_start])
                if stream_start < len(batch):
                    stream_head.append(batch[stream_start:])
                    break
            if len(buffered_batch := pa.concat_batches(buffer)):
                yield from func(buffered_batch, chain(stream_head, group))

    sides = [(buffered_df, False), (streamed_df, True)]
    tagged = union_all(
        df.withColumn("is_guest", lit(is_streamed)) for df, is_streamed in sides
    )
    sorted_df = tagged.repartition(*keys).sortWithinPartitions(*keys, "is_guest")
    return sorted_df.mapInArrow(process_partition, from_arrow_schema(schema))


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the offsets that delimit its lists."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each segment to bytes so it is shuffled as a single value."""
    return [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())]


def unpack_segments(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack_segments` back into values and offsets."""
    blobs = column.to_pylist()
    values = np.frombuffer(b"".join(blobs), dtype)
    return values, lengths_to_offsets([len(blob) // values.itemsize for blob in blobs])
