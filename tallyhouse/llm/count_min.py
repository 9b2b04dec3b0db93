"""A distributed count-min sketch whose size scales with the corpus.

The sketch (Cormode and Muthukrishnan, 2005) is hash-partitioned into *shards*, and the corpus into
*blocks* of deduplicated texts. Each block builds a sparse sketch with a four-byte address and a
count per distinct item, so a frequent item costs no more than a rare one. Each shard merges its
part of all block sketches and returns to each block the estimates for that block's addresses.
Nothing is broadcast, and the error is independent of corpus size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, expr, first, shiftright, substring
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import mix64, run_offsets, hash_to_range
from tallyhouse.llm.batches import Batches, map_texts, pack_segments, unpack_segments
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.session import shuffle_partitions

BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARD = 4

# With these sketch dimensions, about 1% of items that occur once are overestimated.
DEPTH = 3
CELLS_PER_ITEM = 4

# Blocks use saturating 8-bit counters. Shards sum them in chunks.
_MAX_COUNT = 255
_CHUNK_SIZE = 1 << 16

_TEXTS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "first_id": pa.int64(),
        "copies": pa.int64(),
        "text": pa.binary(),
    }
)
_SKETCHES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int32(),
        "addresses": pa.binary(),
        "counts": pa.binary(),
    }
)
_ESTIMATES_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int32(), "levels": pa.binary()}
)

LevelLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class HashRangePartitioner:
    """Partitions the 64-bit hash space into ``count`` equal ranges."""

    count: int

    def address(
        self, block: pa.Table, sorted_hashes: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the ``shard`` and ``block`` key columns and the shard offsets into the hashes.

        Empty shards get no row; otherwise the row count would be quadratic in the corpus size.
        """
        shard = hash_to_range(sorted_hashes, self.count)
        offsets = run_offsets(shard)
        return [
            shard[offsets[:-1]],
            np.full(len(offsets) - 1, block["block"][0].as_py()),
        ], offsets


@dataclass(frozen=True)
class Blocks:
    """The deduplicated texts of a corpus, shuffled once into blocks reused by several passes.

    Each task receives a block as a table sorted by ``key``, with columns ``block``, ``text``
    (bytes), ``copies`` (occurrence count) and ``first_id`` (minimum document ID). Blocks are
    range-partitioned by key in ascending order.
    """

    texts: DataFrame
    shards: HashRangePartitioner

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Deduplicate and partition ``doc_id`` and ``text`` rows by their digest column ``key``."""
        total_bytes = documents.agg(
            expr("sum(nvl(octet_length(text), 0) + length(key))")
        ).first()[0]
        min_blocks = shuffle_partitions(documents.sparkSession)
        num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), min_blocks)
        key_prefix = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long")
        block_id = shiftright(key_prefix * num_blocks, 32).cast("int")

        combined = map_texts(
            documents, _combine_duplicates, _TEXTS_SCHEMA, batch_bytes=block_bytes
        )
        texts = aggregate_by(
            combined.withColumn("block", block_id).repartition("block"),
            ["block", "key"],
            first_id=F.min("first_id"),
            copies=F.sum("copies"),
            text=first("text"),
        )
        return cls(
            texts, HashRangePartitioner(math.ceil(num_blocks / BLOCKS_PER_SHARD))
        )

    def map_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Call ``func`` with each block and the rows of ``other``, cogrouped on ``block``."""
        cogrouped = self.texts.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, matches: func(block.sort_by("key"), matches),
            from_arrow_schema(schema),
        )

    def map_with_estimates(
        self,
        extract_items: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, LevelLookup], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Sketch the 64-bit items extracted from all blocks, then call ``func`` with each block.

        ``func`` also receives a lookup function, which must be given all of that block's items and
        returns their *levels*: ``floor(log2(n))``, where ``n`` is the estimated corpus-wide count.
        Estimates below 255 never undercount, so level 0 guarantees that an item occurs once.
        """
        shards = self.shards

        def build_sketch(block: pa.Table) -> pa.Table:
            hashes, counts = np.unique(extract_items(block), return_counts=True)
            key_columns, offsets = shards.address(block, hashes)
            entries = hashes.astype(np.uint32), np.minimum(counts, _MAX_COUNT).astype(
                np.uint8
            )
            packed_columns = [pack_segments(values, offsets) for values in entries]
            return pa.table([*key_columns, *packed_columns], schema=_SKETCHES_SCHEMA)

        def apply_estimates(block: pa.Table, block_estimates: pa.Table) -> pa.Table:
            levels, _ = unpack_segments(
                block_estimates.sort_by("shard")["levels"], np.uint8
            )
            return func(
                block, lambda hashes: levels[np.unique(hashes, return_inverse=True)[1]]
            )

        sketches = self.texts.groupBy("block").applyInArrow(
            build_sketch, from_arrow_schema(_SKETCHES_SCHEMA)
        )
        estimates = sketches.groupBy("shard").applyInArrow(
            _merge, from_arrow_schema(_ESTIMATES_SCHEMA)
        )
        return self.map_with(estimates, apply_estimates, schema)


def estimate_counts(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min table one row at a time and return the estimate for each address."""
    counters = np.empty(CELLS_PER_ITEM * len(addresses), np.uint32)
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    cells = np.empty(len(addresses), np.uint32)
    chunks = [
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, len(addresses), _CHUNK_SIZE)
    ]
    for row in range(DEPTH):
        counters.fill(0)
        for chunk in chunks:
            cells[chunk] = hash_to_range(
                mix64(addresses[chunk].astype(np.uint64) + (row << 32)), len(counters)
            )
            np.add.at(counters, cells[chunk], counts[chunk].astype(np.uint32))
        for chunk in chunks:
            np.minimum(estimates[chunk], counters[cells[chunk]], out=estimates[chunk])
    return estimates


def _merge(sketches: pa.Table) -> pa.Table:
    addresses, offsets = unpack_segments(sketches["addresses"], np.uint32)
    counts, _ = unpack_segments(sketches["counts"], np.uint8)
    levels = np.log2(estimate_counts(addresses, counts), dtype=np.float32).astype(
        np.uint8
    )
    columns = [sketches["shard"], sketches["block"], pack_segments(levels, offsets)]
    return pa.table(columns, schema=_ESTIMATES_SCHEMA)


def _combine_duplicates(batch: pa.RecordBatch) -> Batches:
    """Pre-aggregate a batch to one row per key so heavily duplicated texts do not skew a block."""
    order = pc.sort_indices(batch, [("key", "ascending"), ("doc_id", "ascending")])
    offsets = run_offsets(batch["key"].take(order).to_numpy(zero_copy_only=False))
    first_rows = batch.take(order.take(offsets[:-1]))
    columns = [
        first_rows["key"],
        first_rows["doc_id"],
        np.diff(offsets),
        first_rows["text"],
    ]
    yield pa.record_batch(columns, schema=_TEXTS_SCHEMA)
