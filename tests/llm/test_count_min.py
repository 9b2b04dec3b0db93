"""Check that shuffle volume scales with item count, regardless of block and shard counts."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.count_min import HashRangePartitioner
from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tests.llm.corpora import documents, make_corpus_with_duplicates
from tests.support import collect_rows

BLOCK = pa.table({"block": [7]})


def test_partitioner_skips_empty_shards():
    hashes = np.array([0, 1, 1 << 63, (1 << 64) - 1], np.uint64)
    (shard, block), offsets = HashRangePartitioner(6_000_000).address(BLOCK, hashes)
    assert shard.tolist() == [0, 3_000_000, 5_999_999]
    assert block.tolist() == [7, 7, 7] and offsets.tolist() == [0, 2, 3, 4]


def test_empty_block_emits_no_rows():
    (shard, block), offsets = HashRangePartitioner(5).address(
        BLOCK, np.zeros(0, np.uint64)
    )
    assert len(shard) == len(block) == 0 and offsets.tolist() == [0]


def test_result_is_unchanged_with_more_shards_than_items_per_block(spark):
    df = documents(spark, make_corpus_with_duplicates(1))
    expected, actual = (
        collect_rows(
            remove_repeated_windows(df, block_bytes=size), "doc_id", "n_removed", "text"
        )
        for size in (1 << 20, 16)
    )
    assert actual == expected
