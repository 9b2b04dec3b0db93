"""Build shingle sets for a corpus, with shingles globally ordered by ascending frequency."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    segment_sums,
    sort_segments,
    expand_segments,
)
from tallyhouse.llm.count_min import Blocks, LevelLookup
from tallyhouse.llm.words import NON_SPACE, Words, hash_ngrams

# Number of low token bits that hold the shingle hash. The high bits hold its frequency level.
_HASH_BITS = 57

_SETS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "first_id": pa.int64(),
        "copies": pa.int64(),
        "node": pa.int64(),
        "size": pa.int64(),
        "tokens": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(blocks: Blocks, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per distinct text with a unique ``node`` id, set ``size`` and ``tokens``.

    Tokens are sorted ascending and exclude shingles known to occur in no other text. The list is
    empty if a set has too many such shingles to reach ``threshold`` with any other set.
    """
    return blocks.map_with_estimates(
        lambda block: _hash_shingles(block, width)[0],
        partial(_build_ordered_sets, width, threshold),
        _SETS_SCHEMA,
    )


def _hash_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and per-text offsets into it."""
    words = Words.split(block["text"], NON_SPACE, lower=True)
    word_hashes = words.hashes()
    n_words = words.counts
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets, (text_idx, positions) = lengths_to_offsets(n_shingles), expand_segments(
        n_shingles
    )
    hashes = hash_ngrams(word_hashes, width)[words.offsets[text_idx] + positions]
    for short_idx in np.flatnonzero((n_words > 0) & (n_words < width)):
        short_text_hashes = word_hashes[
            words.offsets[short_idx] : words.offsets[short_idx + 1]
        ]
        hashes[offsets[short_idx]] = hash_ngrams(short_text_hashes, width)[0]

    sort_segments(hashes, offsets)
    is_first = run_starts(text_idx, hashes)
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _build_ordered_sets(
    width: int, threshold: Fraction, block: pa.Table, levels_of: LevelLookup
) -> pa.Table:
    hashes, offsets = _hash_shingles(block, width)
    levels = levels_of(hashes)
    sizes = np.diff(offsets)
    n_shared = segment_sums(levels > 0, offsets)
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator

    keep_mask = (levels > 0) & np.repeat(is_candidate, sizes)
    tokens = levels[keep_mask].astype(np.uint64) << _HASH_BITS | hashes[keep_mask] >> (
        64 - _HASH_BITS
    )
    token_offsets = lengths_to_offsets(n_shared * is_candidate)
    sort_segments(tokens, token_offsets)

    node_ids = block["block"].to_numpy().astype(np.int64) << 32 | np.arange(len(block))
    token_lists = pa.ListArray.from_arrays(token_offsets, tokens.view(np.int64))
    columns = [
        block["key"],
        block["first_id"],
        block["copies"],
        node_ids,
        sizes,
        token_lists,
    ]
    return pa.table(columns, schema=_SETS_SCHEMA)
