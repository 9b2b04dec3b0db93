"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering (Chaudhuri et al., 2006): similar sets must share a token in their *prefixes*,
the rarest few tokens of each. Sets with overlapping prefixes are partitioned into *cells* of
bounded size, each indexed by a trie. A set is compared within its own cell, then probes other cells
that contain one of its prefix tokens. Probes that could only find sets already in its component
are skipped, so the cost of a large near-duplicate cluster is linear in its size, not quadratic.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import find_component_roots
from tallyhouse.llm.batches import (
    Batches,
    flatten_lists,
    streaming_cogroup,
    split_batch,
)
from tallyhouse.llm.count_min import BLOCK_BYTES, Blocks
from tallyhouse.llm.set_trie import TokenSets, SetTrie
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.llm.tables import (
    wrap_rows_in_struct,
    digest,
    document_key,
    stored,
    text_key,
)
from tallyhouse.llm.words import NON_SPACE_WORD_PATTERN
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.latest import first_per_key

SETS_PER_CELL = 128

# A set uses one slot of a cell's capacity per this many tokens.
_TOKENS_PER_PLACE = 2048
# Probe batches are sized so that trie tokens times probe sets stays below this limit.
_PROBE_BUDGET = 1 << 24
_EDGES_PER_TASK = 1 << 20

_CELL_KEYS = ["home", "part"]
_EDGES_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
_LINKS_SCHEMA = _EDGES_SCHEMA.append(pa.field("matches", pa.int64()))


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    cell_sets: int = SETS_PER_CELL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find connected components of documents linked by a similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``width`` words, or by one shingle if
    it is shorter than that. Words are split on ASCII whitespace, with A-Z lowercased.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the minimum
    id in the component. ``count_links`` adds ``n_links``, the number of other similar rows, which
    requires comparing every pair of distinct texts in a component.

    A null or blank text has no shingles and forms its own component. Rows with a null id are linked
    normally, and ``component_id`` is null if all ids in the component are. Duplicate rows count as
    copies. Other columns are ignored, and empty input returns no rows.
    """
    rows = _with_dedup_key(documents)
    texts = _group_texts(
        Blocks.of(rows, block_bytes), width, threshold, count_links, cell_sets
    )
    component_ids = aggregate_by(texts, ["component"], component_id=F.min("first_id"))
    labelled = lookup(
        rows.drop("text"), lookup(texts, component_ids, ["component"]), ["key"]
    )
    return labelled.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each component of :func:`jaccard_components`.

    Null ids sort last, and identical rows are deduplicated.
    """
    texts = _group_texts(
        Blocks.of(_with_dedup_key(documents)), width, threshold, False, SETS_PER_CELL
    )
    representatives = first_per_key(
        texts, ["component"], [asc_nulls_last("first_id"), col("key")]
    )
    rows = wrap_rows_in_struct(documents, key=_dedup_key())
    deduplicated = first_per_key(rows, ["key"], [asc_nulls_last("row.doc_id")])
    return lookup(deduplicated, stored(representatives.select("key")), ["key"]).select(
        "row.*"
    )


def _dedup_key() -> Column:
    """Return a key shared by identical texts, or a per-document key for texts with no words."""
    return when(col("text").rlike(NON_SPACE_WORD_PATTERN), text_key()).otherwise(
        digest(document_key())
    )


def _with_dedup_key(documents: DataFrame) -> DataFrame:
    return project(
        documents, "text", doc_id=col("doc_id").cast("long"), key=_dedup_key()
    )


def _group_texts(
    blocks: Blocks, width: int, min_similarity: float, count_links: bool, cell_sets: int
) -> DataFrame:
    """Return ``key``, ``first_id``, ``n_shingles`` and ``component`` for each distinct text."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator()
    texts = stored(build_shingle_sets(blocks, width, threshold))
    sets = texts.where("size(tokens) > 0").select("node", "size", "copies", "tokens")
    prefixes = _explode_prefix_tokens(sets, threshold)
    cells = stored(_assign_cells(prefixes, cell_sets))

    def find_links(residents: DataFrame, probes: DataFrame) -> DataFrame:
        build_sets, probe_sets = (
            lookup(assignments, sets, ["node"]) for assignments in (residents, probes)
        )
        return stored(
            streaming_cogroup(
                build_sets,
                probe_sets,
                _CELL_KEYS,
                partial(_join_cell, threshold),
                _LINKS_SCHEMA,
            )
        )

    if count_links:
        postings = lookup(prefixes, cells, ["node"])
        links = find_links(cells, _route_probes(postings, postings))
        components = _compute_components(links)
        match_counts = aggregate_by(links, ["node"], matches=F.sum("matches"))
        n_links = expr("IF(size = 0, 0, nvl(matches, 0) + copies - 1)")
        texts = lookup(texts, match_counts, ["node"], "left").withColumn(
            "n_links", n_links
        )
    else:
        # First link cells with the same ``home`` along a binary tree: each probes its parent.
        parent_probes = cells.where("part > 0").withColumn("part", expr("part div 2"))
        links = find_links(cells, parent_probes)
        components = _compute_components(links)
        postings = lookup(prefixes, _with_component(cells, components), ["node"])
        probes = stored(_route_probes(_exclude_largest_component(postings), postings))
        if not probes.isEmpty():
            probed_cells = lookup(
                cells, probes.select(*_CELL_KEYS).distinct(), _CELL_KEYS
            )
            components = _compute_components(
                links.union(find_links(probed_cells, probes))
            )
    return (
        _with_component(texts, components)
        .withColumnRenamed("size", "n_shingles")
        .drop("tokens")
    )


def _explode_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per ``token`` that could be a set's first overlap with a similar set.

    ``reach`` is the maximum size of a similar set whose overlap starts at that token.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    prefix = expr(f"slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))")
    prefix_tokens = sets.select(
        "node",
        "size",
        size("tokens").alias("held"),
        posexplode(prefix).alias("place", "token"),
    )
    max_match_size = expr(
        f"bigint(held - place) * {numerator + denominator} div {numerator} - size"
    )
    return project(prefix_tokens, "node", "size", "held", "token", reach=max_match_size)


def _assign_cells(prefixes: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set to a cell, keyed by ``home`` and ``part``.

    ``home`` is the minimum node sharing a prefix token, and ``part`` is a hash bucket within it.
    """
    min_nodes = aggregate_by(prefixes, ["token"], home=F.min("node"))
    assignments = aggregate_by(
        lookup(prefixes, min_nodes, ["token"]),
        ["node"],
        home=F.min("home"),
        places=ceil(F.max("held") / _TOKENS_PER_PLACE),
    )
    assignments = stored(assignments)
    part_counts = aggregate_by(
        assignments, ["home"], parts=ceil(F.sum("places") / cell_sets)
    )
    part = pmod(xxhash64("node"), col("parts"))
    return project(
        lookup(assignments, part_counts, ["home"]), "node", "home", part=part
    )


def _exclude_largest_component(postings: DataFrame) -> DataFrame:
    """Drop postings in each token's largest component.

    At least one side of every unconnected pair remains.
    """
    posting_counts = aggregate_by(postings, ["token", "component"], holders=count("*"))
    token_stats = aggregate_by(
        posting_counts,
        ["token"],
        largest=F.max(struct("holders", "component"))["component"],
        components=count("*"),
    )
    return lookup(postings, token_stats.where("components > 1"), ["token"]).where(
        "component <> largest"
    )


def _route_probes(probe_postings: DataFrame, postings: DataFrame) -> DataFrame:
    """Route each set in ``probe_postings`` to other cells where a prefix token could start a match.

    Parts are encoded as bitmasks, 64 per ``bundle``, and only exploded after deduplication.
    """
    token_index = aggregate_by(
        postings.withColumn("bundle", expr("part div 64")),
        ["token", "home", "bundle"],
        parts=expr("bit_or(shiftleft(1L, int(part % 64)))"),
        least_size=F.min("size"),
        most_reach=F.max("reach"),
    )
    probe_tokens = project(
        probe_postings, "token", "node", "size", "reach", own=struct(*_CELL_KEYS)
    )
    candidates = lookup(probe_tokens, token_index, ["token"]).where(
        "reach >= least_size AND size <= most_reach"
    )
    part_masks = aggregate_by(
        candidates, ["node", "own", "home", "bundle"], parts=bit_or("parts")
    )
    parts_expr = "filter(sequence(64 * bundle, 64 * bundle + 63), (_, bit) -> getbit(parts, bit) = 1)"
    probes = part_masks.withColumn("part", explode(expr(parts_expr)))
    return probes.where(struct(*_CELL_KEYS) != col("own")).select("node", *_CELL_KEYS)


def _join_cell(
    threshold: Fraction, residents: pa.RecordBatch, guests: Batches
) -> Batches:
    """Probe a cell's trie with its own sets (``residents``) and those routed to it (``guests``).

    Matching pairs are reduced within the task. Each linked ``node`` gets an edge to ``other``, the
    minimum node in its local component, and ``matches``, the number of rows of other texts that it
    matched as a probe.
    """

    def to_token_sets(rows: pa.RecordBatch) -> TokenSets:
        return TokenSets(*flatten_lists(rows["tokens"]), rows["size"].to_numpy())

    trie = SetTrie(to_token_sets(residents))
    probe_cost = len(trie.vocabulary) + 64 * len(residents)
    for batch in chain([residents], guests):
        for probes in split_batch(
            batch, np.full(len(batch), probe_cost), _PROBE_BUDGET
        ):
            build_idx, probe_idx = np.nonzero(
                trie.similar(to_token_sets(probes), threshold)
            )
            build_nodes = residents["node"].to_numpy()[build_idx]
            probe_nodes = probes["node"].to_numpy()[probe_idx]
            nodes, roots = find_component_roots(build_nodes, probe_nodes)
            matches = np.zeros(len(nodes), np.int64)
            copies = residents["copies"].to_numpy()[build_idx] * (
                build_nodes != probe_nodes
            )
            np.add.at(matches, np.searchsorted(nodes, probe_nodes), copies)
            yield pa.record_batch([nodes, roots, matches], schema=_LINKS_SCHEMA)


def _compute_components(links: DataFrame) -> DataFrame:
    """Compute connected components, first contracting bounded edge partitions to star graphs."""

    def contract_edges(batches: Batches) -> Batches:
        edges = pa.Table.from_batches(
            (batch.cast(_EDGES_SCHEMA) for batch in batches), _EDGES_SCHEMA
        )
        star_edges = find_component_roots(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch(list(star_edges), schema=_EDGES_SCHEMA)

    edges = links.where("node <> other").select("node", "other")
    partitioned_edges = edges.repartition(
        max(1, math.ceil(links.count() / _EDGES_PER_TASK))
    )
    return connected_components(
        partitioned_edges.mapInArrow(contract_edges, from_arrow_schema(_EDGES_SCHEMA))
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(nodes, components, ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))
