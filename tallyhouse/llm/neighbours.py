"""Approximate nearest neighbour search by inner product.

The index's inverted lists are concatenated and split into equal-sized *shards*, so small lists
share a task and large ones span many. Each query is routed to the shards of the lists it probes,
where :mod:`~tallyhouse.llm.dimension_scan` prunes candidates early using partial distances.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, floor, get, lit, pmod, row_number, xxhash64

from tallyhouse.llm.arrays import run_offsets, expand_segments
from tallyhouse.llm.batches import (
    Batches,
    flatten_lists,
    map_batches,
    streaming_cogroup,
    split_batch,
)
from tallyhouse.llm.dimension_scan import (
    TopKCandidates,
    inner_products,
    compute_pruning_thresholds,
    prune_candidates,
)
from tallyhouse.llm.tables import stored
from tallyhouse.llm.vector_index import (
    IndexGeometry,
    VectorIndex,
    sample_vectors,
    to_matrix,
    select_valid_vectors,
)
from tallyhouse.operators.joins import lookup

# A task compares this many queries with this many candidates at a time.
_TILE_SIZE = 512

_ROUTES_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "shard": pa.int64(),
        "lists": pa.list_(pa.int32()),
    }
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    significance: float = 0.002,
    trial_queries: int = 256,
    max_shard_size: int = 8192,
) -> DataFrame:
    """Find the approximate top ``k`` indexed rows by inner product for each query.

    ``queries`` has ``vec_id`` and ``embedding``. Only valid vectors of the index's dimension are
    used, and a query never matches its own id. Up to ``trial_queries`` queries are first answered
    by brute force to estimate how many lists must be probed to reach the target ``recall``.
    ``significance`` bounds the probability that a single partial distance test prunes a true
    neighbour. Each task holds at most about ``max_shard_size`` rows.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, which is exact in double
    precision on the original vectors. Ties are broken by smaller id. A query always probes enough
    lists to find ``k`` rows, and returns all rows if there are fewer. Either input may be empty.
    """
    geometry, offsets = index.geometry, index.offsets
    valid_queries = stored(select_valid_vectors(queries, len(geometry.rotation)))
    probes = 1
    if n_queries := valid_queries.count():
        probes = _estimate_num_probes(
            index, sample_vectors(valid_queries, n_queries, trial_queries), k, recall
        )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shard_size = min(
        max_shard_size, max(_TILE_SIZE, math.ceil(offsets[-1] / parallelism))
    )
    route = partial(_route_queries, geometry, offsets, shard_size, probes, k)
    start, end = (get(lit(offsets.tolist()), col("list") + step) for step in (0, 1))
    slot = start + pmod(xxhash64("vec_id"), end - start)
    shards = index.rows.withColumn("shard", floor(slot / shard_size))
    block_widths = [block.shape[1] for block in geometry.blocks(geometry.centres)]
    search = partial(
        _search_shard,
        geometry,
        compute_pruning_thresholds(block_widths, significance),
        k,
    )
    return _select_top_k(
        streaming_cogroup(
            shards,
            map_batches(valid_queries, route, _ROUTES_SCHEMA),
            ["shard"],
            search,
            _NEIGHBOURS_SCHEMA,
        ),
        k,
    )


def measure_recall(
    index: VectorIndex, neighbours: DataFrame, k: int = 20, sample_size: int = 1000
) -> float:
    """Measure recall@k of ``neighbours`` against brute force on up to ``sample_size`` queries.

    The queries must be rows of the index. Returns 1 if there is nothing to evaluate.
    """
    query_ids = neighbours.select(col("query_id").alias("vec_id")).distinct()
    queries = stored(
        lookup(index.rows.select("vec_id", "vector"), query_ids, ["vec_id"])
    )
    if not (n_queries := queries.count()):
        return 1.0
    ground_truth = stored(
        _brute_force_search(index, sample_vectors(queries, n_queries, sample_size), k)
    )
    return (
        ground_truth.join(neighbours, ["query_id", "vec_id"], "left_semi").count()
        / ground_truth.count()
    )


def _to_neighbour_batch(query_ids: np.ndarray, top_k: TopKCandidates) -> pa.RecordBatch:
    return pa.record_batch(
        [query_ids[top_k.query], top_k.ids, top_k.scores], schema=_NEIGHBOURS_SCHEMA
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _brute_force_search(
    index: VectorIndex, queries: pa.RecordBatch, k: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small query batch in one full scan of the index."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])

    def scan_batch(batch: pa.RecordBatch) -> Batches:
        top_k = TopKCandidates(len(query_ids), k)
        for rows in split_batch(batch, np.ones(len(batch), int), _TILE_SIZE):
            ids = rows["vec_id"].to_numpy()
            scores = query_vectors @ to_matrix(rows["vector"]).T
            query_idx, row_idx = np.nonzero(
                (scores >= top_k.bar[:, None]) & (query_ids[:, None] != ids)
            )
            top_k.offer(query_idx, ids[row_idx], scores[query_idx, row_idx])
        yield _to_neighbour_batch(query_ids, top_k)

    return _select_top_k(
        map_batches(
            index.rows.select("vec_id", "vector"), scan_batch, _NEIGHBOURS_SCHEMA
        ),
        k,
    )


def _estimate_num_probes(
    index: VectorIndex, query_sample: pa.RecordBatch, k: int, recall: float
) -> int:
    query_sample = query_sample.sort_by("vec_id")
    ground_truth = stored(_brute_force_search(index, query_sample, k))
    ground_truth = lookup(
        index.rows.select("vec_id", "list"), ground_truth, ["vec_id"]
    ).toArrow()
    if not len(ground_truth):
        return 1
    _, directions = index.geometry.place(to_matrix(query_sample["vector"]))
    list_ranks = np.argsort(index.geometry.lists_by_nearness(directions), axis=1) + 1
    query_idx = np.searchsorted(
        query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return int(
        np.quantile(
            list_ranks[query_idx, ground_truth["list"].to_numpy()],
            recall,
            method="higher",
        )
    )


def _route_queries(
    geometry: IndexGeometry,
    offsets: np.ndarray,
    shard_size: int,
    probes: int,
    k: int,
    batch: pa.RecordBatch,
) -> Batches:
    """Yield one row per query and target shard, with the lists to probe in that shard."""
    list_sizes = np.diff(offsets)
    first_shard = offsets[:-1] // shard_size
    n_shards = np.where(
        list_sizes > 0, (offsets[1:] - 1) // shard_size - first_shard + 1, 0
    )
    for queries in split_batch(
        batch, np.full(len(batch), n_shards.sum() + 1), _TILE_SIZE * 64
    ):
        nearest_lists = geometry.lists_by_nearness(
            geometry.place(to_matrix(queries["vector"]))[1]
        )
        rows_before = (
            np.cumsum(list_sizes[nearest_lists], axis=1) - list_sizes[nearest_lists]
        )
        query_idx, list_rank = np.nonzero(
            (np.arange(len(list_sizes)) < probes) | (rows_before <= k)
        )
        probe_idx, shard_offset = expand_segments(
            n_shards[nearest_lists[query_idx, list_rank]]
        )
        query_idx, list_ids = (
            query_idx[probe_idx],
            nearest_lists[query_idx, list_rank][probe_idx],
        )
        shard = first_shard[list_ids] + shard_offset

        order = np.lexsort((shard, query_idx))
        group_offsets = run_offsets(query_idx[order], shard[order])
        group_starts = order[group_offsets[:-1]]
        probed_lists = pa.ListArray.from_arrays(group_offsets, list_ids[order])
        columns = [
            *queries.take(query_idx[group_starts]).columns,
            shard[group_starts],
            probed_lists,
        ]
        yield pa.record_batch(columns, schema=_ROUTES_SCHEMA)


def _search_shard(
    geometry: IndexGeometry,
    limits: np.ndarray,
    k: int,
    shard: pa.RecordBatch,
    guests: Batches,
) -> Batches:
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    ids, list_ids, norms = (
        shard[name].to_numpy() for name in ("vec_id", "list", "length")
    )
    vectors, *blocks = (
        to_matrix(shard[name]) for name in ("vector", *geometry.block_names)
    )
    tile_offsets = run_offsets(
        list_ids, expand_segments(np.diff(run_offsets(list_ids)))[1] // _TILE_SIZE
    )

    def search_batch(queries: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = to_matrix(queries["vector"])
        query_norms, directions = geometry.place(query_vectors)
        probed_lists, offsets = flatten_lists(queries["lists"])
        probe_query_idx, _ = expand_segments(np.diff(offsets))
        top_k = TopKCandidates(len(queries), k)
        for start, end in pairwise(tile_offsets):
            active = probe_query_idx[probed_lists == list_ids[start]]
            # Maximum squared distance between unit vectors for a candidate to enter the top k.
            radii = 2 - 2 * (top_k.bar / query_norms)[active, None] / norms[start:end]
            tile = [block[start:end] for block in blocks]
            query_idx, row_idx = prune_candidates(
                geometry.blocks(directions[active]), tile, radii, limits
            )
            not_self = query_ids[active[query_idx]] != ids[start + row_idx]
            query_idx = active[query_idx[not_self]]
            row_idx = start + row_idx[not_self]
            top_k.offer(
                query_idx,
                ids[row_idx],
                inner_products(query_vectors, query_idx, vectors, row_idx),
            )
        return _to_neighbour_batch(query_ids, top_k)

    for batch in guests:
        yield from map(
            search_batch, split_batch(batch, np.ones(len(batch), int), _TILE_SIZE)
        )
