"""An inverted file (IVF) index of randomly rotated embeddings, stored in column blocks."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.batches import Batches, map_batches, split_batch
from tallyhouse.llm.tables import stored
from tallyhouse.operators.frames import project
from tallyhouse.operators.latest import first_per_key

_SAMPLES_PER_LIST = 16
_KMEANS_STEPS = 10
_ROWS_PER_STEP = 1024


@dataclass(frozen=True)
class IndexGeometry:
    """The rotation matrix, inverted list centroids in the rotated space, and block width."""

    rotation: np.ndarray
    centres: np.ndarray
    block_width: int

    @property
    def block_names(self) -> list[str]:
        """The block column names, each suffixed with the block's first dimension."""
        return [
            f"block_{start}" for start in range(0, len(self.rotation), self.block_width)
        ]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2 norms and the rotated float32 unit vectors."""
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        norms = max_abs * np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
        return norms[:, 0], (vectors / norms @ self.rotation).astype(np.float32)

    def blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Split unit vectors into contiguous column blocks."""
        boundaries = range(self.block_width, len(self.rotation), self.block_width)
        return [
            np.ascontiguousarray(block)
            for block in np.split(unit_vectors, boundaries, axis=1)
        ]

    def lists_by_nearness(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank all inverted lists for each unit vector, nearest centroid first."""
        return np.argsort(-unit_vectors @ self.centres.T, axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """An index table with ``vec_id``, ``vector``, ``length`` (L2 norm), ``list`` and block columns.

    ``offsets`` gives the boundaries of the inverted lists as if they were concatenated.
    """

    rows: DataFrame
    geometry: IndexGeometry
    offsets: np.ndarray


def select_valid_vectors(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for rows that are valid for search.

    A valid row has a non-null ID and a finite, non-zero ``embedding`` that matches ``dimensions``,
    if given. Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    vectors = project(
        embeddings,
        vec_id=col("vec_id").cast("long"),
        vector=col("embedding").cast("array<double>"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    if dimensions is not None:
        vectors = vectors.filter(size("vector") == dimensions)
    return first_per_key(vectors, ["vec_id"], [col("vector")])


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def build_index(
    embeddings: DataFrame,
    sample_size: int = 20_000,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index the rows from :func:`select_valid_vectors` that have the most common dimensionality.

    Ties go to the higher dimensionality. About ``sqrt(n)`` centroids are fitted for ``n`` vectors,
    using spherical k-means on at most ``sample_size`` rows sampled by hash. Other columns are
    ignored, and the input may be empty.
    """
    vectors = stored(select_valid_vectors(embeddings))
    dimension_counts = vectors.groupBy(size("vector").alias("dimensions")).count()
    dimensions, n_vectors = dimension_counts.orderBy(
        desc("count"), desc("dimensions")
    ).first() or (1, 0)
    vectors = vectors.filter(size("vector") == dimensions)

    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    geometry = IndexGeometry(rotation, rotation[:1], block_width)
    if n_vectors:
        _, unit_vectors = geometry.place(
            to_matrix(sample_vectors(vectors, n_vectors, sample_size)["vector"])
        )
        n_lists = max(
            1, min(math.isqrt(n_vectors), len(unit_vectors) // _SAMPLES_PER_LIST)
        )
        geometry = IndexGeometry(
            rotation, _fit_centroids(unit_vectors, n_lists), block_width
        )

    schema = pa.schema(
        {"vec_id": pa.int64(), "vector": pa.list_(pa.float64())}
        | {"length": pa.float64(), "list": pa.int32()}
        | dict.fromkeys(geometry.block_names, pa.list_(pa.float32()))
    )
    indexed = stored(
        map_batches(vectors, partial(_index_batch, geometry, schema), schema)
    )
    list_sizes = dict(indexed.groupBy("list").count().collect())
    offsets = lengths_to_offsets(
        [list_sizes.get(list_id, 0) for list_id in range(len(geometry.centres))]
    )
    return VectorIndex(indexed, geometry, offsets)


def sample_vectors(
    vectors: DataFrame, n_vectors: int, sample_size: int
) -> pa.RecordBatch:
    """Collect the ``sample_size`` rows with the smallest ID hashes.

    ``n_vectors`` is the total row count and must be positive.
    """
    hash_fraction = shiftrightunsigned(xxhash64("vec_id"), 1) / 2.0**63
    candidates = vectors.filter(hash_fraction <= 2 * (sample_size + 32) / n_vectors)
    sample = candidates.orderBy(hash_fraction, "vec_id").limit(sample_size).toArrow()
    return sample.combine_chunks().to_batches()[0]


def _fit_centroids(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    _, unique_idx = np.unique(unit_vectors, axis=0, return_index=True)
    centroids = unit_vectors[np.sort(unique_idx)[:n_lists]]
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _index_batch(
    geometry: IndexGeometry, schema: pa.Schema, batch: pa.RecordBatch
) -> Batches:
    for chunk in split_batch(batch, np.ones(len(batch), int), _ROWS_PER_STEP):
        norms, unit_vectors = geometry.place(to_matrix(chunk["vector"]))
        list_ids = (unit_vectors @ geometry.centres.T).argmax(axis=1)
        blocks = [
            pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * block.shape[1], block.ravel()
            )
            for block in geometry.blocks(unit_vectors)
        ]
        yield pa.record_batch([*chunk.columns, norms, list_ids, *blocks], schema=schema)
