"""An incremental suffix index based on the logarithmic method (Bentley and Saxe, 1980).

The index consists of *levels* holding 1, 2, 4, ... batches, with at most one level of each size.
Each new batch gets its own suffix array, which is merge-joined against every level. Levels of
equal size are then compacted, like carries in a binary counter, so each suffix is rewritten only
a logarithmic number of times.

The suffix arrays are sparse (Grabowski and Raniszewski, 2015). One suffix, the minimizer, is
sampled from each ``length``-byte window based only on content, so identical windows yield suffixes
with the same prefix. About one in ``length / 2`` suffixes is sampled. Levels sort suffixes by their
first ``depth`` bytes. Suffixes that share this prefix are *ties*: they are stored separately for
:mod:`~tallyhouse.llm.suffix_ties` to sort fully, and the level keeps one entry for the prefix.
All levels use the same bucketing and sort order, so joining them requires no shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, first, inline, struct, when

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    lengths_to_offsets,
    run_offsets,
    run_starts,
    sliding_argmin,
)
from tallyhouse.llm.batches import Batches, map_texts
from tallyhouse.llm.tables import digest, document_key, frugal_settings, stored
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.files import Location

# Number of windows sampled per chunk, regardless of text length.
_STRIDE = 1 << 17

# Locates a suffix at ``position`` in document ``key``, sampled from windows in ``[start, end)``.
_LOCATION_COLUMNS = ["key", "position", "start", "end"]
_LOCATION_DDL = "key BINARY, position INT, start INT, end INT"
_SUFFIXES_SCHEMA = pa.schema(
    {"prefix": pa.binary(), "key": pa.binary()}
    | dict.fromkeys(_LOCATION_COLUMNS[1:], pa.int32())
)
# ``only`` is the single suffix with this prefix, or null if multiple suffixes share it.
_LEVEL_DDL = f"prefix BINARY, only STRUCT<{_LOCATION_DDL}>"
_TIES_DDL = f"core BINARY, {_LOCATION_DDL}"


@dataclass(frozen=True)
class SuffixIndex:
    """An index in ``folder`` for finding repeats of ``length`` bytes; empty if none exists yet.

    Opening an existing index with different parameters raises an error, since identical substrings
    would no longer match. Only one job may write at a time, and an interrupted ``add`` is safe to
    retry. Levels superseded by compaction are no longer read.
    """

    folder: Location
    buckets: int
    length: int = 400
    depth: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= self.length:
            raise ValueError(
                "The depth must be at least 8 and at most the length of a repeat"
            )
        for stored_config in (self.folder / "shape").child_names():
            if stored_config != self._shape:
                raise ValueError(
                    f"The index in {self.folder.path} has {stored_config}, not {self._shape}"
                )

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return len((self.folder / "added").child_names())

    def levels(self) -> list[range]:
        """Return the range of batch ids in each level, largest level first."""
        levels, end = [], self.batch_count()
        while end:
            levels.insert(0, range(end & end - 1, end))
            end = levels[0].start
        return levels

    def add(self, documents: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``text`` rows, recording ties within and across batches."""
        (self.folder / "shape" / self._shape).touch()
        levels = self.levels()
        batch_id = self.batch_count()
        keyed_docs = project(documents, "text", key=document_key())
        suffixes = stored(
            map_texts(
                keyed_docs,
                partial(_sample_minimizers, self.length, self.depth),
                _SUFFIXES_SCHEMA,
            )
        )
        new_level = range(batch_id, batch_id + 1)
        entries = project(
            suffixes.filter("prefix IS NOT NULL"),
            "prefix",
            only=struct(*_LOCATION_COLUMNS),
        )
        self._write(new_level, entries)

        new_array = self.read(new_level)
        ties = [
            _find_ties_within(suffixes, new_array),
            *(merge_scan(new_array, self.read(level)) for level in levels),
        ]
        with frugal_settings(self.folder.spark):
            union_all(ties).write.parquet(
                self._ties_path(batch_id), "overwrite", compression="zstd"
            )

        levels_to_merge, merged_size = [new_level], 1
        while levels and len(levels[-1]) == merged_size:
            levels_to_merge.append(levels.pop())
            merged_size *= 2
        if merged_size > 1:
            self._write(
                range(new_level.stop - merged_size, new_level.stop),
                union_all(map(self.read, levels_to_merge)),
            )
        (self.folder / "added" / str(batch_id)).touch()

    def ties(self) -> DataFrame:
        """Return the suffixes that share a prefix with another, with the prefix digest as ``core``.

        Rows with a null ``core`` are periodic spans, which are already known to be repeated.
        """
        paths = map(self._ties_path, range(self.batch_count()))
        return self.folder.spark.read.schema(_TIES_DDL).parquet(*paths)

    def read(self, level: range) -> DataFrame:
        """Read a level's suffix array as a bucketed table."""
        path = self._level_path(level).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.folder.spark.sql(
                f"CREATE TABLE {table_name} ({_LEVEL_DDL}) USING parquet CLUSTERED BY (prefix)"
                f" SORTED BY (prefix) INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
            return self.folder.spark.table(table_name)

    @property
    def _shape(self) -> str:
        return f"buckets={self.buckets},length={self.length},depth={self.depth}"

    def _write(self, level: range, entries: DataFrame) -> None:
        unique_suffix = when(count("*") == 1, first("only"))
        suffix_array = aggregate_by(
            entries, ["prefix"], only=unique_suffix
        ).repartition(self.buckets, "prefix")
        writer = suffix_array.write.bucketBy(self.buckets, "prefix").sortBy("prefix")
        with self._table_name() as table_name, frugal_settings(self.folder.spark):
            path = self._level_path(level)
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=path, compression="zstd"
            )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog, so a level must be registered there briefly.
        """
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _level_path(self, level: range) -> str:
        return (self.folder / "levels" / f"{level.start}-{level.stop}").path

    def _ties_path(self, batch_id: int) -> str:
        return (self.folder / "ties" / str(batch_id)).path


def merge_scan(new_array: DataFrame, old_array: DataFrame) -> DataFrame:
    """Return the suffixes whose prefix is unique in their own array but also occurs in the other."""
    joined = new_array.hint("merge").join(
        old_array.withColumnRenamed("only", "earlier"), "prefix"
    )
    suffixes = joined.select(
        digest("prefix").alias("core"), inline(array("only", "earlier"))
    )
    return suffixes.filter("key IS NOT NULL")


def _find_ties_within(suffixes: DataFrame, suffix_array: DataFrame) -> DataFrame:
    locations = project(suffixes, *_LOCATION_COLUMNS, core=digest("prefix"))
    shared_prefixes = project(
        suffix_array.filter("only IS NULL"), core=digest("prefix")
    )
    return union_all(
        [lookup(locations, shared_prefixes, ["core"]), locations.filter("core IS NULL")]
    )


def _sample_minimizers(length: int, depth: int, batch: pa.RecordBatch) -> Batches:
    """Sample from each window the suffix whose first eight bytes have the smallest hash."""
    texts = batch["text"].to_pylist()
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    for chunk_start in range(0, len(data) - length + 1, _STRIDE):
        chunk = data[chunk_start : chunk_start + _STRIDE + length - 1]
        n_windows = len(chunk) - length + 1
        hashes = sliding_uint64(chunk) * GOLDEN_GAMMA
        minimizers = sliding_argmin(hashes, length - depth + 1)

        byte_to_text = np.repeat(
            np.arange(len(texts)),
            np.diff(np.clip(offsets - chunk_start, 0, len(chunk))),
        )
        window_starts = np.flatnonzero(
            byte_to_text[:n_windows] == byte_to_text[length - 1 :]
        )
        runs = run_offsets(minimizers[window_starts])
        starts = window_starts[runs[:-1]]
        ends = window_starts[runs[1:] - 1] + length
        locations = np.stack([minimizers[starts], starts, ends])
        locations, periodic_spans = _deduplicate_periodic_suffixes(
            chunk, byte_to_text, hashes, locations
        )

        prefixes = [
            chunk[position : position + depth] for position in locations[0].tolist()
        ]
        prefixes += [None] * periodic_spans.shape[1]
        locations = np.hstack([locations, periodic_spans])
        text_idx = byte_to_text[locations[0]]
        columns = [
            prefixes,
            batch["key"].take(text_idx),
            *(locations + chunk_start - offsets[text_idx]),
        ]
        yield pa.record_batch(columns, schema=_SUFFIXES_SCHEMA)


def _deduplicate_periodic_suffixes(
    data: bytes, byte_to_text: np.ndarray, hashes: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the first of consecutive suffixes sampled from identical byte spans.

    Periodic text, such as a long line of dashes, would otherwise produce one suffix per period.
    Returns the retained suffixes and the spans that these duplicates show to be repeated.
    """
    positions, starts, ends = locations
    is_duplicate = ~run_starts(
        byte_to_text[positions], hashes[positions], positions - starts, ends - starts
    )
    for i in np.flatnonzero(is_duplicate).tolist():
        is_duplicate[i] = data[starts[i] : ends[i]] == data[starts[i - 1] : ends[i - 1]]
    first_idx = np.flatnonzero(~is_duplicate)
    last_idx = np.flatnonzero(np.roll(~is_duplicate, -1))
    spans = np.stack([positions[first_idx], starts[first_idx], ends[last_idx]])
    return locations[:, first_idx], spans[:, last_idx > first_idx]
