"""An append-only keyed table whose update cost scales with batch size rather than table size.

Each batch of changes is appended as a *segment*, hash-bucketed on the first key column with a
bucket count based on its size. The latest change to a key determines its current row. Lookups read
only the buckets containing the requested keys, and segments are compacted once enough of similar
size have accumulated.
"""

import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tallyhouse.maintenance.keyed_table import SIGN_COL, as_upserts
from tallyhouse.operators.frames import literal_frame, union_all
from tallyhouse.operators.grouping import Grouping, hash_bucket, next_power_of_two
from tallyhouse.operators.joins import null_safe_semi_join
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.sieve import Sieve
from tallyhouse.storage.files import CODEC, Location
from tallyhouse.storage.scratch import materialize_with_metrics

# Sequence number of the update that produced a change.
SEQUENCE_COL = "_turn"

_BUCKET = "group_bucket"


@dataclass(frozen=True)
class _Segment:
    """The net changes of updates ``first`` to ``last``. Compacted segments have no batch ID."""

    first: int
    last: int
    rows: int
    buckets: int
    batch: str

    @classmethod
    def parse(cls, entry: str) -> "_Segment":
        *numeric_fields, batch = entry.split("_", 4)
        return cls(*map(int, numeric_fields), batch)

    @property
    def entry(self) -> str:
        return "_".join(map(str, astuple(self)))


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with one row per key, stored under ``folder``. Committed segments are immutable.

    If :meth:`begin_with` stored duplicate keys, the row with the greatest ``latest_by`` is used.
    """

    folder: Location
    schema: str
    keys: Sequence[str]
    rows_per_bucket: int = 500_000
    segments_per_merge: int = 8
    latest_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def is_stored(self) -> bool:
        """Return whether any update has been committed."""
        return bool(self._listed())

    def last_batch(self) -> str | None:
        """Return the ID of the most recently applied batch."""
        return next(
            (segment.batch for segment in self._listed() if segment.batch), None
        )

    def version(self) -> int:
        """Return the table version, which increases with every non-empty update."""
        return max(
            (seg.last for seg in self._listed() if seg.batch and seg.rows), default=0
        )

    def read(self) -> DataFrame:
        """Read the current rows. The large, oldest segment is only checked for superseded keys."""
        segments = self._in_force()
        df = self._changes(segments[:1])
        if self.latest_by:
            df = self._net_in_groups(self._changes(segments))
        elif len(segments) > 1:
            deltas = self._changes(segments[1:])
            key_filter = Sieve.of(deltas, self.keys)
            candidates = key_filter.passing(df, self.keys).unionByName(deltas)
            df = key_filter.held_back(df, self.keys).unionByName(
                self._net_in_groups(candidates)
            )
        return df.filter(col(SIGN_COL) > 0).select(*self.columns)

    def entered(self, since: int = 0) -> DataFrame:
        """Return upserted rows without a shuffle. The result may include superseded rows.

        Segments with no changes after :meth:`version` ``since`` are skipped.
        """
        segments = [segment for segment in self._in_force() if segment.last > since]
        return self._changes(segments).filter(col(SIGN_COL) > 0).select(*self.columns)

    def rows_with_keys_of(self, other: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``other``."""
        matched = null_safe_semi_join(self.changes_near(other), other, self.keys)
        return self._net(matched).filter(col(SIGN_COL) > 0).select(*self.columns)

    def changes_near(self, other: DataFrame) -> DataFrame:
        """Return a superset of the changes to the keys in ``other``, with :data:`SEQUENCE_COL`."""
        return Sieve.of(other, self.keys).passing(self._in_buckets_of(other), self.keys)

    def begin_with(self, rows: DataFrame) -> None:
        """Write the initial load without a shuffle. It remains a single bucket until compaction."""
        if self.is_stored():
            raise ValueError(f"The table at {self.folder.path} has been begun already")
        segment = _Segment(1, 1, 0, 1, uuid.uuid4().hex)
        observation = Observation()
        changes = as_upserts(rows.select(*self.columns))
        self._place(segment).replace(
            changes.observe(observation, count("*").alias("n"))
        )
        (
            self.folder / "listed" / replace(segment, rows=observation.get["n"]).entry
        ).touch()

    def update(
        self,
        changes: DataFrame,
        batch: int | str | None = None,
        gathered: Grouping | None = None,
    ) -> DataFrame:
        """Apply signed ``changes`` atomically and return them for downstream tables.

        Replaying a committed ``batch`` returns its original changes without evaluating
        ``changes``. The batch ID can be omitted if the changes are safe to recompute. If they are
        already partitioned by the table's keys, pass the grouping as ``gathered`` to write them
        without another shuffle.
        """
        batch_id = uuid.uuid4().hex if batch is None else str(batch)
        committed = self._listed()
        segment = next(
            (segment for segment in committed if segment.batch == batch_id), None
        )
        if segment is None:
            sequence_number = committed[0].last + 1 if committed else 1
            segment = self._append(
                changes, sequence_number, sequence_number, batch_id, gathered
            )
            self._merge_if_due()
        return self._changes([segment]).drop(SEQUENCE_COL)

    def _merge_if_due(self) -> None:
        """Compact from the oldest segment that is no larger than all newer segments combined.

        Compaction requires at least ``segments_per_merge`` segments. Each earlier segment is larger
        than all its successors combined, so their number grows only logarithmically.
        """
        segments = self._in_force()
        for index, oldest in enumerate(segments[: 1 - self.segments_per_merge]):
            if oldest.rows <= sum(newer.rows for newer in segments[index + 1 :]):
                net_changes = self._net_in_groups(self._changes(segments[index:]))
                compacted = (
                    net_changes if index else net_changes.filter(col(SIGN_COL) > 0)
                )
                self._append(compacted, oldest.first, segments[-1].last, batch="")
                return

    def _append(
        self,
        changes: DataFrame,
        first: int,
        last: int,
        batch: str,
        gathered: Grouping | None = None,
    ) -> _Segment:
        changes = changes.select(*self.columns, SIGN_COL)
        if gathered is None:
            changes, metrics = materialize_with_metrics(changes, n=count("*"))
        max_rows = metrics["n"] if gathered is None else gathered.rows
        segment = _Segment(
            first, last, 0, next_power_of_two(max_rows / self.rows_per_bucket), batch
        )
        if max_rows:
            bucketed = changes.withColumn(_BUCKET, self._bucket(segment.buckets))
            observation = Observation()
            if gathered is None:
                bucketed = bucketed.hint("rebalance", _BUCKET)
            writer = bucketed.observe(
                observation, count("*").alias("n")
            ).write.partitionBy(_BUCKET)
            writer.parquet(self._place(segment).path, "overwrite", compression=CODEC)
            segment = replace(segment, rows=observation.get["n"])
        (self.folder / "listed" / segment.entry).touch()
        return segment

    def _in_buckets_of(self, other: DataFrame) -> DataFrame:
        segments = self._in_force()
        max_buckets = max((segment.buckets for segment in segments), default=1)
        buckets = [0]
        if max_buckets > 1:
            buckets = [
                row[0]
                for row in other.select(self._bucket(max_buckets)).distinct().collect()
            ]
        return self._changes(segments, buckets)

    def _changes(
        self, segments: list[_Segment], buckets: list[int] | None = None
    ) -> DataFrame:
        """Read the changes in ``segments``, optionally pruned to ``buckets``.

        Bucket counts are powers of two, so each finer bucket maps to exactly one coarser bucket.
        Unbucketed segments, and those partitioned by key by an earlier release, are read in full.
        """
        change_schema = f"{self.schema}, {SIGN_COL} int"
        dfs = [
            literal_frame(self.folder.spark, [], f"{change_schema}, {SEQUENCE_COL} int")
        ]
        for segment in (segment for segment in segments if segment.rows):
            df = self._place(segment).read(change_schema)
            if buckets is not None and _BUCKET in df.columns:
                df = df.filter(
                    col(_BUCKET).isin({bucket % segment.buckets for bucket in buckets})
                )
            dfs.append(
                df.select(
                    *self.columns, SIGN_COL, lit(segment.last).alias(SEQUENCE_COL)
                )
            )
        return union_all(dfs)

    def _net(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(
            changes, self.keys, [SEQUENCE_COL, SIGN_COL, *self.latest_by]
        )

    def _net_in_groups(self, changes: DataFrame) -> DataFrame:
        order_by = [SEQUENCE_COL, SIGN_COL, *self.latest_by]
        return Grouping.of(changes, self.keys).resolve(changes, latest_by=order_by)

    def _listed(self) -> list[_Segment]:
        """List committed segments, newest first, with compacted ones before those they replace."""
        segments = map(_Segment.parse, (self.folder / "listed").child_names())
        return sorted(segments, key=lambda segment: (-segment.last, segment.first))

    def _in_force(self) -> list[_Segment]:
        """List the non-empty segments not superseded by compaction, oldest first."""
        segments = []
        for segment in self._listed():
            if not segments or segment.last < segments[-1].first:
                segments.append(segment)
        return [segment for segment in reversed(segments) if segment.rows]

    def _bucket(self, buckets: int) -> Column:
        return hash_bucket(self.keys[0], buckets)

    def _place(self, segment: _Segment) -> Location:
        return self.folder / "segments" / f"{segment.first}-{segment.last}"
