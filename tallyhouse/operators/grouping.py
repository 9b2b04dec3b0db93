"""Process a large log in a single shuffle that co-locates related rows.

Rows in the same *group*, such as a budget or a sensor, repeat the same long IDs and strings, so
they compress well when adjacent. Partitioning by the full key loses that locality, increasingly so
as the number of groups grows. Within each partition, deduplication and dimension lookups use window
functions, which need no further shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    first,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import aggregate_by, union_all
from tallyhouse.operators.joins import lookup

# The shuffle key: a hash of the row's group, salted for large groups.
BUCKET_COL = "_home"

ROWS_PER_PART = 50_000
ROWS_PER_TASK = 500_000

# How many of the largest groups can be salted. Any other group holds under 0.1% of the rows.
_SPLIT_GROUPS = 1_000

_IS_FACT_COL = "_is_fact"

Dimension = tuple[DataFrame, Sequence[str]]


def next_power_of_two(minimum: float) -> int:
    """Return the smallest power of two (1, 2, 4, ...) that is at least ``minimum``."""
    return 2 ** math.ceil(math.log2(max(minimum, 1)))


def hash_bucket(group: str, buckets: int) -> Column:
    """Return a group's hash bucket. With as many tasks as buckets, each task gets one bucket."""
    return pmod(F.hash(xxhash64(group)), lit(buckets))


def bucketed_window(keys: Sequence[str], *extra_cols: str) -> WindowSpec:
    """Return a null-safe window over bucketed rows, partitioned by ``keys`` and ``extra_cols``.

    The leading sort column is cheap to compare: its upper 32 bits keep a group together, and its
    lower 32 bits distinguish the keys.
    """
    sort_prefix = col(BUCKET_COL).bitwiseXOR(shiftrightunsigned(xxhash64(*keys), 32))
    return Window.partitionBy(sort_prefix, BUCKET_COL, *keys, *extra_cols)


@dataclass(frozen=True)
class Grouping:
    """A plan for partitioning ``rows`` rows by the first of their ``keys``.

    ``parts`` maps each large group's hash to its number of salts. The salt comes from the full key.
    """

    keys: Sequence[str]
    rows: int
    parts: Mapping[int, int]
    cores: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Grouping":
        """Eagerly count rows per group. This reads one column, so ``df`` should be a plain scan."""
        group_hashes = df.select(xxhash64(keys[0]).alias("group"))
        sizes = aggregate_by(group_hashes, ["group"], size=F.count("*"))
        large_group = when(col("size") > ROWS_PER_PART, col("group"))
        # The grand total sorts first, since no group can exceed it.
        totals = sizes.rollup(large_group.alias("large")).agg(
            F.sum("size").alias("size")
        )
        largest = totals.orderBy(desc("size")).take(_SPLIT_GROUPS + 2)
        parts = {
            group: math.ceil(size / ROWS_PER_PART)
            for group, size in largest
            if group is not None
        }
        row_count = largest[0]["size"] if largest else 0
        return cls(
            keys, row_count or 0, parts, df.sparkSession.sparkContext.defaultParallelism
        )

    @property
    def tasks(self) -> int:
        """The partition count needed to sort in memory and keep all cores busy on large inputs."""
        parallelism = min(self.cores, 2 * self.rows / ROWS_PER_PART)
        return next_power_of_two(max(self.rows / ROWS_PER_TASK, parallelism))

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add :data:`BUCKET_COL`. Rows with the same key get the same bucket."""
        salt = pmod(xxhash64(*self.keys), self._part_count()) if self.parts else lit(0)
        return df.withColumn(BUCKET_COL, xxhash64(self.keys[0]).bitwiseXOR(salt))

    def gather(
        self, bucketed_df: DataFrame, cluster_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Repartition by bucket, sorting first so that related rows are adjacent in the shuffle.

        Shuffle compression blocks are smaller than most groups, so rows within a group are also
        clustered by the first four ``cluster_cols``, using one byte of each column's hash.
        """
        sort_key = col(BUCKET_COL)
        for shift, name in zip((24, 16, 8, 0), cluster_cols, strict=False):
            sort_key = sort_key.bitwiseXOR(
                shiftleft(xxhash64(name).bitwiseAND(255), shift)
            )
        return bucketed_df.sortWithinPartitions(sort_key).repartition(
            self.tasks, BUCKET_COL
        )

    def resolve(
        self,
        facts: DataFrame,
        dimensions: Sequence[Dimension] = (),
        latest_by: Sequence[str] = (),
    ) -> DataFrame:
        """Left join facts to dimensions, keeping the latest fact per key if ``latest_by`` is set.

        Each dimension is paired with its join keys, which start with the group column. It must have
        one row per key and share no other columns with the facts. Null keys never match.
        """
        facts = self.addressed(facts)
        bucketed_dims = (
            self._delivered(dimension, keys, facts) for dimension, keys in dimensions
        )
        df = union_all([facts.withColumn(_IS_FACT_COL, lit(True)), *bucketed_dims])
        foreign_keys = [name for _, keys in dimensions for name in keys[1:]]
        cluster_cols = (
            dict.fromkeys(reversed([*self.keys[1:], *foreign_keys]))
            if foreign_keys
            else ()
        )
        df = self.gather(df, list(cluster_cols))
        if latest_by:
            dedup_window = bucketed_window(self.keys, _IS_FACT_COL).orderBy(
                *map(desc_nulls_last, latest_by)
            )
            ranked = df.withColumn("_rank", row_number().over(dedup_window))
            df = ranked.filter(f"_rank = 1 OR {_IS_FACT_COL} IS NULL").drop("_rank")
        for dimension, keys in dimensions:
            window = bucketed_window(keys).orderBy(asc_nulls_first(_IS_FACT_COL))
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            value_cols = (name for name in dimension.columns if name not in keys)
            df = df.withColumns(
                {name: first(name, True).over(running_window) for name in value_cols}
            )
        return df.filter(_IS_FACT_COL).drop(BUCKET_COL, _IS_FACT_COL)

    def _delivered(
        self, dimension: DataFrame, keys: Sequence[str], facts: DataFrame
    ) -> DataFrame:
        """Bucket dimension rows, replicating those of salted groups to the buckets that use them."""
        valid_df = dimension.dropna(subset=list(keys))
        if not self.parts:
            return self.addressed(valid_df)
        is_salted = self._part_count() > 1
        key_buckets = facts.filter(is_salted).select(*keys, BUCKET_COL).distinct()
        unsalted = valid_df.filter(~is_salted).withColumn(
            BUCKET_COL, xxhash64(self.keys[0])
        )
        return unsalted.unionByName(
            lookup(key_buckets, valid_df.filter(is_salted), keys)
        )

    def _part_count(self) -> Column:
        map_entries = ", ".join(
            f"{group}L, {count}" for group, count in self.parts.items()
        )
        return coalesce(expr(f"map({map_entries})")[xxhash64(self.keys[0])], lit(1))
