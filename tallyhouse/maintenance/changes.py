"""Compute the signed changes a batch makes to a table of record versions or aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.maintenance.appended_table import SEQUENCE_COL, AppendOnlyTable
from tallyhouse.maintenance.keyed_table import SIGN_COL, KeyedTable, as_upserts
from tallyhouse.operators.frames import project, aggregate_by, union_all
from tallyhouse.operators.grouping import Grouping, bucketed_window
from tallyhouse.silver.versions import get_version_order


def merge_versions(
    table: AppendOnlyTable,
    versions: DataFrame,
    ties: Sequence[str] = (),
    batch: int | str | None = None,
) -> DataFrame:
    """Upsert a batch in one shuffle and return its changes (see :func:`compute_version_changes`).

    ``versions`` must contain all the table's columns, including ``ingested_at`` and the tiebreaker
    columns in ``ties``. It is evaluated more than once.
    """
    candidates = as_upserts(versions).withColumn(SEQUENCE_COL, lit(None).cast("int"))
    if table.is_stored():
        candidates = union_all([candidates, table.changes_near(versions)])
    grouping = Grouping.of(candidates, table.keys)
    changes = compute_version_changes(
        table, grouping.gather(grouping.addressed(candidates)), ties
    )
    return table.update(changes, batch, gathered=grouping)


def compute_version_changes(
    table: AppendOnlyTable, candidates: DataFrame, ties: Sequence[str] = ()
) -> DataFrame:
    """Emit an upsert for each key whose latest incoming version is newer than any stored row.

    The superseded row is retracted. Late and replayed versions are not newer, so they produce no
    changes. ``candidates`` must already be partitioned with :meth:`Grouping.gather`. It contains
    both stored changes and incoming versions, the latter with a null sequence number.
    """
    order_by = map(
        desc_nulls_last, [SEQUENCE_COL, SIGN_COL, *get_version_order(candidates, ties)]
    )
    rank = row_number().over(bucketed_window(table.keys, "_side").orderBy(*order_by))
    tagged = candidates.withColumn("_side", when(isnull(SEQUENCE_COL), 1).otherwise(-1))
    latest_per_side = tagged.withColumn("_rank", rank).filter(
        f"_rank = 1 AND {SIGN_COL} > 0"
    )
    version_key = struct(*get_version_order(candidates.select(*table.columns), ties))

    def get_version(side: int) -> Column:
        return F.min(when(col("_side") == side, version_key)).over(
            bucketed_window(table.keys)
        )

    is_newer = coalesce(get_version(1) > get_version(-1), get_version(1).isNotNull())
    changes = latest_per_side.withColumn("_is_newer", is_newer).filter("_is_newer")
    return project(changes, *table.columns, **{SIGN_COL: "_side"})


def compute_aggregate_changes(
    table: AppendOnlyTable | KeyedTable, deltas: DataFrame, count_col: str
) -> DataFrame:
    """Compute the changes that result from applying signed ``deltas`` to the stored aggregates.

    ``deltas`` must contain the table's keys, the sign column and each summed column. It is
    evaluated more than once. ``count_col`` is the table's per-group row count; a group is deleted
    when it reaches 0. Groups whose deltas cancel out produce no changes.
    """
    sum_cols = [name for name in deltas.columns if name not in (*table.keys, SIGN_COL)]
    signed_measures = {
        count_col: col(SIGN_COL),
        **{name: col(name) * col(SIGN_COL) for name in sum_cols},
    }
    dfs = [project(deltas, *table.keys, **signed_measures, is_stored=lit(False))]
    if table.is_stored():
        dfs.append(table.rows_with_keys_of(deltas).withColumn("is_stored", lit(True)))

    def sum_measures(sign: int, condition: Column) -> Column:
        sums = (
            total(when(condition, col(name))).alias(name) for name in signed_measures
        )
        return struct(struct(*sums).alias("figures"), lit(sign).alias(SIGN_COL))

    groups = aggregate_by(
        union_all(dfs),
        table.keys,
        before=sum_measures(-1, col("is_stored")),
        after=sum_measures(1, lit(True)),
    )
    changes = groups.filter("before.figures <> after.figures").select(
        *table.keys, inline(array("before", "after"))
    )
    return changes.select(*table.keys, "figures.*", SIGN_COL).filter(col(count_col) > 0)
