"""Large logs are deduplicated and enriched in one shuffle, however their groups are partitioned."""

import random
import re
from unittest import mock

import pytest
from pyarrow import parquet
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import grouping
from tallyhouse.operators.frames import literal_frame
from tallyhouse.operators.grouping import Grouping
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.silver import budget
from tallyhouse.sources import schemas
from tallyhouse.sources.bronze import Bronze
from tests.support import NO_BROADCASTS, data_files, collect_rows, session_settings


def count_shuffles(df, column, capsys):
    """Count the shuffles in the DataFrame's physical plan whose input includes the column."""
    capsys.readouterr()
    df.explain("formatted")
    return len(
        re.findall(rf"\) Exchange\nInput .*\b{column}#", capsys.readouterr().out)
    )


def names(spark, entity):
    schema = f"budget_id string, {entity}_id string, {entity}_name string"
    return literal_frame(spark, [("b", "1", "Name")], schema)


@pytest.mark.parametrize("rows_per_part", [20, 1_000])
def test_grouped_resolve_matches_window_deduplication_and_join(spark, rows_per_part):
    rng = random.Random(1)
    groups = [None, None, "large", "large", "large", *"abcdefgh"]
    ids, refs = [None, *range(30)], [None, 1, 2, 3]
    rows = [
        (rng.choice(groups), rng.choice(ids), n, rng.choice(refs)) for n in range(200)
    ]
    facts_df = literal_frame(
        spark, rows + rows[:20], "owner string, id int, time int, ref int"
    )
    dim_rows = [
        (owner, ref, f"{owner}{ref}")
        for owner in set(groups)
        for ref in (None, 1, 2, 4)
    ]
    dimension = literal_frame(spark, dim_rows, "owner string, ref int, name string"), [
        "owner",
        "ref",
    ]
    with mock.patch.object(grouping, "ROWS_PER_PART", rows_per_part):
        actual_df = Grouping.of(facts_df, ["owner", "id"]).resolve(
            facts_df, [dimension], ["time"]
        )
    expected_df = lookup(
        latest_per_key(facts_df, ["owner", "id"], ["time"]), *dimension, "left"
    )
    assert collect_rows(actual_df) == collect_rows(expected_df, *actual_df.columns)


def test_only_skewed_groups_are_split_across_partitions(spark):
    facts_df = spark.range(4_000).selectExpr(
        "IF(id < 3000, 0, id % 50 + 1) AS owner", "id"
    )
    with mock.patch.multiple(grouping, ROWS_PER_PART=50, ROWS_PER_TASK=500):
        actual_df = Grouping.of(facts_df, ["owner", "id"]).resolve(facts_df)
    row_counts = collect_rows(
        actual_df.groupBy("owner", spark_partition_id().alias("task")).count()
    )
    assert max(count for *_, count in row_counts) < 1_000
    assert [owner for owner, *_ in row_counts if owner] == list(range(1, 51))


def test_transactions_are_shuffled_once(spark, folders, capsys):
    bronze_df = Bronze.open(spark, folders["awkward"]).read(schemas.TRANSACTIONS)
    dimensions = (names(spark, entity) for entity in ("account", "payee", "category"))
    with session_settings(spark, NO_BROADCASTS):
        assert (
            count_shuffles(budget.transactions(bronze_df, *dimensions), "memo", capsys)
            == 1
        )


def test_date_partitioned_table_is_written_with_zstd_without_repartitioning(
    spark, warehouse
):
    table = warehouse.published("gold", "trial", "day")
    table.write(
        spark.range(10, numPartitions=2).selectExpr("id", "DATE '2026-01-09' AS day")
    )
    footers = [parquet.read_metadata(file) for file in data_files(table.folder)]
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD",
        "ZSTD",
    ]
