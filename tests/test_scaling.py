"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import count, expr, max_by, spark_partition_id

from tallyhouse.catalog import QUERIES, discover_queries
from tallyhouse.gold.net_worth import net_worth
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.reports import queries as reports
from tallyhouse.silver import ledger
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sources import bronze, schemas
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sql_definitions import load_definition
from tests.support import (
    NO_BROADCASTS,
    assert_tables_equal,
    run_sql,
    session_settings,
    run_timestamp,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def snapshot(spark, folders):
    return Snapshot.open(spark, folders["awkward"])


@pytest.mark.parametrize("name", discover_queries(reports))
def test_reports_require_no_broadcast_cartesian_product_or_python_udf(
    spark, folders, plan_of, name
):
    with session_settings(spark, NO_BROADCASTS):
        plan = plan_of(getattr(reports, name)(spark, folders["awkward"]))
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas", plan)


def test_versions_are_partially_deduplicated_before_shuffle(snapshot, plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(snapshot.transactions))


def test_unused_columns_are_pruned(spark, folders, plan_of):
    plan = plan_of(reports.sensor_daily_time_weighted(spark, folders["awkward"]))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "entity_id:string,state:string,last_updated:string,_ingested_at:string"
    }
    assert "memo" not in plan_of(reports.spend_rollup(spark, folders["awkward"]))


def test_both_transfer_legs_share_one_transaction_scan(spark, folders, plan_of):
    plan = plan_of(reports.transfer_pair_audit(spark, folders["awkward"]))
    assert (
        "budget_transactions" not in plan and "IsNotNull(transfer_account_id)" in plan
    )


def test_entity_filters_are_pushed_down(spark, folders, snapshot, plan_of):
    assert "EqualTo(entity,invoices)" in plan_of(snapshot.invoices)
    plan = plan_of(reports.temperature_by_thermostat_mode(spark, folders["awkward"]))
    assert "StringStartsWith(entity_id,climate.)" in plan


def test_payload_is_parsed_once_regardless_of_filters(snapshot, plan_of):
    invoices = ledger.invoices(snapshot.bronze.read(schemas.INVOICES))
    assert (
        plan_of(invoices.where("balance > 0 AND due_date IS NOT NULL")).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize("name", ["silver_transactions", "gold_expenses"])
def test_results_match_sql_with_broadcast_joins_disabled(spark, folders, name):
    with session_settings(spark, NO_BROADCASTS):
        result = QUERIES[name](spark, folders["awkward"])
    assert_tables_equal(result, run_sql(folders["awkward"], load_definition(name)))


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, plan_of):
    ids = spark.range(90_000, numPartitions=8)
    facts = project(
        ids, key=expr("IF(id % 2 = 0, 0, id)"), filler=expr("md5(string(id))")
    )
    totals = aggregate_by(facts, ["key"], rows=count("*"))
    result = aggregate_by(
        lookup(facts, totals, ["key"]), ["key"], last=max_by("filler", "rows")
    )
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, NO_BROADCASTS | skew_settings):
        result.collect()
        assert "skew=true" in plan_of(result)


def test_accounts_with_same_name_do_not_skew_partitions(spark):
    def make_per_budget_df(*columns):
        return spark.range(150).selectExpr(
            "string(id) AS budget_id", "'a' AS account_id", *columns
        )

    transactions = make_per_budget_df(
        "DATE '2026-01-05' AS transaction_date", "1D AS amount", "false is_deleted"
    )
    accounts = make_per_budget_df(
        "'Bank' account_name",
        "'cash' account_type",
        "string(id) note",
        "false is_closed",
    )
    with session_settings(spark, NO_BROADCASTS):
        result = net_worth(
            transactions,
            accounts,
            make_per_budget_df("'Home' budget_name"),
            date(2026, 9, 3),
        )
        partition_sizes = [
            row["count"]
            for row in result.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 150 * (150 + 8)
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_month_filters_prune_silver_and_bronze_partitions(
    spark, folders, warehouse, plan_of
):
    QUERIES["silver_transactions"](spark, folders["awkward"], warehouse.root.path)
    silver_df = spark.read.parquet(
        warehouse.table("silver", "silver_transactions").path
    )
    assert re.search(
        r"PartitionFilters: .*month", plan_of(silver_df.where("month = '2026-01-01'"))
    )

    table = schemas.TRANSACTIONS
    bronze.append(
        warehouse, {table: Bronze.open(spark, folders["awkward"]).read(table)}
    )
    bronze_df = (
        Bronze.open(spark, warehouse.root.path).before(run_timestamp(1, 2)).read(table)
    )
    assert re.search(r"PartitionFilters: .*ingest_month", plan_of(bronze_df))
