"""End-to-end CLI tests covering arguments, output tables and exit codes."""

from collections import defaultdict
from pathlib import Path

import pandas as pd
import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import main
from tallyhouse.maintenance.current_transactions import CurrentTransactions
from tallyhouse.plans.selection import select
from tallyhouse.sql_definitions import load_definition
from tallyhouse.storage.published import MONTH_COL
from tallyhouse.streaming.transactions import AccountBalances
from tests.support import (
    assert_tables_equal,
    collect_rows,
    run_sql,
    sample_folder,
    run_timestamp,
    write_folder,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path):
    """Return a folder with one ingested account and an API response with a transaction for it."""
    metadata = {"_budget_id": "b", "_ingested_at": run_timestamp(1)}
    transaction = {"id": "t", "date": "2026-01-02", "amount": 2_500, "account_id": "a"}
    response = {
        "response_id": 1,
        "source": "budget",
        "endpoint": "budget_detail",
        "request_key": "b",
        "run_stamp": run_timestamp(2),
        "status": 200,
        "body": {
            "data": {"server_knowledge": 1, "budget": {"transactions": [transaction]}}
        },
    }
    return write_folder(
        tmp_path / "data",
        budget_headers=[{"id": "b", "name": "Home", **metadata}],
        budget_accounts=[{"id": "a", "name": "Bank", **metadata}],
        api_responses=[response],
    )


def test_refresh_writes_tables_to_the_data_folder(spark, data_dir, capsys):
    assert main(["refresh", data_dir, "--as-of", "2026-02-10"]) == 0
    net_worth_df = spark.read.parquet(f"{data_dir}/gold/gold_net_worth")
    assert collect_rows(net_worth_df, "account", "balance") == [("Bank", 2.5)] * 2
    assert "gold_net_worth" in capsys.readouterr().out


def test_ingested_rows_are_visible_to_query_stream_and_merge(
    spark, data_dir, place, tmp_path
):
    assert main(["ingest", data_dir, "--source", "budget"]) == 0

    output = str(tmp_path / "freshness")
    main(
        [
            "query",
            "source_freshness",
            data_dir,
            "--checked-on",
            "2026-01-03",
            "--output",
            output,
        ]
    )
    ages = dict(collect_rows(spark.read.parquet(output), "table_name", "age_seconds"))
    assert ages["budget_transactions"] == 12 * 3600

    bronze_dir = f"{data_dir}/bronze/budget/transactions"
    assert main(["stream", "account-balances", bronze_dir, str(tmp_path / "job")]) == 0
    assert AccountBalances(place / "job").result().first().balance == 2.5
    assert main(["merge", bronze_dir, str(tmp_path / "current")]) == 0
    assert CurrentTransactions(place / "current").read().count() == 1


def test_reports_read_data_and_budget_plan_from_a_separate_warehouse(
    spark, data_dir, tmp_path
):
    months = ",".join(f"2026-{month:02}-01" for month in range(1, 13))
    (tmp_path / "plan.csv").write_text(
        f"budget_id,category_id,{months}\nb,c,5{',' * 11}\n"
    )
    warehouse_dir = str(tmp_path / "warehouse")
    as_of = ["--as-of", "2026-02-10"]
    options = [
        "--warehouse-dir",
        warehouse_dir,
        "--plan-csv",
        str(tmp_path / "plan.csv"),
    ]
    assert main(["refresh", data_dir, "--incremental", *options, *as_of]) == 0

    balances_df = QUERIES["account_reconciliation"](
        spark, data_dir, warehouse_dir=warehouse_dir
    )
    assert collect_rows(balances_df, "computed_balance") == [(2.5,)]
    assert main(["report", warehouse_dir, *as_of]) == 0
    report_df = spark.read.parquet(f"{warehouse_dir}/reports/plan_versus_actual")
    assert collect_rows(report_df, "category_id", "planned") == [("c", 5.0)]


@pytest.mark.parametrize(
    ("tests", "code", "built"), [("block", 1, False), ("report", 0, True)]
)
def test_exit_code_reflects_blocking_data_test_failure(
    data_dir, tmp_path, tests, code, built
):
    months = ",".join(f"2027-{month:02}-01" for month in range(1, 13))
    (tmp_path / "plan.csv").write_text(
        f"budget_id,category_id,{months}\nb,,5{',' * 11}\n"
    )
    plan = ["--plan-csv", str(tmp_path / "plan.csv"), "--plan-year", "2027"]
    selection = ["--select", "+silver_budget_targets", "--tests", tests]
    assert main(["build", data_dir, *plan, *selection]) == code
    assert Path(data_dir, "silver", "silver_budget_targets").exists() == built


def write_legacy_files(folder, name, rows):
    """Write one Parquet file per ingest month, with the schema pandas infers for that batch."""
    folder.mkdir(exist_ok=True)
    batches = defaultdict(list)
    for row in rows:
        batches[row["_ingested_at"][:6]].append(row)
    for month, batch in batches.items():
        pd.DataFrame(batch).to_parquet(folder / f"{name}_{month}.parquet", index=False)


def test_builds_warehouse_from_migrated_legacy_files_only(spark, tmp_path):
    sample = sample_folder("sf0.001")
    warehouse_dir = str(tmp_path / "warehouse")
    exports = {
        ("budget", "b_budgets"): "budget_headers",
        ("budget", "b_accounts"): "budget_accounts",
        ("budget", "b_category_groups"): "budget_groups",
        ("budget", "b_categories"): "budget_categories",
        ("budget", "b_payees"): "budget_payees",
        ("budget", "b_transactions"): "budget_transactions",
        ("time", "time_entries"): "time_entries",
        ("sensor", "sensor_any_name"): "sensor_states",
    }
    for (source, name), table_name in exports.items():
        write_legacy_files(
            tmp_path / source, name, run_sql(sample, f"FROM {table_name}").to_pylist()
        )
    for source in ("budget", "time", "sensor"):
        assert main(["migrate", source, str(tmp_path / source), warehouse_dir]) == 0

    selectors = [
        "+gold_expenses",
        "gold_net_worth",
        "silver_time_entries",
        "silver_sensor_states",
    ]
    options = ["--as-of", "2026-09-03", "--tests", "report", "--select", *selectors]
    assert main(["build", warehouse_dir, *options]) == 0
    for model in select(selectors):
        actual_df = spark.read.parquet(f"{warehouse_dir}/{model.layer}/{model.name}")
        assert_tables_equal(
            actual_df.drop(MONTH_COL), run_sql(sample, load_definition(model.name))
        )


def test_help_lists_the_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "receivables_aging" in capsys.readouterr().out
