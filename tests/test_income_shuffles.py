"""The income mart filters out expense transactions before shuffling."""

from tallyhouse.gold import cash_flow
from tallyhouse.operators.frames import literal_frame
from tests.shuffles import measure_shuffle_write
from tests.support import NO_BROADCASTS, collect_rows, session_settings
from tests.test_grouping import names


def test_only_income_transactions_are_shuffled(spark):
    transactions_df = spark.range(2_000).selectExpr(
        "'b' AS budget_id",
        "IF(id < 3, 'pay', 'food') AS category_id",
        "'1' AS payee_id",
        "DATE '2026-01-09' AS transaction_date",
        "double(id) AS amount",
        "'red' AS flag_color",
        "false AS is_deleted",
    )
    categories_df = literal_frame(
        spark,
        [("b", "pay", "Inflow"), ("b", "food", "Food")],
        "budget_id string, category_id string, category_name string",
    )
    budgets_df = literal_frame(
        spark, [("b", "Home")], "budget_id string, budget_name string"
    )
    with session_settings(spark, NO_BROADCASTS):
        income_df = cash_flow.income(
            transactions_df, categories_df, budgets_df, names(spark, "payee")
        )
        assert 3 <= measure_shuffle_write(income_df, "Records") < 20
    assert collect_rows(income_df, "amount") == [(0,), (1,), (2,)]
