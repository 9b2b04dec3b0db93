"""Tests that the savings mart filters to eligible categories before joining to budgets."""

from unittest import mock

from tallyhouse.gold import savings
from tallyhouse.operators.frames import literal_frame
from tests.support import collect_rows


def test_non_savings_categories_are_filtered_before_join(spark):
    months = spark.range(1_000).selectExpr(
        "IF(id < 2, 'shared', 'own') AS budget_id",
        "string(id) AS category_id",
        "IF(id = 7, 'Savings', 'Food') AS category_name",
        "DATE '2026-01-01' AS month",
        "double(id) AS balance",
    )
    headers = [("shared", savings.SHARED_BUDGET), ("own", "Own")]
    budgets = literal_frame(spark, headers, "budget_id string, budget_name string")
    with mock.patch.object(savings, "lookup", wraps=savings.lookup) as lookup_spy:
        assert collect_rows(savings.savings_balance(months, budgets), "amount") == [
            (0,),
            (1,),
            (7,),
        ]
    assert lookup_spy.call_args.args[0].count() == 3
